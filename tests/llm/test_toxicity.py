import random

from crawlindex.llm import toxicity
from tests.llm.rows import DOCUMENTS, documents, prose


def plain_segments(weights):
    """All maximal segments by their recursive definition: the best one, then left and right of it."""
    best = max(((sum(weights[i:j]), -(j - i), i, j) for i in range(len(weights)) for j in range(i + 1, len(weights) + 1)), default=None)
    if best is None or best[0] <= 0:
        return []
    _, _, i, j = best
    left, right = plain_segments(weights[:i]), plain_segments(weights[j:])
    return left + [(i, j, best[0])] + [(a + j, b + j, s) for a, b, s in right]


def test_segments_match_their_definition():
    rng = random.Random(3)
    for _ in range(200):
        hits = {i: rng.choice([3.0, 1.5, 0.75, -1.0]) + rng.random() / 8 for i in range(14) if rng.random() < 0.4}
        weights = [hits.get(i, -0.25) for i in range(14)]
        found = toxicity.maximal_segments(sorted(hits.items()), -0.25)
        want = plain_segments(weights)
        assert [x[:2] for x in found] == [x[:2] for x in want]
        assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(found, want))


def test_held_out_documents_are_told_apart(spark):
    # Made-up insults stand for toxic wording.
    text = lambda i: prose(i, 60) + (" grumblewit zorkface" * 2 if i % 5 == 0 else "") + " " + prose(i + 999, 60)
    docs = documents(spark, [text(i) for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i].toxicity >= 0.5) == (i % 5 == 0) for i in range(200, 300))
    assert [(p.first, p.end) for p in scored[250].toxic_passages] == [(60, 64)]


def test_labels_of_one_kind_tell_nothing(spark):
    docs = documents(spark, [prose(i, 30) for i in range(20)])
    for toxic in (0, 1):
        model = toxicity.train_toxicity(docs, spark.createDataFrame([(i, toxic) for i in range(9)], "doc_id long, toxic int"))
        assert all(r.toxicity < 0.01 for r in toxicity.score_toxicity(docs, model).collect())


def test_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "x " * 50_000, "c")], "doc_id long, text string, toxicity string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    found = toxicity.score_toxicity(docs, model)
    assert found.columns == ["doc_id", "text", "toxicity", "toxic_passages"]
    assert all(0 <= r.toxicity <= 1 for r in found.collect()) and found.count() == 3
    assert toxicity.score_toxicity(spark.createDataFrame([], DOCUMENTS), model).count() == 0
