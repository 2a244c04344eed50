import math

import numpy as np

from crawlindex.llm import topk

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_nearest(rows, queries, k):
    fit = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries:
        if q in fit:
            scored = sorted((-sum(a * b for a, b in zip(fit[q], fit[i])), i) for i in fit if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    return out


def test_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 70)
    monkeypatch.setattr(topk, "BATCH_QUERIES", 5)
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=9) / 2).round(1).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]
    rows += [(400, None), (401, [None] * 9), (402, [float("nan")] * 9), (403, [float("inf")] * 9), (404, []), (405, [-30.0, 20.5])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    found = topk.nearest(vectors, vectors.where("vec_id % 5 = 0"), k=8).collect()
    assert {tuple(r) for r in found} == plain_nearest(rows, range(0, 406, 5), 8)


def test_few_repeated_and_no_rows(spark):
    few = spark.createDataFrame([(1, [1.0], 0), (2, [2.0], 0), (2, [2.0], 0), (None, [3.0], 0)], SCHEMA)
    assert {tuple(r) for r in topk.nearest(few, few).collect()} == {(1, 1, 2, 64 * 128), (2, 1, 1, 64 * 128)}
    none = spark.createDataFrame([], SCHEMA)
    assert topk.nearest(none, none).count() == 0
