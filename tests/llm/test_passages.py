from collections import Counter

import pytest

from crawlindex.llm import passages
from tests.llm.rows import DOCUMENTS, documents, prose


def plain_removal(texts, length):
    """Count every string of the length, then mark the bytes of those that occur twice."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    out = {}
    for n, x in enumerate(data):
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[n] = (len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone) if not g))
    return out


@pytest.mark.parametrize("length", [64, 100])
def test_removal_matches_counting_all_strings(spark, length):
    shared = prose(1, 60)
    texts = [f"{prose(i, 10 + i)} {shared[i : 250 - 3 * i]} {prose(50 + i, 12)}" for i in range(25)]
    texts += ["ab" * 90, "x" * 150, shared, shared, shared.replace("a", "b", 2), shared[5:70], None, "", "é" * 70 + prose(9, 30)]
    texts += [prose(7, 40) + prose(8, 9) + prose(7, 40), shared[:length], shared[1:length], prose(99, 200)]
    found = passages.drop_repeated_passages(documents(spark, texts), length=length).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found}
    assert got == plain_removal(texts, length)


def test_removal_at_the_usual_length(spark):
    shared, page = prose(1, 400), prose(2, 150)
    texts = [f"{prose(10 + i, 40)} {shared[37 * i : 37 * i + 380 + 15 * i]} {prose(90 + i, 60)}" for i in range(12)]
    texts += [page] * 60 + [page + "x", "x" + page[1:], shared[:399], "z" * 900, None, ""]  # one passage fills most rows
    found = passages.drop_repeated_passages(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found}
    assert got == plain_removal(texts, 400)
    assert 0 < sum(bool(r.n_removed) for r in found if r.doc_id < 12) < 12


def test_repeated_and_null_ids(spark):
    text, other = prose(1, 100), prose(2, 100)
    rows = [(1, text), (1, text), (2, other), (2, prose(3, 100)), (None, prose(4, 100)), (None, other)]
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=100).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in found) == [(0, False), (0, True), (1, True), (1, True), (2, False), (2, True)]


def test_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0
