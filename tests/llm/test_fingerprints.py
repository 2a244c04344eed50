"""Fingerprints against exact shingle sets and plain string edits."""

import hashlib
import random

from pyspark.sql import functions as F

from crawlindex.llm import fingerprints
from crawlindex.llm.fingerprints import edited_likeness, fingerprint, likeness
from tests.llm.rows import documents, prose


def _likeness(a, b):
    sets = []
    for text in (a, b):
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return len(sets[0] & sets[1]) / max(1, len(sets[0] | sets[1]))


def test_estimates_follow_the_exact_likeness(spark):
    rng = random.Random(5)
    pairs = []
    for n_words in (6, 12, 40, 200, 1000, 5000):
        for share in (0.0, 0.02, 0.1, 0.5, 1.0):
            words = prose(n_words, n_words).split()
            cut = int(len(words) * (1 - share))
            other = words[:cut] + prose(rng.randrange(10**6), n_words).split()[cut:]
            pairs.append((" ".join(words), " ".join(other)))
    table = spark.createDataFrame(pairs, "a string, b string")
    rows = table.select("a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    errors = [r.near - _likeness(r.a, r.b) for r in rows]
    # The standard error of 256 bins is at most 0.033.
    assert max(map(abs, errors)) < 0.14
    assert abs(sum(errors) / len(errors)) < 0.02
    assert all(r.near == 1 for r in rows if r.a == r.b)


def test_edits_and_neighbours(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_IDS", 4)
    texts = ["one two", None, "", "é🙂 ü", prose(1, 300), prose(1, 300), "\n\t ", prose(2, 40), "x", "last one of all"]
    ids = [-7, 3, 4, 5, 9, 10, 11, 500, 501, 10**12]
    docs = documents(spark, texts).withColumn("doc_id", F.element_at(F.array(*map(F.lit, ids)), (F.col("doc_id") + 1).cast("int")))
    docs = docs.selectExpr("*", "1 as block", "2 as guest", "3 as print")
    rows = {r.doc_id: r for r in edited_likeness(docs).collect()}
    assert len(rows) == len(ids)
    for i, doc_id in enumerate(ids):
        text, after = texts[i] or "", texts[(i + 1) % len(ids)] or ""
        half = len(text) // 2
        assert rows[doc_id].n_chars == len(text)
        assert rows[doc_id].edited == text[: len(text) - half] + after[:half]
        assert abs(rows[doc_id].near_edited - _likeness(text, rows[doc_id].edited)) < 0.14 or not text.split()
    assert rows[9].near_next == 1 and rows[9].print == rows[10].print
    assert rows[500].near_next < 0.1


def test_repeated_null_and_single_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "e f g h"), (2, "i j")]
    found = edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.edited) for r in found) == [(0, "e f a b"), (1, "a b a b"), (1, "a b i j"), (2, "i e")]
    single = edited_likeness(spark.createDataFrame(rows[:1], "doc_id long, text string")).first()
    assert single.edited == "a b a b" and single.near_next == 1
    assert edited_likeness(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digest_is_of_whole_texts(spark, tmp_folder):
    documents(spark, ["ab" * 50_000, "cd" * 50_000]).write.parquet(f"{tmp_folder}/documents.parquet")
    row = fingerprints.document_fingerprints(spark, tmp_folder).where("doc_id = 0").first()
    assert row.edited_sha256 == hashlib.sha256(("ab" * 25_000 + "cd" * 25_000).encode()).hexdigest()
    assert len(row.fingerprint) == 256
