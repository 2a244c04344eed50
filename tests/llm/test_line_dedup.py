import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from crawlindex.llm import line_dedup
from tests.llm.rows import DOCUMENTS, documents, prose


def plain_dedup(rows, min_chars, min_docs):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r"))
    docs = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        drop = lambda k: len(k) >= min_chars and len(docs[k]) >= min_docs and i != max(docs[k])
        kept = [x for x in lines if not drop(key(x))]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_lines_match_plain_counting(spark):
    common, other, short = "Shared FOOTER line " + "é" * 25, "x" * 40, "y" * 39
    texts = [f"{prose(i, 12)}\n{common}\n\n {common.upper().replace('É', 'é')} \r\n{short}" for i in range(9)]
    texts += [f"{other}\n{other}"] * 5 + [other + "\xa0", None, "", "\n", "ü" * 39 + "\n" + "a" * 4, "ü" * 20] * 5
    rows = list(enumerate(texts))
    found = line_dedup.drop_repeated_lines(documents(spark, texts), min_chars=40, min_docs=5).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == plain_dedup(rows, 40, 5)


def test_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    keys[:900, 0], keys[900:1800, 1] = 7, 7  # digests that share a half
    levels = line_dedup.build_hash(keys)
    assert sorted(line_dedup.look_up(levels, keys).tolist()) == list(range(5000))


def test_clashing_columns_null_ids_and_repeated_rows(spark):
    line = "this line is made up and stands in every row"
    rows = [(i, f"{line}\n{i}", "lang") for i in (1, 2, 3, None, 4, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    found = line_dedup.drop_repeated_lines(docs, min_chars=40, min_docs=5)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.n_dropped) for r in found.collect()) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 0), (4, 0)]


def test_digests_that_share_a_half_are_told_apart(spark, monkeypatch):
    lines = [f"made-up line number {n} that is long enough" for n in range(6)]
    digest = line_dedup.xxhash.xxh3_128_digest
    monkeypatch.setattr(line_dedup.xxhash, "xxh3_128_digest", lambda key: b"same-key" + digest(key)[8:])
    table = pa.table({"line": lines * 6, "doc_id": [d for d in range(6) for _ in lines]})
    pairs = np.array([np.frombuffer(line_dedup.xxhash.xxh3_128_digest(x.encode()), np.int64) for x in lines])
    index = pa.table(
        {"shard": [0] * 6, "key": pairs[:, 0], "print": pairs[:, 1], "documents": [6, 6, 6, 6, 6, 2], "keeper": [5] * 6}
    )
    probes = pa.table({"doc_id": table["doc_id"], "key": np.tile(pairs[:, 0], 6), "print": np.tile(pairs[:, 1], 6)})
    dropped = line_dedup._probe(5)(probes, line_dedup._build_shard(index))
    want = sorted((d, p) for d in range(5) for p in pairs[:5, 1].tolist())
    assert sorted(zip(dropped["doc_id"].to_pylist(), dropped["print"].to_pylist())) == want


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0
