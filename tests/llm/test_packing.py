import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crawlindex.llm import packing
from crawlindex.llm.tokens import TokenIds
from tests.llm.rows import DOCUMENTS, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a\n\n  b\t c ", "don't WE'LL 'x", "x² ½ ٣ 12,3", "日本語 <|endoftext|> tail", "é_è__ü -- “q”…", "\x1f\x85\xa0 z", "😀 ok"]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(FILE, encoding="utf-8") as file:
        return file.read()


def test_ids_equal_the_library(tokenizer_json):
    whole, fast = Tokenizer.from_file(FILE), TokenIds(tokenizer_json)
    for text in [*ODD, prose(1, 500), "The quick brown fox, isn't it? " * 3]:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + " é", "x" * 200_000])
def test_very_long_runs(tokenizer_json, text):
    want = Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(TokenIds(tokenizer_json).encode(text), "<u4").tolist() == want


def test_texts_with_rare_tokens_in_common_have_like_routes():
    rng = np.random.default_rng(2)
    order = packing._token_order(50_000)
    common = lambda: rng.integers(300, 900, 200)
    topics = rng.integers(900, 50_000, (50, 40))
    routes = [(packing._route(np.concatenate([common(), t]), order) >> 42, n) for n, t in enumerate(topics) for _ in range(4)]
    assert len({r for r, _ in routes}) > 35
    together = [len({r for r, m in routes if m == n}) for n in range(50)]
    assert np.mean(together) < 2.5  # of 4 texts; without a topic in common nearly all differ
    assert packing._route(np.zeros(0, np.int64), order) == 0


@pytest.mark.parametrize("window", [64, 2048])
def test_every_id_lies_in_one_piece_and_windows_have_no_gaps(spark, tokenizer_json, window):
    texts = [*ODD, None, prose(2, 9000), *(prose(i % 40, 5 + i) for i in range(120))]
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_json, window=window).collect()
    whole = Tokenizer.from_file(FILE)
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_window[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    short = 0
    for parts in by_window.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= window
        short += at < window
    assert short <= spark.sparkContext.defaultParallelism


def test_neighbours_share_rare_tokens():
    texts = [np.array(t, "<u4") for t in ([1, 2, 3, 3], [4, 5, 6], [3, 3, 9], [1, 7, 8])]
    shard = packing.Shard(texts, np.array([0, 0.1, 1, 5, 1, 1, 1, 1, 1, 1.0]), 3.2)
    assert shard.neighbours(0).tolist() == [2, 0, 3] or shard.neighbours(0).tolist() == [0, 2, 3]
    shard.unused[[0, 2]] = False
    assert shard.neighbours(0).tolist() == [3]


def test_repeated_rows_null_ids_and_empty_table(spark, tokenizer_json):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (None, "x")], "doc_id long, text string")
    assert sum(p.length for p in packing.pack_documents(rows, tokenizer_json).collect()) == 6
    assert packing.pack_documents(spark.createDataFrame([], DOCUMENTS), tokenizer_json).count() == 0
