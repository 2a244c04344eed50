import re

import numpy as np
import pytest
import xxhash

from crawlindex.llm import simhash
from tests.llm.rows import DOCUMENTS, documents, prose


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, max_bits):
    """Smallest id reachable over near codes, by comparing all pairs."""
    least = dict(codes)
    least = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i, a in codes.items():
            for j, b in codes.items():
                if (a ^ b).bit_count() <= max_bits and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_groups_match_comparing_all_pairs(spark):
    base = prose(1, 300)
    texts = [base, base.upper(), base + " tail", "head " + base, None, "", " \t\n", "one", "ONE two", "é É x"]
    texts += [prose(i, 40) for i in range(20)] + [base.replace("a", "b", 1), "\x1fword\x85 \xa0x y z"]
    codes = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == codes
    assert {r.doc_id: r.component_id for r in found} == plain_components(codes, 2)


@pytest.mark.parametrize("cell", [4, 20_000])
def test_links_join_all_near_codes_even_when_cells_are_split(spark, cell):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 6).tolist()
    codes = set(centres)
    for c in centres:
        for _ in range(25):
            codes.add(c ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))))
            codes.add(c ^ (0b1111 << int(rng.integers(60))))
    table = spark.createDataFrame([(c, c) for c in codes], "code long, node long")
    links = simhash.near_links(table, 2, cell=cell)
    groups = {r.node: r.component for r in simhash.connected_components(links).collect()}
    by_code = {c: groups.get(c, c) for c in codes}
    assert by_code == plain_components({c: c for c in codes}, 2)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = prose(3, 50)
    rows = [(5, text, "a"), (2, text, "b"), (None, text, "c"), (9, prose(4, 50), "d"), (9, prose(4, 50), "d")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert sorted((r.doc_id or -1, r.component_id) for r in kept.collect()) == [(-1, "c"), (2, "b"), (9, "d"), (9, "d")]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0
