"""Re-running jobs into existing tables, and ranked lookups."""

import datetime as dt

import pytest

from crawlindex import schemas
from crawlindex.operators import clean, index, keywords, merge
from crawlindex.plans import indexing
from crawlindex.plans.pages import PageTable
from crawlindex.plans.profiles import CODED
from tests import golden


def test_recrawl_merges_into_the_ranked_table(spark, tmp_folder):
    folders = indexing.RunFolders(tmp_folder)
    old_index = indexing.crawl_to_index(golden.crawl(spark), CODED, folders)
    table = PageTable(spark, folders.pages).read()
    recrawl = spark.createDataFrame(
        [("r01", "a", 2, "Alpha2", "ca", {"b": "new"}, {"c": "home"}, golden.T0)], schemas.CRAWL
    )
    merged = {r.url: r for r in merge.merge_pages(table, clean.clean_pages(recrawl)).collect()}
    a = merged["a"]
    assert a.title == "Alpha2" and a.out_degree == 1
    assert a.outlinks == {"b": "new", "c": ""}
    assert a.rank == pytest.approx(golden.CODED_9["a"], abs=1e-9) and a.keyword == "Alphac"
    assert merged["x"].rank == pytest.approx(golden.CODED_9["x"], abs=1e-9)
    merged_df = merge.merge_pages(table, clean.clean_pages(recrawl))
    rekeyed = merge.upsert_columns(merged_df, keywords.extract_keywords(merged_df, "coded"))
    new_index = merge.merge_index(old_index, index.build_index(rekeyed))
    listed = {(r.keyword, r.url) for r in new_index.collect() if r.url == "a"}
    assert listed == {("Alphac", "a"), ("Alpha2c", "a")}


def test_upsert_keeps_other_columns_and_inserts_unknown_keys(spark):
    pages = spark.createDataFrame(
        [("a", "T", None, 1, 1, None, None, 0.5, "old"), ("b", "U", None, 0, 0, None, None, None, None)],
        schemas.PAGE,
    )
    updates = spark.createDataFrame([("a", None), ("c", "new")], "url string, keyword string")
    got = {r.url: r for r in merge.upsert_columns(pages, updates).collect()}
    assert got["a"].keyword == "old" and got["a"].rank == 0.5
    assert got["c"].keyword == "new" and got["c"].title is None
    assert got["b"].title == "U"


def _brute_topk(requests, postings, k=10):
    strip = "".join(chr(c) for c in range(33))
    by_kw = {}
    for kw, url, rank, _ in postings:
        by_kw.setdefault(kw, []).append((url, rank))
    seen, out = set(), []
    for rid, _, kw in requests:
        if rid in seen:
            continue
        seen.add(rid)
        key = (kw or "").strip(strip)
        hits = sorted(by_kw.get(key, []), key=lambda h: (-h[1], h[0])) if key else []
        out += [(rid, i + 1, u, r) for i, (u, r) in enumerate(hits[:k])]
    return sorted(out)


def test_keyword_stats(spark):
    postings = spark.createDataFrame(
        [("k", "b", 0.5, ""), ("k", "a", 0.5, ""), ("k", "c", 0.1, ""), ("j", "z", 1.0, "")],
        schemas.POSTINGS,
    )
    got = {r.keyword: r for r in index.index_keyword_stats(postings).collect()}
    assert (got["k"].postings, got["k"].top_url, got["k"].top_rank) == (3, "a", 0.5)
    assert got["k"].rank_sum == pytest.approx(1.1)
