"""Whole runs over made-up crawls: several regions, lookups in a stored index, expiry."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlindex import jobs, schemas
from crawlindex.plans import indexing
from crawlindex.sources import ordered
from tests import golden

T1, T2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)


def _cells(row_key, url, title, outlinks=(), inlinks=(), status=2):
    values = [("f", "bas", url), ("p", "t", title), *(("ol", u, "") for u in outlinks), *(("il", u, "") for u in inlinks)]
    rows = [(row_key, family, name, value.encode(), T1) for family, name, value in values]
    return [*rows, (row_key, "f", "st", status.to_bytes(4, "big"), T1)]


@pytest.fixture()
def two_regions(spark, tmp_folder):
    """Made-up pages that link across regions; both hold the URL ``shared``."""
    crawl = [
        ("k1", "a", 2, "Old", "", {}, {}, T1),
        ("k1", "a", 2, "A", "text a", {"b": "", "shared": ""}, {"b": ""}, T2),
        ("k5", "shared", 2, "Export", "", {}, {"a": ""}, T1),
        ("k6", "gone", 2, "Gone", "", {}, {"a": ""}, T1),
        ("k6", "gone", 3, "Gone", "", {}, {"a": ""}, T2),
    ]
    cells = [
        *_cells("r1", "b", "B", outlinks=["a"], inlinks=["a"]),
        *_cells("a9", "shared", "Cells", outlinks=["a"], inlinks=["a"]),
        *_cells("r3", "c", "C", inlinks=["a"], status=1),
    ]
    spark.createDataFrame(crawl, schemas.CRAWL).write.parquet(f"{tmp_folder}/webpage.parquet")
    spark.createDataFrame(cells, schemas.CELLS).write.parquet(f"{tmp_folder}/webpage_cells.parquet")
    return tmp_folder


def test_all_regions_share_one_index(spark, two_regions):
    found = {(r.keyword, r.url): r for r in jobs.index_all_regions_coded(spark, two_regions).collect()}
    # Of the two keys for ``shared`` the smaller one, from the cells, speaks for it.
    assert set(found) == {("Ab", "a"), ("Ba", "b"), ("Cellsa", "shared")}
    ranks = {"a": 1.0, "b": 1.0, "shared": 1.0}
    for _ in range(9):
        ranks = {"a": 0.85 * (ranks["b"] + ranks["shared"]), "b": 0.85 * ranks["a"] / 2, "shared": 0.85 * ranks["a"] / 2}
    assert {u: r.rank for (_, u), r in found.items()} == pytest.approx(ranks, rel=1e-12)
    assert found["Ab", "a"].content == "text a"


def test_pages_cleaned_from_cells(spark, two_regions):
    pages = {r.url: r for r in jobs.clean_pages_from_cells(spark, two_regions).collect()}
    assert set(pages) == {"b", "shared"}
    assert (pages["b"].title, pages["b"].content, pages["b"].out_degree, pages["b"].inlinks) == ("B", "", 1, {"a": ""})


def test_a_lookup_opens_only_the_files_that_can_hold_it(spark, tmp_folder):
    rows = [(f"key {i:03d}", f"u{i}", float(i), "") for i in range(400)] + [("key 200", f"v{i}", 1.0, "") for i in range(300)]
    postings = spark.createDataFrame(rows, schemas.POSTINGS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = indexing.write_index(postings, tmp_folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = set(stored.inputFiles())
    assert len(files) >= 8

    def look_up(*keys, **how):
        asked = spark.createDataFrame([(k,) for k in keys], "keyword string")
        found = indexing.find_postings(spark, tmp_folder, asked, **how)
        held = [r for r in found.collect() if (r.keyword.startswith(keys) if how else r.keyword in keys)]
        return set(found.inputFiles()), len(held)

    one, n = look_up("key 007")
    assert len(one) == 1 and n == 1
    crowded, n = look_up("key 200")
    assert 1 < len(crowded) < len(files) and n == 301
    assert look_up("a", "key 5", "z") == (set(), 0)
    assert look_up("key 00", prefixes=True)[1] == 10 and len(look_up("key 00", prefixes=True)[0]) < 3
    assert look_up("", prefixes=True) == (files, 700)
    numbered = ordered.with_positions(spark, tmp_folder, schemas.POSTINGS).collect()
    assert [(r.keyword, r.url) for r in sorted(numbered)] == sorted((k, u) for k, u, *_ in rows)
    assert sorted(r.position for r in numbered) == list(range(1, 701))


def test_link_jobs_clean_the_crawl_once(spark, sf001):
    for job in (jobs.stub_targets, jobs.link_graph_summary, jobs.inlink_audit):
        assert "webpage.parquet" not in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_expired_versions_go(spark, tmp_folder):
    golden.crawl(spark).write.parquet(f"{tmp_folder}/webpage.parquet")
    out = f"{tmp_folder}/run"
    states = {(r.table, r.version): r.state for r in jobs.expire_snapshots(spark, tmp_folder, out).collect()}
    assert [s for (t, _), s in sorted(states.items()) if t == "pages"] == ["removed"] * 3 + ["kept"]
    assert states["rank_rounds", "round-0008"] == "removed" and states["rank_rounds", "round-0009"] == "kept"
    ranks = indexing.PageTable(spark, f"{out}/pages").read("rank").where(F.col("rank").isNotNull())
    want = {u: r for u, r in golden.CODED_9.items() if r is not None}
    assert {r.url: r.rank for r in ranks.collect()} == pytest.approx(want, abs=1e-9)
