"""Tables of which a write replaces only the parts and column groups that changed."""

import glob

import pytest
from pyspark.sql import functions as F

from crawlindex import jobs, schemas
from crawlindex.operators import merge
from crawlindex.plans.pages import PageTable
from crawlindex.sources import snapshots


def _files(folder, group):
    return set(glob.glob(f"{folder}/{group}/**/*.parquet", recursive=True))


def _rows(df):
    return {r.url: r.asDict() for r in df.collect()}


@pytest.fixture()
def pages(spark, sf001):
    return jobs.scan_pages(spark, sf001)


def test_an_update_leaves_text_and_links_untouched(spark, pages, tmp_folder):
    table = PageTable.holding(pages, tmp_folder, parts=4)
    before = {g: _files(tmp_folder, g) for g in ("text", "links", "marks")}
    assert len(before["text"]) == 4
    urls = sorted(_rows(pages))[:3]
    updates = spark.createDataFrame([(urls[0], 7.5), (urls[1], None), ("new", 1.0)], "url string, rank double")
    table.upsert(updates)
    assert _files(tmp_folder, "text") == before["text"] and _files(tmp_folder, "links") == before["links"]
    assert _files(tmp_folder, "marks") > before["marks"]
    assert _rows(table.read()) == _rows(merge.upsert_columns(pages, updates))
    table.release()


def test_one_merged_page_writes_one_part(spark, pages, tmp_folder):
    table = PageTable.holding(pages, tmp_folder, parts=4)
    before = {g: _files(tmp_folder, g) for g in ("text", "links", "marks")}
    url = min(_rows(pages.where("title is not null")))
    fresh = spark.createDataFrame([(url, "Fresh", "text", 1, 0, {"x": "y"}, {})], schemas.CLEAN_PAGE)
    table.merge(fresh)
    for group, new in (("text", 1), ("links", 1), ("marks", 0)):
        assert len(_files(tmp_folder, group) - before[group]) == new
    assert _rows(PageTable(spark, tmp_folder).read()) == _rows(merge.merge_pages(pages, fresh))


def test_a_new_table_writes_text_and_links_once(spark, pages, tmp_folder):
    table = PageTable(spark, tmp_folder, parts=4)
    table.restart(pages)
    assert len(_files(tmp_folder, "text") | _files(tmp_folder, "links")) == 4
    both = table.read("title", "outlinks")
    assert "Join" not in both._jdf.queryExecution().executedPlan().toString()
    assert _rows(both) == _rows(pages.select("url", "title", "outlinks"))
    table.merge(spark.createDataFrame([("new", "New", "text", 0, 0, {}, {})], schemas.CLEAN_PAGE))
    assert set(_rows(table.read("title", "outlinks"))) == {*_rows(pages), "new"}
    table.release()


def test_a_stopped_write_loses_nothing(spark, pages, tmp_folder, monkeypatch):
    table = PageTable.holding(pages, tmp_folder, parts=4)
    old = table.read("rank")

    def stop(*args, **kwargs):
        raise InterruptedError

    updates = pages.select("url", F.lit(2.0).alias("rank"))
    with monkeypatch.context() as patched:
        patched.setattr(snapshots, "write_snapshot", stop)
        with pytest.raises(InterruptedError):
            table.upsert(updates)
    assert _rows(table.read()) == _rows(pages)
    table.upsert(updates)
    assert {r.rank for r in table.read("rank").collect()} == {2.0}
    assert _rows(old) == _rows(pages.select("url", "rank"))  # earlier readers keep what they read
    table.release()


def test_groups_join_without_a_shuffle(spark, pages, tmp_folder):
    table = PageTable.holding(pages, tmp_folder)
    entries = len(spark.catalog.listTables())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = table.read()
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        narrow = table.read("rank")._jdf.queryExecution().executedPlan().toString()
        assert "marks" in narrow and "text" not in narrow and "Join" not in narrow
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        table.release()
    assert len(spark.catalog.listTables()) == entries


def test_expired_versions_go_and_the_current_one_stays(spark, pages, tmp_folder):
    table = PageTable.holding(pages, tmp_folder, parts=4)
    first = _files(tmp_folder, "marks")
    for value in (1.0, 2.0, 3.0):
        table.upsert(pages.select("url", F.lit(value).alias("rank")))
    assert {state for _, state in table.expire(keep=2, older_than=3600)} == {"kept"}
    assert [state for _, state in table.expire(keep=2)] == ["removed", "removed", "kept", "kept"]
    left = _files(tmp_folder, "marks")
    assert not left & first and len(left) == 8
    assert len(_files(tmp_folder, "text")) == 4  # still named by the current version
    assert {r.rank for r in table.read("rank").collect()} == {3.0}
    assert _rows(table.read("title", "outlinks")) == _rows(pages.select("url", "title", "outlinks"))
    table.release()


def test_snapshots_of_other_processes_are_only_reported(spark, pages, tmp_folder, monkeypatch):
    for n in range(3):
        snapshots.write_snapshot(pages.limit(n + 1), tmp_folder)
    monkeypatch.setattr(snapshots, "_WRITTEN", set())
    assert [state for _, state in snapshots.expire(spark, tmp_folder)] == ["due", "due", "kept"]
    assert len(snapshots.all_snapshots(spark, tmp_folder)) == 3
