"""Snapshot tables, sorted index files, declared-schema scans and HTML parsing."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlindex import jobs, schemas
from crawlindex.operators import clean
from crawlindex.plans import indexing
from crawlindex.sources import html, snapshots, tables
from tests import golden


def test_writing_again_replaces_and_old_readers_keep_their_snapshot(spark, tmp_folder):
    pages = clean.clean_pages(golden.crawl(spark))
    first = indexing.write_pages(pages, tmp_folder)
    assert first.count() == 7
    second = indexing.write_pages(pages.filter(F.col("url") != "a"), tmp_folder)
    assert second.count() == 6
    assert first.count() == 7
    assert snapshots.read_snapshot(spark, tmp_folder).count() == 6


def test_written_pages_read_back_unchanged(spark, sf01, tmp_folder):
    stored = jobs.write_pages(spark, sf01, tmp_folder)
    fresh = jobs._clean(spark, sf01)
    got = {r.url: r.asDict() for r in stored.collect()}
    want = {r.url: r.asDict() for r in fresh.collect()}
    assert got == want


def test_index_files_follow_keyword_order(spark, sf01, tmp_folder):
    stored = jobs.write_index(spark, sf01, tmp_folder)
    folder = snapshots.current_snapshot(spark, tmp_folder).replace("file:", "")
    spans = []
    for path in sorted(glob.glob(f"{folder}/part-*.parquet")):
        table = pq.read_table(path, columns=["keyword", "url"]).to_pylist()
        if table:
            keys = [(r["keyword"].encode(), r["url"].encode()) for r in table]
            assert keys == sorted(keys)
            spans.append((keys[0], keys[-1]))
    for (_, end), (start, _) in zip(spans, spans[1:]):
        assert end < start
    assert len(spans) >= 1 and stored.count() > 0


def test_scan_refuses_a_changed_schema(spark, tmp_folder):
    spark.range(3).withColumnRenamed("id", "url").write.parquet(tmp_folder + "/bad")
    with pytest.raises(tables.SchemaMismatch):
        tables.scan_pages(spark, tmp_folder + "/bad")


def test_html_to_crawl(spark):
    # Made-up pages for the test.
    pages = spark.createDataFrame(
        [
            (1, "https://h.test/a/b.html", "<html><head><title>A &amp; B</title><script>x<y</script></head>"
             "<body><a href=\"/c\">See <b>C</b></a> <a href='d.html'>D</a><a href=\"/c\">again</a>"
             "<a href='../c#x'>up</a><a href='?x=1'>query</a><a href='mailto:x@h.test'>mail</a>"
             "<a href='javascript:go()'>run</a><a href='./e/../f/'>steps</a></body></html>"),
            (2, "https://h.test/c", "<title>C</title><p>text</p><a href=\"https://h.test/a/b.html\">back</a>"),
        ],
        schemas.HTML_PAGE,
    )
    rows = {r.base_url: r for r in html.html_to_crawl(pages).collect()}
    a = rows["https://h.test/a/b.html"]
    assert a.title == "A & B" and a.row_key == "test.h:https/a/b.html" and a.status == 2
    assert a.outlinks == {"https://h.test/c": "See C", "https://h.test/a/d.html": "D",
                          "https://h.test/a/b.html?x=1": "query", "https://h.test/a/f/": "steps"}
    assert a.inlinks == {"https://h.test/c": "back"}
    assert rows["https://h.test/c"].inlinks == {"https://h.test/a/b.html": "See C"}
    assert "x<y" not in a.content
