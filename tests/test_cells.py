"""Storage cells: byte codecs, decoding against a plain-Python reading, round trips."""

import collections

from pyspark.sql import functions as F

from crawlindex import jobs, schemas
from crawlindex.functions import codecs
from crawlindex.sources import cells, tables
from tests import compare, golden


def test_fixed_codecs(spark):
    row = spark.range(1).select(
        F.hex(codecs.encode_int32(F.lit(2))).alias("two"),
        F.hex(codecs.encode_int32(F.lit(-2))).alias("minus_two"),
        F.hex(codecs.encode_double(F.lit(0.85))).alias("rank"),
    ).first()
    assert (row.two, row.minus_two, row.rank) == ("00000002", "FFFFFFFE", "3FEB333333333333")


def _expected(raw):
    """Decode cells the slow, obvious way: newest version per cell, then per row."""
    newest = {}
    for r in raw:
        key = (r.row_key, r.family, r.qualifier)
        if key not in newest or r.ts > newest[key][0]:
            newest[key] = (r.ts, bytes(r.value))
    out = collections.defaultdict(lambda: {"base_url": None, "status": None, "title": None,
                                           "content": None, "outlinks": None, "inlinks": None})
    names = {("f", "bas"): "base_url", ("p", "t"): "title", ("p", "c"): "content"}
    for (row_key, family, qualifier), (_, value) in newest.items():
        row = out[row_key]
        if (family, qualifier) in names:
            row[names[family, qualifier]] = value.decode("utf-8", "replace")
        elif (family, qualifier) == ("f", "st"):
            row["status"] = int.from_bytes(value, "big", signed=True) if len(value) == 4 else None
        elif family in ("ol", "il"):
            column = "outlinks" if family == "ol" else "inlinks"
            row[column] = row[column] or {}
            row[column][qualifier] = value.decode("utf-8", "replace")
    return out


def test_decoding_matches_a_plain_reading(spark, sf01):
    raw_df = tables.scan_cells(spark, f"{sf01}/webpage_cells.parquet")
    want = _expected(raw_df.collect())
    got = {r.row_key: r.asDict() for r in cells.decode_crawl_cells(raw_df).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for column, value in row.items():
            assert got[key][column] == value, (key, column)


def _rows(df):
    return sorted(
        (tuple(compare.normalize(r[i], f.dataType) for i, f in enumerate(df.schema.fields)) for r in df.collect()),
        key=repr,
    )


def test_decoding_inverts_encoding(spark, sf01):
    crawl = tables.scan_crawl(spark, f"{sf01}/webpage.parquet")
    latest = crawl.groupBy("row_key").agg(F.max_by(F.struct(*crawl.columns[1:]), "fetch_time").alias("v")).select("row_key", "v.*")
    back = cells.decode_crawl_cells(cells.encode_crawl_cells(latest))
    expect = latest.drop("fetch_time").select(
        *[F.when(F.size(c) > 0, F.col(c)).alias(c) if c in ("outlinks", "inlinks") else F.col(c)
          for c in schemas.CRAWL_ROW.fieldNames()]
    )
    assert _rows(back.select(*schemas.CRAWL_ROW.fieldNames())) == _rows(expect)


def test_page_cells_round_trip(spark, sf01):
    pages = tables.scan_pages(spark, f"{sf01}/page_state.parquet")
    back = cells.decode_page_cells(cells.encode_page_cells(pages))
    got = {r.url: r for r in back.collect()}
    for r in pages.collect():
        g = got[r.url]
        assert g.rank == r.rank and g.keyword == r.keyword and g.title == r.title
        assert g.out_degree == r.out_degree and (g.outlinks or {}) == (r.outlinks or {})


def test_stub_yields_only_its_rank_cell(spark):
    stub = spark.createDataFrame([("x", None, None, None, None, None, None, 0.85, None)], schemas.PAGE)
    got = [(r.family, r.qualifier, bytes(r.value).hex()) for r in cells.encode_page_cells(stub).collect()]
    assert got == [("page", "rank", "3feb333333333333")]


def test_golden_crawl_round_trip(spark):
    crawl = golden.crawl(spark)
    encoded = cells.encode_crawl_cells(crawl)
    assert encoded.filter("family = 'f' AND qualifier = 'st'").count() == 9


def test_row_with_only_ignored_cells_still_has_a_row(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    raw = spark.createDataFrame(
        [("r1", "f", "ts", b"\x00" * 8, t), ("r1", "mtdt", "x", b"1", t), ("r2", "p", "t", b"T", t)],
        schemas.CELLS,
    )
    got = {r.row_key: r for r in cells.decode_crawl_cells(raw).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].title is None and got["r1"].outlinks is None and got["r2"].title == "T"


def test_index_cells_hold_rank_and_text(spark, sf001):
    built = {(r.keyword, r.url): (round(r.rank, 6), r.content) for r in jobs.build_index(spark, sf001).collect()}
    found = {}
    for r in jobs.encode_index_cells(spark, sf001).collect():
        value = bytes(r.value).decode()
        end = value.index(".") + 7
        found[r.row_key, r.qualifier] = (float(value[:end]), value[end:])
    assert found.keys() == built.keys()
    assert all(abs(found[k][0] - built[k][0]) < 2e-6 and found[k][1] == built[k][1] for k in built)


def test_fetch_list_names_what_is_no_page(spark, sf001):
    crawl = jobs.latest_crawl_versions(spark, sf001).collect()
    pages = {r.url: r for r in jobs.clean_pages(spark, sf001).collect()}
    ranks = {r.url: r.rank for r in jobs.pagerank_coded(spark, sf001).collect()}
    tried = {}
    for r in crawl:
        tried[r.base_url] = max(tried.get(r.base_url, r.fetch_time), r.fetch_time)
    known = (set(tried) | {u for p in pages.values() for u in p.outlinks}) - {None, ""} - set(pages)
    found = {r.url: (r.rank, r.last_tried) for r in jobs.fetch_list(spark, sf001).collect()}
    assert {u: v[1] for u, v in found.items()} == {u: tried.get(u) for u in known}
    assert all((v[0] is None) == (ranks.get(u) is None) for u, v in found.items())


def test_cells_are_moved_once(spark, sf001):
    plan = jobs.decode_crawl_cells(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
