"""Storage cells <-> typed rows.

The wide-column store keeps one cell per (row key, family, qualifier) and
version time.  Crawl rows use ``f:bas`` (base URL), ``f:st`` (status), ``p:t``
(title), ``p:c`` (content) and the dynamic families ``ol``/``il`` whose
qualifiers are link URLs.  Page rows use family ``page`` (t, c, oln, iln,
rank, key) plus ``ol``/``il``.  Anything else is ignored on decoding.

Decoding keeps the newest version of each cell (cells of one row may come from
different versions), then pivots each row's cells in one aggregation; link
maps are built from the row's link cells in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.functions import codecs, links

CELL_KEY = ["row_key", "family", "qualifier"]
LINK_FAMILIES = ("ol", "il")


def latest_cells(cells: DataFrame) -> DataFrame:
    """Newest version of every cell; exact copies count once."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max_by("value", "ts").alias("value"), F.max("ts").alias("ts")
    )


def _scalar(family: str, qualifier: str, decoded) -> F.Column:
    hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return F.max(F.when(hit, F.struct(decoded.alias("v"))))["v"]


def _link_map(family: str) -> F.Column:
    entry = F.when(
        F.col("family") == family,
        F.struct(F.col("qualifier").alias("k"), codecs.decode_text("value").alias("v")),
    )
    entries = F.sort_array(F.collect_list(entry))
    return F.when(F.size(entries) > 0, F.map_from_entries(entries))


def decode_crawl_cells(cells: DataFrame) -> DataFrame:
    """Typed crawl rows (no version time) from raw cells; one row per row key.

    Text is UTF-8 with ill-formed bytes replaced; status must be exactly four
    bytes; a row without link cells has a null map.  Cells the layout does
    not name still give their row key a row, but their bytes are dropped
    before the shuffle.
    """
    wanted = (
        ((F.col("family") == "f") & F.col("qualifier").isin("bas", "st"))
        | ((F.col("family") == "p") & F.col("qualifier").isin("t", "c"))
        | F.col("family").isin(*LINK_FAMILIES)
    )
    named = F.when(wanted, F.col("family")).otherwise(F.lit(""))
    slim = cells.select(
        "row_key",
        named.alias("family"),
        F.when(wanted, F.col("qualifier")).otherwise(F.lit("")).alias("qualifier"),
        F.when(wanted, F.col("value")).alias("value"),
        "ts",
    )
    # Dealt by row once, cells need no further move: neither to find their newest version nor to join their row.
    newest = latest_cells(slim.repartition("row_key"))
    return newest.groupBy("row_key").agg(
        _scalar("f", "bas", codecs.decode_text("value")).alias("base_url"),
        _scalar("f", "st", codecs.decode_int32("value")).alias("status"),
        _scalar("p", "t", codecs.decode_text("value")).alias("title"),
        _scalar("p", "c", codecs.decode_text("value")).alias("content"),
        _link_map("ol").alias("outlinks"),
        _link_map("il").alias("inlinks"),
    )


def _encoded_cells(rows: DataFrame, family_values: dict, *extra: str) -> DataFrame:
    """One row per cell: the given (family, qualifier) values that are not null, then all links.

    Each row is expanded once, so the rows are read once whatever the number of families.
    """

    def cell(family, qualifier, value):
        return F.struct(F.lit(family).alias("family"), qualifier.alias("qualifier"), value.alias("value"))

    def link_cells(column, family):
        return F.transform(
            F.map_entries(links.links_or_empty(column)),
            lambda e: cell(family, e["key"], codecs.encode_text(F.coalesce(e["value"], F.lit("")))),
        )

    values = F.array(*[cell(f, F.lit(q), value) for (f, q), value in family_values.items()])
    present = F.filter(values, lambda c: c["value"].isNotNull())
    cells = F.concat(present, link_cells("outlinks", "ol"), link_cells("inlinks", "il"))
    return rows.select("row_key", F.explode(cells).alias("c"), *extra).select("row_key", "c.*", *extra)


def encode_crawl_cells(crawl: DataFrame) -> DataFrame:
    """Cells of crawl versions, timed by fetch time; nulls and empty maps give none."""
    rows = crawl.dropDuplicates(["row_key", "fetch_time"]).withColumnRenamed("fetch_time", "ts")
    values = {
        ("f", "bas"): codecs.encode_text("base_url"),
        ("f", "st"): codecs.encode_int32("status"),
        ("p", "t"): codecs.encode_text("title"),
        ("p", "c"): codecs.encode_text("content"),
    }
    return _encoded_cells(rows, values, "ts")


def encode_page_cells(pages: DataFrame) -> DataFrame:
    """Cells of page rows in the page layout; a stub yields only its rank cell."""
    values = {
        ("page", "t"): codecs.encode_text("title"),
        ("page", "c"): codecs.encode_text("content"),
        ("page", "oln"): codecs.encode_int32("out_degree"),
        ("page", "iln"): codecs.encode_int32("in_degree"),
        ("page", "rank"): codecs.encode_double("rank"),
        ("page", "key"): codecs.encode_text("keyword"),
    }
    return _encoded_cells(pages.withColumnRenamed("url", "row_key"), values)


def encode_index_cells(postings: DataFrame) -> DataFrame:
    """One cell per formatted posting (keyword, url, posting), under its keyword."""
    return postings.select(
        F.col("keyword").alias("row_key"),
        F.lit("page").alias("family"),
        F.col("url").alias("qualifier"),
        codecs.encode_text("posting").alias("value"),
    )


def decode_page_cells(cells: DataFrame) -> DataFrame:
    """Page rows from page-layout cells (the inverse of ``encode_page_cells``)."""
    def page(q, decoded):
        return _scalar("page", q, decoded)

    return cells.groupBy(F.col("row_key").alias("url")).agg(
        page("t", codecs.decode_text("value")).alias("title"),
        page("c", codecs.decode_text("value")).alias("content"),
        page("oln", codecs.decode_int32("value")).alias("out_degree"),
        page("iln", codecs.decode_int32("value")).alias("in_degree"),
        _link_map("ol").alias("outlinks"),
        _link_map("il").alias("inlinks"),
        page("rank", codecs.decode_double("value")).alias("rank"),
        page("key", codecs.decode_text("value")).alias("keyword"),
    )
