"""Declared schemas of every table the engine reads or writes.

The crawl and page tables come from a wide-column store, so link lists are
maps from URL to anchor text.  Each schema is declared once here and used
both to read (never inferring) and to check stored files.
"""

from __future__ import annotations

from pyspark.sql import types as T

LINKS = T.MapType(T.StringType(), T.StringType(), valueContainsNull=True)

CRAWL = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("outlinks", LINKS),
        T.StructField("inlinks", LINKS),
        T.StructField("fetch_time", T.TimestampType()),
    ]
)

# A crawl row without its version time, as decoded from storage cells.
CRAWL_ROW = T.StructType([f for f in CRAWL.fields if f.name != "fetch_time"])

CLEAN_PAGE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("out_degree", T.IntegerType()),
        T.StructField("in_degree", T.IntegerType()),
        T.StructField("outlinks", LINKS),
        T.StructField("inlinks", LINKS),
    ]
)

PAGE = T.StructType(
    list(CLEAN_PAGE.fields)
    + [
        T.StructField("rank", T.DoubleType()),
        T.StructField("keyword", T.StringType()),
    ]
)

CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

PAGE_CELLS = T.StructType([f for f in CELLS.fields if f.name != "ts"])

REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("keyword", T.StringType()),
    ]
)

HTML_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

EDGES = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("out_degree", T.IntegerType()),
    ]
)

RANKS = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("rank", T.DoubleType())]
)

POSTINGS = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("rank", T.DoubleType()),
        T.StructField("content", T.StringType()),
    ]
)

WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("occurrences", T.LongType()),
        T.StructField("rank", T.DoubleType()),
    ]
)

POSTING_ENTRY = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("rank", T.DoubleType()),
        T.StructField("content", T.StringType()),
    ]
)

NESTED_INDEX = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("postings", T.ArrayType(POSTING_ENTRY, containsNull=False)),
    ]
)


def strip_nullability(dt: T.DataType) -> T.DataType:
    """Return ``dt`` with every nullability flag set, for shape comparisons."""
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, strip_nullability(f.dataType)) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(
            strip_nullability(dt.keyType), strip_nullability(dt.valueType), True
        )
    return dt
