"""Row-level work on crawl rows: version handling, filters, defaults, link lists.

The crawl export can hold exact copies of a row and several versions of one
crawl key.  A version is identified by ``(row_key, fetch_time)``; operators
that look at stored versions count each version once, and
``latest_versions`` reduces the export to what a table scan sees: the newest
version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.functions import links, text

VERSION_KEY = ["row_key", "fetch_time"]


def distinct_versions(crawl: DataFrame, *columns: str) -> DataFrame:
    """One row per stored version, keeping ``columns`` (all when none given).

    Rows equal in ``(row_key, fetch_time)`` are copies, so the key alone
    identifies them; the aggregation combines copies before the shuffle.
    """
    if columns:
        wanted = VERSION_KEY + [c for c in columns if c not in VERSION_KEY]
    else:
        wanted = crawl.columns
    return crawl.select(*wanted).dropDuplicates(VERSION_KEY)


def latest_versions(crawl: DataFrame) -> DataFrame:
    """The newest version of each crawl key, all columns as stored."""
    payload = [c for c in crawl.columns if c != "row_key"]
    newest = F.max_by(F.struct(*payload), F.col("fetch_time")).alias("v")
    return crawl.groupBy("row_key").agg(newest).select("row_key", "v.*")


def page_versions(crawl: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The (row_key, fetch_time, base_url) that speaks for each URL of the export.

    It is the smallest crawl key whose newest version was fetched and has that URL.
    ``rows`` are crawl rows of another region, one per key; they have no fetch_time.
    Reads four narrow columns, so text is not moved to make the choice.
    """
    newest = latest_versions(crawl.select(*VERSION_KEY, "status", "base_url"))
    if rows is not None:
        newest = newest.union(rows.select("row_key", F.lit(None).cast("timestamp"), "status", "base_url"))
    smallest = F.min_by(F.struct(*VERSION_KEY), F.col("row_key")).alias("v")
    return has_url(filter_fetched(newest)).groupBy("base_url").agg(smallest).select("v.*", "base_url")


def filter_fetched(crawl: DataFrame, status: int = 2) -> DataFrame:
    """Rows whose fetch status equals ``status``; null and others are dropped."""
    return crawl.filter(F.col("status") == F.lit(status))


def default_text(crawl: DataFrame) -> DataFrame:
    """Null title or content becomes ''; other values are kept exactly."""
    return crawl.withColumn("title", text.or_empty("title")).withColumn(
        "content", text.or_empty("content")
    )


def has_url(crawl: DataFrame) -> DataFrame:
    """Rows whose base URL is neither null nor ''."""
    return crawl.filter(F.col("base_url").isNotNull() & (F.col("base_url") != ""))


def rekey_by_url(crawl: DataFrame) -> DataFrame:
    """The base URL, verbatim, becomes the row identity ``url``."""
    return has_url(crawl).withColumnRenamed("base_url", "url")


def outlink_list(crawl: DataFrame, *keys: str) -> DataFrame:
    """One row per outlinks entry: ``keys``, target and anchor text."""
    keys = keys or tuple(VERSION_KEY)
    return crawl.select(
        *keys, F.explode("outlinks").alias("target", "anchor")
    )


def inlink_list(crawl: DataFrame, *keys: str) -> DataFrame:
    """One row per recorded inlinks entry: ``keys``, source and anchor text."""
    keys = keys or tuple(VERSION_KEY)
    return crawl.select(*keys, F.explode("inlinks").alias("source", "anchor"))


def out_degree(crawl: DataFrame) -> DataFrame:
    """Number of outlinks entries, a '' key and self-links included; 0 if none."""
    return crawl.withColumn("out_degree", links.link_count("outlinks"))


def in_degree(crawl: DataFrame) -> DataFrame:
    """Number of recorded inlinks entries as the crawler supplied them."""
    return crawl.withColumn("in_degree", links.link_count("inlinks"))


def dedup_by_url(crawl: DataFrame) -> DataFrame:
    """One crawl record per base URL: the one with the smallest crawl key.

    ``crawl`` holds one version per crawl key (see ``latest_versions``).
    Returns url, the winning row_key, its status and fetch_time, and ``keys``,
    the number of crawl keys sharing the URL.  The smallest-key choice is a
    partial aggregate, so a URL many keys redirect to is reduced before the
    shuffle instead of landing whole in one task.
    """
    rows = rekey_by_url(crawl)
    winner = F.min_by(F.struct("row_key", "status", "fetch_time"), F.col("row_key"))
    return (
        rows.groupBy("url")
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("keys"))
        .select("url", "w.row_key", "w.status", "w.fetch_time", "keys")
    )
