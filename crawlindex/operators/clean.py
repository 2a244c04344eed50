"""Cleaning: crawl rows to the page table.

Per crawl key only the newest version counts.  Fetched versions (status 2)
with a base URL are kept, missing text becomes '', link maps are carried
verbatim with their entry counts, and each URL keeps the record with the
smallest crawl key; the links of other records for the URL are not merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex import schemas
from crawlindex.functions import links, text
from crawlindex.operators import crawl as crawl_ops

PAGE_COLUMNS = [f.name for f in schemas.CLEAN_PAGE.fields]


def page_rows(crawl_rows: DataFrame) -> DataFrame:
    """Fetched, URL-bearing rows shaped as page rows, still keyed by row_key."""
    kept = crawl_ops.has_url(crawl_ops.filter_fetched(crawl_rows))
    return kept.select(
        "row_key",
        F.col("base_url").alias("url"),
        text.or_empty("title").alias("title"),
        text.or_empty("content").alias("content"),
        links.link_count("outlinks").alias("out_degree"),
        links.link_count("inlinks").alias("in_degree"),
        links.links_or_empty("outlinks").alias("outlinks"),
        links.links_or_empty("inlinks").alias("inlinks"),
    )


def one_page_per_url(rows: DataFrame) -> DataFrame:
    """Keep, per URL, the row with the smallest crawl key.

    ``min_by`` aggregates partially before the shuffle, so a URL that many
    crawl keys redirect to sends one record per map task, not all of them.
    """
    payload = [c for c in PAGE_COLUMNS if c != "url"]
    first = F.min_by(F.struct(*payload), F.col("row_key")).alias("p")
    return rows.groupBy("url").agg(first).select("url", "p.*")


def clean_rows(crawl_rows: DataFrame) -> DataFrame:
    """Page table from crawl rows that already hold one version per crawl key."""
    return one_page_per_url(page_rows(crawl_rows))


def clean_pages(crawl: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Page table from the crawl export (versions and copies included).

    ``rows`` are crawl rows of another region with other keys, one per key.

    Each URL's row is chosen first; then only fetched rows are joined to the
    choice.  The join and the removal of copies share one shuffle and sort, and
    columns that the caller does not use are never read.
    """
    key = [*crawl_ops.VERSION_KEY, "base_url"]
    fetched = crawl_ops.has_url(crawl_ops.filter_fetched(crawl.select(*schemas.CRAWL.fieldNames())))
    speaking = crawl_ops.page_versions(crawl, rows)
    chosen = page_rows(fetched.join(speaking, key).dropDuplicates(key)).select(*PAGE_COLUMNS)
    if rows is None:
        return chosen
    others = rows.join(speaking.where("fetch_time is null").select("row_key"), "row_key", "left_semi")
    return chosen.union(page_rows(others).select(*PAGE_COLUMNS))
