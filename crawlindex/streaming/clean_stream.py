"""Cleaning as crawl rows arrive.

The stream keeps two tables: the newest version of every crawl key, and the
page table.  A micro-batch keeps only versions newer than the stored ones
(late, older versions and exact copies change nothing), then recomputes the
page rows of exactly the URLs those keys held before or hold now: a newer
version that fails the filters removes its key's earlier contribution, and
another crawl key of the URL may take over.  After the whole stream the page
table equals batch cleaning of all rows, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex import schemas
from crawlindex.operators import clean, crawl as crawl_ops
from crawlindex.streaming import tables


class CleanBatches:
    """foreachBatch function maintaining ``<out>/versions`` and ``<out>/pages``."""

    def __init__(self, out: str):
        self.versions_path = f"{out.rstrip('/')}/versions"
        self.pages_path = f"{out.rstrip('/')}/pages"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = tables.open_before(spark, self.versions_path, schemas.CRAWL, batch_id)
        pages = tables.open_before(spark, self.pages_path, schemas.CLEAN_PAGE, batch_id)
        # Narrow columns tell what is new and which URLs it concerns; text is moved once to each table.
        incoming = crawl_ops.latest_versions(batch.select("row_key", "fetch_time", "base_url"))
        known = versions.read("fetch_time", before=batch_id).withColumnRenamed("fetch_time", "_stored_time")
        newer = (
            incoming.join(known, "row_key", "left")
            .filter(F.col("_stored_time").isNull() | (F.col("fetch_time") > F.col("_stored_time")))
            .drop("_stored_time")
        )
        changed = versions.touched(newer)
        stored = versions.read(parts=changed, before=batch_id)
        arrived = versions.within(batch.select(*schemas.CRAWL.fieldNames()), changed)
        dealt = versions.deal(stored.unionByName(arrived))
        tables.commit(crawl_ops.latest_versions(dealt), versions, changed, batch_id, False)

        moved = versions.read("base_url", parts=changed, before=batch_id).join(newer.select("row_key"), "row_key", "left_semi")
        affected = moved.select("base_url").union(newer.select("base_url")).filter(F.col("base_url").isNotNull()).distinct()
        # Only the parts of the keys that speak for these URLs are read with text.
        keys = versions.read("fetch_time", "status", "base_url").join(affected, "base_url", "left_semi")
        chosen = crawl_ops.page_versions(keys)
        rows = versions.read(parts=versions.touched(chosen), bucketed=True).join(chosen.select("row_key"), "row_key", "left_semi")
        refreshed = clean.page_rows(rows).select(*clean.PAGE_COLUMNS)
        urls = affected.withColumnRenamed("base_url", "url")
        changed = pages.touched(urls)
        kept = pages.read(parts=changed, before=batch_id).join(urls, "url", "left_anti")
        tables.commit(kept.unionByName(refreshed), pages, changed, batch_id)
        versions.release()


def clean_pages_stream(
    spark, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the cleaning stream over everything in ``source``; return the page table."""
    stream = tables.read_stream(spark, schemas.CRAWL, source, files_per_batch)
    writer = (
        stream
        .writeStream.foreachBatch(CleanBatches(out))
        .option("checkpointLocation", checkpoint)
    )
    tables.run_to_end(writer)
    return tables.read_or_empty(spark, CleanBatches(out).pages_path, schemas.CLEAN_PAGE)
