"""Decoding storage cells as they arrive.

The stream keeps the newest version of every cell and the decoded rows.  A
micro-batch keeps the cells newer than the stored version of the same cell
(older versions arriving late and exact copies change nothing) and re-decodes
only the row keys those cells belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex import schemas
from crawlindex.sources import cells as cell_ops
from crawlindex.streaming import tables

LATEST_CELL = schemas.CELLS


class CellBatches:
    """foreachBatch function maintaining ``<out>/cells`` and ``<out>/rows``."""

    def __init__(self, out: str):
        self.cells_path = f"{out.rstrip('/')}/cells"
        self.rows_path = f"{out.rstrip('/')}/rows"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Dealt by whole cell keys, as one row can hold very many cells.
        cells = tables.open_before(spark, self.cells_path, LATEST_CELL, batch_id, keys=len(cell_ops.CELL_KEY))
        rows = tables.open_before(spark, self.rows_path, schemas.CRAWL_ROW, batch_id)
        incoming = cell_ops.latest_cells(batch).select(*LATEST_CELL.fieldNames())
        arrived = cells.touched(incoming)
        stored = cells.read(parts=arrived, before=batch_id)
        known = stored.select(*cell_ops.CELL_KEY, F.col("ts").alias("_stored_ts"))
        newer = (
            incoming.join(known, cell_ops.CELL_KEY, "left")
            .filter(F.col("_stored_ts").isNull() | (F.col("ts") > F.col("_stored_ts")))
            .drop("_stored_ts")
        )
        changed = cells.touched(newer)
        kept = cells.read(parts=changed, before=batch_id).join(newer.select(*cell_ops.CELL_KEY), cell_ops.CELL_KEY, "left_anti")
        tables.commit(kept.unionByName(newer), cells, changed, batch_id)

        touched = newer.select("row_key").distinct()
        current = cells.read().join(touched, "row_key", "left_semi")
        redecoded = cell_ops.decode_crawl_cells(current).select(*schemas.CRAWL_ROW.fieldNames())
        changed = rows.touched(touched)
        kept = rows.read(parts=changed, before=batch_id).join(touched, "row_key", "left_anti")
        tables.commit(kept.unionByName(redecoded), rows, changed, batch_id)


def decode_cells_stream(
    spark, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the decoding stream over everything in ``source``; return the rows table."""
    stream = tables.read_stream(spark, schemas.CELLS, source, files_per_batch)
    writer = (
        stream
        .writeStream.foreachBatch(CellBatches(out))
        .option("checkpointLocation", checkpoint)
    )
    tables.run_to_end(writer)
    return tables.read_or_empty(spark, CellBatches(out).rows_path, schemas.CRAWL_ROW)
