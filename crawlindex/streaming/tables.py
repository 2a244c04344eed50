"""Keyed state tables that micro-batches merge into.

Each micro-batch reads the state as the batches before it left it, and replaces the
parts that hold its keys; all other parts stay as they are.  The result is committed under
the number ``batch_id``.  A batch may stop anywhere and run again: it starts from the
same state, and its result takes the place of an earlier attempt.  The streaming
checkpoint records which input files each batch covered.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crawlindex.sources import snapshots
from crawlindex.sources.parts import PartedTable


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The whole table, keyed by its first column, as it is now."""
    return PartedTable(spark, path, schema).read()


def open_before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int, keys: int = 1) -> PartedTable:
    """The state table for batch ``batch_id``, keyed by its first ``keys`` columns.

    A table with later batches belongs to a stream with another checkpoint; going
    on from it would lose rows, so that is an error.
    """
    table = PartedTable(spark, path, schema, keys=keys)
    if snapshots.latest_version(spark, table.manifests) > batch_id:
        raise ValueError(f"{path} holds later batches than {batch_id}: use its checkpoint or a new folder")
    return table


def commit(df: DataFrame, table: PartedTable, parts: Collection[int], batch_id: int, deal: bool = True) -> None:
    """Replace ``parts`` by the rows of ``df`` as the state after ``batch_id``; ``deal`` as in ``PartedTable.replace``."""
    table.replace({"rows": df}, parts, version=batch_id, deal=deal)


def read_stream(spark: SparkSession, schema: T.StructType, source: str, files_per_batch=None):
    """A Parquet file stream over ``source`` (a folder, or a single file)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(source)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        # A one-file source is given as a glob matching exactly that file:
        # Spark treats a plain file path as the partition base, which must be a folder.
        source = f"{hpath.getParent().toString()}/{{{hpath.getName()}}}"
    return reader.parquet(source)


def run_to_end(writer) -> None:
    """Start a stream over everything available now and wait until it is done."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
