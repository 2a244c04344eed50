"""Tables stored in key order, of which a lookup opens only the files that can hold its keys.

Beside each snapshot lies a small table with every file's first and last key and its
number of rows.  It tells which files a lookup needs, and at which position of the whole
table a file's rows begin.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlindex.sources import snapshots

#: Lookups for more different keys than this read all files, as they would touch most of them.
MOST_KEYS = 10_000


def write_ordered(df: DataFrame, path: str, *keys: str) -> None:
    """Commit ``df`` as the next snapshot of ``path``, its files and rows in the order of ``keys``.

    Ranges are chosen by all keys, so a first key with very many rows is split over files.
    """
    spark = df.sparkSession

    def note_files(folder: str) -> None:
        by_file = (
            spark.read.parquet(folder)
            .groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.min(F.struct(*keys)).alias("first"), F.max(keys[0]).alias("last"), F.count(F.lit(1)).alias("rows"))
        )
        by_file.coalesce(1).write.parquet(snapshots.details_of(folder))
        snapshots.note_written(snapshots.details_of(folder))

    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    snapshots.write_snapshot(ordered, path, before_commit=note_files)


def _files(spark: SparkSession, folder: str) -> list[T.Row]:
    return sorted(spark.read.parquet(snapshots.details_of(folder)).collect(), key=lambda r: tuple(r["first"]))


def _current(spark: SparkSession, path: str) -> str:
    folder = snapshots.current_snapshot(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return folder


def read_keys(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame, *, prefixes: bool = False) -> DataFrame:
    """The rows of all files that can hold a key of ``keys``, its only column, or one that begins so.

    Other keys' rows may come along.
    """
    folder = _current(spark, path)
    asked = [r[0] for r in keys.where(F.col(keys.columns[0]).isNotNull()).distinct().limit(MOST_KEYS + 1).collect()]
    if len(asked) > MOST_KEYS:
        return spark.read.schema(schema).parquet(folder)
    files = _files(spark, folder)
    lasts = [r["last"] for r in files]
    needed = set()
    for key in asked:
        at = bisect_left(lasts, key)
        while at < len(files) and (files[at]["first"][0] <= key or (prefixes and files[at]["first"][0].startswith(key))):
            needed.add(at)
            at += 1
    if not needed:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{files[i]['file']}" for i in sorted(needed)])


def with_positions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows with ``position``, their place in key order from 1 on.

    A row's place in its file comes from the file itself, and the rows before the file
    from the stored counts.
    """
    folder = _current(spark, path)
    files = _files(spark, folder)
    before = accumulate((r["rows"] for r in files), initial=0)
    offsets = spark.createDataFrame([(r["file"], n) for r, n in zip(files, before)], "_file string, _before long")
    rows = spark.read.schema(schema).parquet(folder)
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed.join(offsets, "_file").select((F.col("_before") + F.col("_row") + 1).alias("position"), *rows.columns)
