"""Declared-schema scans of the engine's tables.

Every scan names its schema instead of inferring one, and refuses files whose
stored columns or types differ from the declaration, so a producer changing a
type fails the job at the scan rather than corrupting results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crawlindex import schemas
from crawlindex.sources import snapshots


class SchemaMismatch(ValueError):
    """The stored files do not have the declared columns and types."""


def _check_shape(stored: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: schemas.strip_nullability(f.dataType) for f in stored.fields}
    want = {f.name: schemas.strip_nullability(f.dataType) for f in declared.fields}
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        changed = sorted(k for k in set(want) & set(have) if want[k] != have[k])
        raise SchemaMismatch(
            f"{path}: stored schema differs from the declared one "
            f"(missing={missing}, unexpected={extra}, retyped={changed})"
        )


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table (plain folder or snapshot table) with ``schema``."""
    location = snapshots.resolve(spark, path)
    _check_shape(spark.read.parquet(location).schema, schema, path)
    return spark.read.schema(schema).parquet(location)


def scan_crawl(spark: SparkSession, path: str) -> DataFrame:
    """The crawl table: every stored version and copy, as stored."""
    return scan_table(spark, path, schemas.CRAWL)


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """The page table with its nine columns, as stored."""
    return scan_table(spark, path, schemas.PAGE)


def scan_cells(spark: SparkSession, path: str) -> DataFrame:
    """Raw storage cells of the crawl table."""
    return scan_table(spark, path, schemas.CELLS)


def scan_requests(spark: SparkSession, path: str) -> DataFrame:
    """Keyword lookups sent by the search front end."""
    return scan_table(spark, path, schemas.REQUEST)


def scan_html(spark: SparkSession, path: str) -> DataFrame:
    """Raw fetched HTML pages."""
    return scan_table(spark, path, schemas.HTML_PAGE)
