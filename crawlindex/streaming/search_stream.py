"""Answering keyword lookups as they arrive.

The index is fixed for the run: its best postings per keyword are stored once
as one row per keyword.  The request stream drops repeated request ids with
Spark's state store (a late request is still new, so it is answered), strips
the keyword like an index key and joins the stored lists; answers go to a
Parquet file sink, whose commit log makes each answer appear exactly once even
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crawlindex import schemas
from crawlindex.operators import search
from crawlindex.sources import snapshots
from crawlindex.streaming import tables

ANSWERS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("rank", T.DoubleType()),
    ]
)


def store_hit_lists(postings: DataFrame, path: str, k: int = 10) -> DataFrame:
    """Commit the top-``k`` list of every keyword (one row per keyword)."""
    snapshots.write_snapshot(search.keyword_hit_lists(postings, k), path)
    return snapshots.read_snapshot(postings.sparkSession, path)


def keyword_search_stream(
    spark,
    source: str,
    hit_lists: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Answer every request in ``source`` once; return the answers table."""
    stream = tables.read_stream(spark, schemas.REQUEST, source, files_per_batch)
    asked = search.request_keywords(stream.dropDuplicates(["request_id"]))
    answers = search.answer_requests(asked, hit_lists)
    writer = (
        answers.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    tables.run_to_end(writer)
    return spark.read.schema(ANSWERS).parquet(out)
