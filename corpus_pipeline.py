"""Clean a document table for training: each stage works on what the one before it kept.

The stages read ``doc_id`` and ``text`` and hand on all other columns as they are, whatever
their names.  A null text is empty: it is not toxic, line dedup makes it ``''``, and texts
without words are near duplicates of each other.  Rows with a null ``doc_id`` are never
dropped as duplicates or leaks.  Labels of one kind alone reject nothing, and an empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlindex.llm.decontamination import drop_contaminated
from crawlindex.llm.line_dedup import drop_repeated_lines
from crawlindex.llm.packing import pack_with_vocabulary
from crawlindex.llm.simhash import keep_one_of_each_group
from crawlindex.llm.tables import stored
from crawlindex.llm.toxicity import drop_toxic, train_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of all labelled ones scores 0.3 or more."""
    model = train_toxicity(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    return drop_toxic(docs, model, limit=0.3)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines of 40 characters or more that 5 documents or more repeat."""
    return drop_repeated_lines(docs, min_chars=40, min_docs=5, counts=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-equal fingerprints."""
    return keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the remaining documents to windows of 2048 tokens."""
    return pack_with_vocabulary(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
