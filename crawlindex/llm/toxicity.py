"""Score documents for toxicity by their maximum-scoring passages.

Labelled documents give each word a log-odds weight, smoothed by a Dirichlet
prior.  A linear scan finds every passage whose
weights add up to more than those around it.  What such a sum means depends on
the length of the text: in a long clean text a high sum turns up by chance.
Extreme-value statistics turn the sums into surprises that are comparable
across lengths, and a logistic curve turns a document's total into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.llm.tables import stored, text_bytes, without

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights (``rest`` for all other words), the decay of chance sums and the final curve."""

    weights: dict[str, float]
    rest: float
    decay: float
    intercept: float
    slope: float

    def passages(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """All maximal passages ``(first word, end word, sum)`` and the number of words."""
        words = _WORD.findall(text.lower())
        known = self.weights
        hits = [(i, known[w]) for i, w in enumerate(words) if w in known]
        return maximal_segments(hits, self.rest), len(words)

    def surprise(self, found: list[tuple[int, int, float]], n_words: int) -> float:
        """How far the passages' sums exceed what a clean text of this length has by chance."""
        chance = math.log(n_words + 1)
        return sum(max(0.0, self.decay * total - chance) for _, _, total in found)

    def score(self, found: list[tuple[int, int, float]], n_words: int) -> float:
        """The probability that a text with these passages is toxic."""
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * self.surprise(found, n_words)))))


def maximal_segments(hits: list[tuple[int, float]], rest: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in linear time.

    ``hits`` holds ``(position, weight)`` in order; every other position weighs
    ``rest``, which is negative.  A segment is maximal if no longer or shorter
    neighbour sums to more.
    """
    found: list[list[float]] = []  # first, end, sum before it, sum at its end, previous with a lower start
    total, at = 0.0, 0
    for place, weight in hits:
        total += rest * (place - at)
        at = place + 1
        before, total = total, total + weight
        if weight <= 0:
            continue
        new = [place, place + 1, before, total]
        while True:
            j = new[4] if len(new) > 4 else len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                found.append([*new[:4], j])
                break
            new = [found[j][0], new[1], found[j][2], new[3], found[j][4]]
            del found[j:]
    return [(int(a), int(b), right - left) for a, b, left, right, _ in found]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean documents of a labelled set each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by = (Counter(), Counter())
            for data, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                by[toxic].update(set(_WORD.findall(data.as_py().decode("utf-8", "replace").lower())))
            words = list(by[0] | by[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in by)],
                ["word", "clean", "toxic"],
            )

    counts = labelled.select("data", "toxic").mapInArrow(count, "word string, clean long, toxic long")
    return counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    prior: float = 1.0,
    min_z: float = 3.0,
    rest: float = -0.2,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels(doc_id, toxic)`` without a 0 or 1 are ignored, and equal texts count
    once.  ``prior`` is each word's Dirichlet mass.  Words get a weight if
    their log-odds differ from 0 by ``min_z`` standard errors.  Labels of one kind
    alone tell nothing apart: then no word has a weight, and every text scores nearly 0.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled = stored(
        text_bytes(docs).join(F.broadcast(chosen), "doc_id").groupBy("data").agg(F.max("toxic").alias("toxic")),
        "toxicity-labelled",
    )
    words = stored(_word_counts(labelled), "toxicity-words")
    clean, toxic = (x or 0 for x in words.agg(F.sum("clean"), F.sum("toxic")).first())
    # Each word's prior mass is dealt to the two sides by their size, as if it told nothing.
    held = {"clean": prior * clean / max(1, clean + toxic), "toxic": prior * toxic / max(1, clean + toxic)}
    odds = lambda own, total: F.log((F.col(own) + held[own]) / (total + 1 - F.col(own)))
    error = F.sqrt(1 / (F.col("toxic") + held["toxic"]) + 1 / (F.col("clean") + held["clean"]))
    weight = odds("toxic", toxic) - odds("clean", clean)
    kept = (
        words.select("word", "clean", weight.alias("weight"), (weight / error).alias("z"))
        .where(F.abs("z") >= min_z)
        .orderBy("word")
        .collect()  # words of at most max_rows documents
        if clean and toxic
        else []
    )
    if not (clean and toxic):
        return ToxicityModel({}, rest, 1.0, -10.0, 0.0)
    weights = {r["word"]: r["weight"] for r in kept}
    decay = _decay([(r["weight"], (r["clean"] + 0.5) / clean) for r in kept], rest) if kept else 1.0
    model = ToxicityModel(weights, rest, decay, 0.0, 1.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.surprise(*model.passages(x.as_py().decode("utf-8", "replace"))) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], ["x", "toxic"])

    seen = labelled.select("data", "toxic").mapInArrow(measure, "x double, toxic int").toPandas()
    intercept, slope = _logistic(seen["x"].to_numpy(float), seen["toxic"].to_numpy(float))
    return ToxicityModel(weights, rest, decay, intercept, slope)


def _decay(scored: list[tuple[float, float]], rest: float) -> float:
    """The positive root of ``E[exp(root * weight)] = 1`` over the words of clean texts."""
    other = 1 - sum(p for _, p in scored)
    mean = lambda x: other * math.exp(x * rest) + sum(p * math.exp(min(x * w, 50)) for w, p in scored)
    low, high = 1e-3, 1.0
    while mean(high) < 1 and high < 64:
        high *= 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and non-negative slope of a slightly regularised logistic fit."""
    if not len(x):
        return -3.0, 1.0
    design = np.stack([np.ones_like(x), x], axis=1)
    beta = np.array([math.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)), 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        pull = np.array([1e-3, 1e-1])
        slope = design.T @ (p - y) + pull * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(pull), slope)
        beta = beta - np.clip(step, -2, 2)
    return float(beta[0]), max(0.0, float(beta[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages`` (first word, end word, sum).

    Reads ``text`` alone; a null or empty text has no passages and gets the score
    of a text without any.  Input columns of the same names are replaced, and
    every row, repeated or not, returns one row.
    """
    docs = without(docs, "toxicity", "toxic_passages")
    names = docs.columns
    text_at = [n.lower() for n in names].index("text")
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("sum", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, passages = [], []
            for value in batch.column(text_at):
                found, n_words = model.passages((value.as_py() or b"").decode("utf-8", "replace"))
                scores.append(model.score(found, n_words))
                passages.append([dict(zip(("first", "end", "sum"), p)) for p in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(passages, kind)],
                [*names, "toxicity", "toxic_passages"],
            )

    raw = docs.withColumn("text", F.col("text").cast("binary"))
    out = raw.mapInArrow(
        scan,
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw.schema)
        + ", toxicity double, toxic_passages array<struct<first: int, end: int, sum: double>>",
    )
    return out.withColumn("text", F.col("text").cast("string"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, *, limit: float = 0.3) -> DataFrame:
    """Rows of ``docs`` that score less than ``limit``, with all their columns as they are."""
    text_at = [n.lower() for n in docs.columns].index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x.as_py() or b"").decode("utf-8", "replace") for x in batch.column(text_at)]
            yield batch.filter(pa.array([model.score(*model.passages(x)) < limit for x in texts], pa.bool_()))

    raw = docs.withColumn("text", F.col("text").cast("binary"))
    return raw.mapInArrow(keep, raw.schema).withColumn("text", F.col("text").cast("string"))


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Score every document with a model that never saw a quarter of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    part = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = train_toxicity(docs, labels.where(part() != 2))
    return score_toxicity(docs, model).select(
        "doc_id",
        (part() == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )
