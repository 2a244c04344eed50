"""How text filters overlap: what each removes alone, after others, and by its fair share.

Documents are tabulated by the set of filters that they fail.  From this table
follows how many documents every set of filters removes together.  The
difference of two such counts is what one filter removes after some others, so
no order of filters is ever run.  A filter's fair share, its Shapley value, is the
exact solution of a weighted least squares problem over all sets, under the
condition that the shares add up to all removed documents.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.llm.tables import stored

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that continue a UTF-8 character and so are no code points of their own.
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = re.compile(rb"[#$%&*|]")
FILTERS = "ABCDE"


def _failed(data: bytes) -> int:
    """The filters that a text fails by itself, as bits: A 1, B 2, C 4, D 8."""
    words = data.split()  # for bytes: exactly the six ASCII blanks
    n_chars = len(data.translate(None, _CONTINUED))
    n_capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * n_capitals > 10 * n_chars) << 2
        | (_SYMBOLS.search(data) is not None) << 3
    )


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``(doc_id, part, failed)`` for every row: the filters that its text fails, as bits.

    A (1): under 100 words.  B (2): under 80 % of the words differ.  C (4): over
    10 % of the characters are A-Z.  D (8): a character of ``#$%&*|``.  E (16): a
    smaller ``doc_id`` has the same text.  A null text is empty, a null part ``''``,
    and a null ``doc_id`` counts as the largest.  Rows repeated with one ``doc_id``
    are no copies of each other.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array([_failed(x) for x in texts], pa.int32()),
                    pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in texts], pa.binary()),
                ],
                ["doc_id", "part", "failed", "digest"],
            )

    raw = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"),
    )
    texts = stored(raw.mapInArrow(scan, "doc_id long, part string, failed int, digest binary"), "failed-filters")
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(0))
    # Both columns are the key, so copies of one text are dealt to many tasks.
    return texts.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(F.coalesce("first", F.lit(16))).alias("failed")
    )


def shapley_values(removed: Sequence[int], n: int) -> list[Fraction]:
    """Each filter's exact share of what all ``n`` remove; ``removed[s]`` is what the set ``s`` removes.

    Minimises the weighted squares of ``removed[s] - sum(shares in s)`` over all
    sets but the empty and the whole one, whose sum is the condition.
    """
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for s in range(1, 2**n - 1):
        size = s.bit_count()
        weight = Fraction(n - 1, math.comb(n, size) * size * (n - size))
        inside = [i for i in range(n) if s >> i & 1]
        for i in inside:
            rows[i][n + 1] += weight * removed[s]
            for j in inside:
                rows[i][j] += weight
    for i in range(n):  # the condition and its multiplier
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1] = Fraction(removed[2**n - 1])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n + 1] for row in rows[:n]]


def _removed_by_set(counts: dict[int, int], n: int) -> list[int]:
    """How many documents each set of filters removes, from counts by failed filters."""
    return [sum(c for failed, c in counts.items() if failed & s) for s in range(2**n)]


def filter_steps(tallies: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, for each part.

    ``tallies(part, failed, documents, good, toxic)`` counts documents by the
    filters they fail.  Returns ``part, filter_order, step, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley``; the last is the
    filter's share times the number of orders.  The rows grow with the factorial of
    the filters, but not with the documents.
    """
    n = len(filters)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{x} long" for x in names)

    def report(table: pa.Table) -> pa.Table:
        columns = table.to_pydict()
        every, good, toxic = (
            _removed_by_set(dict(zip(columns["failed"], columns[x])), n) for x in ("documents", "good", "toxic")
        )
        total, whole = sum(columns["documents"]), 2**n - 1
        shares = [int(x * math.factorial(n)) for x in shapley_values(every, n)]
        rows = []
        for order in permutations(range(n)):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed = every[after] - every[before]
                rows.append(
                    (
                        columns["part"][0],
                        "".join(filters[x] for x in order),
                        step,
                        total - every[after],
                        removed,
                        every[1 << i] - removed,
                        every[whole] - every[whole & ~(1 << i)],
                        good[after] - good[before],
                        toxic[after] - toxic[before],
                        shares[i],
                    )
                )
                before = after
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(names)]
        return pa.table(
            [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=["part", "filter_order", "step", *names]
        )

    return tallies.groupBy("part").applyInArrow(report, schema)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``filter_steps`` of the five text filters over all of ``docs``, by the values of ``part``.

    ``labels(doc_id, quality, toxic)`` tell good (quality 1) and toxic (1) documents;
    of repeated labels the largest counts, and documents without one are neither.
    No documents give no rows.  Other columns are not read.
    """
    known = (
        labels.where("doc_id is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    )
    tallies = (
        failed_filters(docs, part)
        .join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("documents"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )
    return filter_steps(tallies)


def filter_interactions(spark, folder: str) -> DataFrame:
    """How five text filters overlap in each language of a folder's documents."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
