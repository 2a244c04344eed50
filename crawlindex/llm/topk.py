"""Exact nearest vectors by inner product over a bit-sliced index.

A block of vectors is stored column by column and bit by bit: one bitmap per bit
of each attribute.  A query multiplies and adds whole bitmaps, which gives the
bitmaps of all scores at once.  The best rows are read off from the most
significant score bit down; rows that tie at the limit are resolved by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlindex.llm.tables import stored

#: Vectors in a block of the index and queries in a batch.
BLOCK_ROWS, BATCH_QUERIES = 16_384, 512


def quantised(vectors: DataFrame, scale: float) -> DataFrame:
    """``(vec_id, values)`` with whole-number components, without vectors that hold a null or non-finite one."""
    components = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        F.forall(components, finite)
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(components, lambda x: F.floor(x * scale).cast("long")).alias("values"),
    )


def _matrix(rows: pa.ChunkedArray) -> np.ndarray:
    """Rows of whole numbers as a matrix; shorter vectors end in zeros."""
    lists = rows.to_pylist()
    out = np.zeros((len(lists), max(map(len, lists), default=0)), np.int64)
    for i, x in enumerate(lists):
        out[i, : len(x)] = x
    return out


class BitSlices:
    """Bitmaps of a block: ``bits[attribute, bit]`` over rows, of values raised to be non-negative."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.low = values.min(axis=0, initial=0)
        raised = (values - self.low).T
        width = max(1, int(raised.max(initial=0)).bit_length())
        bits = (raised[:, None, :] >> np.arange(width)[None, :, None]) & 1
        packed = np.packbits(bits.astype(np.uint8), axis=-1, bitorder="little")
        self.bits = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[-1] % 8))).view(np.uint64)
        self.all = np.packbits(np.ones(self.rows, np.uint8), bitorder="little")
        self.all = np.pad(self.all, (0, -len(self.all) % 8)).view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of all scores from the least significant bit, and what to add to each score.

        A negative factor takes the inverted bitmaps: -q*v = q*(m - v) - q*m.
        """
        size = min(len(query), len(self.bits))
        query, low = query[:size].tolist(), self.low[:size].tolist()
        width = self.bits.shape[1]
        piles: dict[int, list[np.ndarray]] = {}
        shift = 0
        for i, q in enumerate(query):
            shift += q * low[i]
            planes = self.bits[i]
            if q < 0:
                shift += q * (2**width - 1)
                planes = ~planes & self.all
            for bit in range(abs(q).bit_length()):
                if abs(q) >> bit & 1:
                    for j in range(width):
                        piles.setdefault(bit + j, []).append(planes[j])
        out = []
        place = 0
        while piles:
            pile = np.array(piles.pop(place, [np.zeros_like(self.all)]))
            while len(pile) > 1:  # three bitmaps of one place make a sum and a carry
                if len(pile) == 2:
                    pile = np.concatenate([pile, np.zeros_like(pile[:1])])
                a, b, c = (pile[i : len(pile) // 3 * 3 : 3] for i in range(3))
                half = a ^ b
                piles.setdefault(place + 1, []).extend((a & b) | (c & half))
                pile = np.concatenate([half ^ c, pile[len(pile) // 3 * 3 :]])
            out.append(pile[0])
            place += 1
        return out, shift

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``k`` highest scores and these scores; ties go to earlier rows."""
        planes, shift = self.scores(query)
        sure, open_ = np.zeros_like(self.all), self.all
        for plane in reversed(planes):
            higher = open_ & plane
            if int(np.bitwise_count(sure | higher).sum()) > k:
                open_ = higher
            else:
                sure, open_ = sure | higher, open_ & ~plane
        rows = _positions(sure)
        rows = np.concatenate([rows, _positions(open_)[: max(0, k - len(rows))]])
        score = np.full(len(rows), shift, np.int64)
        for bit, plane in enumerate(planes):
            score += ((plane[rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << bit
        return rows, score


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 20, scale: float = 64) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables hold ``vec_id, embedding``; components become ``floor(scale *
    x)``.  Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller ``vec_id``, and a query with fewer than ``k`` others returns all of
    them.  Vectors that are null or hold a null or non-finite component take no
    part; missing last components count as 0, and of repeated ids one row does.
    Scores must fit 63 bits.
    """
    rows = stored(quantised(vectors, scale).dropDuplicates(["vec_id"]), "vectors")
    asked = quantised(queries, scale).dropDuplicates(["vec_id"])
    n_blocks = rows.count() // BLOCK_ROWS + 1

    def grouped(table: DataFrame, parts: int, name: str) -> DataFrame:
        return table.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)).agg(
            F.array_sort(F.collect_list(F.struct("vec_id", "values"))).alias(f"{name}_rows")
        )

    blocks = grouped(rows, n_blocks, "block")
    batches = grouped(asked, asked.count() // BATCH_QUERIES + 1, "batch")
    pairs = blocks.crossJoin(batches).repartition("block", "batch")

    def search(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for at in range(table.num_rows):
                block, batch = (table.column(n)[at].values for n in ("block_rows", "batch_rows"))
                ids = block.field("vec_id").to_numpy()
                index = BitSlices(_matrix(block.field("values")))
                found = []
                for query, values in zip(batch.field("vec_id").to_pylist(), _matrix(batch.field("values"))):
                    best, score = index.top(values, k + 1)
                    other = ids[best] != query
                    found.append((np.full(other.sum(), query), ids[best][other], score[other]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"]
                )

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        pairs.select("block_rows", "batch_rows")
        .mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)
