"""Pack documents into training windows together with their lexical neighbours.

Documents become token ids.  Whole windows are cut off at once; what remains of
each document goes to a shard of a BM25 index over token ids.  Within its shard
a seed document asks for unused neighbours, and these fill its window; the last
one is cut to fit and what is left of it opens the next window.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.llm.tables import stored, text_bytes
from crawlindex.llm.tokens import TokenIds

#: Documents in one shard of the index, neighbours returned and terms asked for by a search.
SHARD_DOCS, NEIGHBOURS, QUERY_TERMS = 4096, 32, 16
_K1, _B = 1.2, 0.75
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _tokenised(docs: DataFrame, tokenizer_json: str, window: int, end_id: int) -> DataFrame:
    """Each document's whole windows as checksums and its remaining ids, with a route.

    Texts with the same rare tokens have like routes, and so tend to meet in one shard.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TokenIds(tokenizer_json)
        order = _token_order(tokenizer.size)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            sizes, sums, rests, routes = [], [], [], []
            for data in batch.column(1):
                ids = tokenizer.encode(data.as_py().decode("utf-8", "replace")) + end
                whole = len(ids) // (4 * window) * 4 * window
                sizes.append(len(ids) // 4)
                sums.append([zlib.crc32(ids[i : i + 4 * window]) for i in range(0, whole, 4 * window)])
                rest = np.frombuffer(ids[whole:], "<u4")
                rests.append(ids[whole:])
                routes.append(_route(rest, order))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(sums, pa.list_(pa.int64())),
                    pa.array(rests, pa.binary()),
                    pa.array(routes, pa.int64()),
                ],
                ["doc_id", "doc_tokens", "whole", "rest", "route"],
            )

    return text_bytes(docs).mapInArrow(
        scan, "doc_id long, doc_tokens long, whole array<long>, rest binary, route long"
    )


def _token_order(size: int) -> np.ndarray:
    """A random order of tokens in which rare ones tend to come first.

    A vocabulary lists its tokens from frequent to rare, so their number stands for rarity.
    """
    chance = np.random.default_rng(0).random(size)
    rarity = np.log(np.maximum(np.arange(size), 300) / 299)
    order = np.empty(size, np.int64)
    order[np.argsort(-np.log(chance) / rarity)] = np.arange(size)
    return order


def _route(ids: np.ndarray, order: np.ndarray) -> int:
    """The first three tokens of a text in that order, as one number."""
    places, route = order[ids], 0
    for _ in range(3):
        first = int(places.min()) if len(places) else 0
        route = route << 21 | first
        places = places[places > first]
    return route


def _document_counts(rests: DataFrame) -> dict[int, int]:
    """In how many documents each token occurs; at most one entry per vocabulary entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            seen = [np.unique(np.frombuffer(x.as_py(), "<u4")) for x in batch.column(0)]
            counts = np.bincount(np.concatenate(seen)) if seen else total
            size = max(len(total), len(counts))
            total = np.pad(total, (0, size - len(total))) + np.pad(counts, (0, size - len(counts)))
        tokens = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(total[tokens])], ["token", "docs"])

    sums = rests.select("rest").mapInArrow(count, "token long, docs long").groupBy("token").agg(F.sum("docs"))
    return dict(sums.toLocalIterator())


class Shard:
    """A BM25 inverted index over the ids of some documents, which are used up one by one."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.unused = np.ones(len(texts), bool)
        self._next = 0
        self._rarity = rarity
        terms, counts = zip(*(np.unique(t, return_counts=True) for t in texts))
        self._terms = terms
        doc = np.repeat(np.arange(len(texts)), [len(t) for t in terms])
        size = np.array([len(t) for t in texts], float)[doc]
        term, count = np.concatenate(terms), np.concatenate(counts)
        weight = rarity[term] * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * size / mean_length))
        order = np.argsort(term, kind="stable")
        self._doc, self._weight = doc[order], weight[order]
        self._starts = np.searchsorted(term[order], np.arange(len(rarity) + 1))

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share the seed's rarest tokens, best first."""
        terms = self._terms[seed]
        if len(terms) > QUERY_TERMS:
            shared = self._starts[terms + 1] - self._starts[terms] > 1
            value = np.where(shared, self._rarity[terms], -1.0)
            terms = terms[np.argpartition(-value, QUERY_TERMS)[:QUERY_TERMS]]
        ranges = [slice(self._starts[t], self._starts[t + 1]) for t in terms]
        docs = np.concatenate([self._doc[r] for r in ranges])
        found = np.bincount(docs, np.concatenate([self._weight[r] for r in ranges]), len(self.unused))
        found *= self.unused
        best = np.argpartition(-found, NEIGHBOURS)[:NEIGHBOURS] if len(found) > NEIGHBOURS else np.arange(len(found))
        best = best[found[best] > 0]
        return best[np.lexsort((best, -found[best]))]

    def any_unused(self) -> int | None:
        while self._next < len(self.unused) and not self.unused[self._next]:
            self._next += 1
        return self._next if self._next < len(self.unused) else None


def fill_windows(shard: Shard, sizes: list[int], window: int, filled: int = 0) -> Iterator[tuple[int, int, int]]:
    """``(document, start, length)`` in packing order; the caller's running total marks the windows.

    Neighbours that fit whole are taken first, and the best of the rest is cut.
    """
    seed = None
    while True:
        found = shard.neighbours(seed) if seed is not None else np.zeros(0, int)
        room = window - filled % window
        cut = None
        for doc in found.tolist():
            if sizes[doc] <= room:
                shard.unused[doc] = False
                yield doc, 0, sizes[doc]
                filled, room = filled + sizes[doc], room - sizes[doc]
                if not room:
                    break
            elif cut is None:
                cut = doc
        seed = shard.any_unused() if cut is None else cut
        if seed is None:
            return
        shard.unused[seed] = False
        first = min(room or window, sizes[seed])
        yield seed, 0, first
        if first < sizes[seed]:
            yield seed, first, sizes[seed] - first
        filled += sizes[seed]


def pack_documents(docs: DataFrame, tokenizer_json: str, *, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Deal every token of ``docs`` to windows of ``window`` tokens.

    Returns a row per piece: ``doc_id, start`` (the document's ids before it),
    ``length, ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens, sequence_id`` and ``offset`` in that window.  Every document
    ends with ``end_id``; a null or empty text is that id alone.  Only the last
    window of each task is padded.  Repeated rows are packed once each, and other
    columns are not read.
    """
    tokens = stored(_tokenised(docs, tokenizer_json, window, end_id), "packing-tokens")
    n_docs, mean = tokens.where("length(rest) > 0").agg(F.count("*"), F.avg(F.length("rest") / 4)).first()
    counts = _document_counts(tokens)
    rarity = np.zeros(max(counts, default=0) + 1)
    for token, n in counts.items():
        rarity[token] = np.log1p((n_docs - n + 0.5) / (n + 0.5))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence = TaskContext.get().partitionId() << 32
        filled = 0
        for batch in _of_size(batches, SHARD_DOCS):
            texts = [np.frombuffer(x.as_py(), "<u4") for x in batch["rest"]]
            ids, totals = batch["doc_id"].to_pylist(), batch["doc_tokens"].to_pylist()
            rows = []
            for doc, start, length in fill_windows(Shard(texts, rarity, mean), [len(t) for t in texts], window, filled):
                before = totals[doc] - len(texts[doc]) + start
                crc = zlib.crc32(texts[doc][start : start + length].tobytes())
                sequence = 2 * (first_sequence + filled // window) + 1
                rows.append((ids[doc], before, length, crc, totals[doc], sequence, filled % window))
                filled += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)], [x.split()[0] for x in _PIECE.split(", ")]
            )

    whole = tokens.where("size(whole) > 0").select(
        "doc_id", "doc_tokens", F.posexplode("whole").alias("at", "ids_crc32")
    )
    ready = whole.select(
        "doc_id",
        (F.col("at").cast("long") * window).alias("start"),
        F.lit(window).cast("long").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (F.monotonically_increasing_id() * 2).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    rests = (
        tokens.where("length(rest) > 0")
        .select("doc_id", "doc_tokens", "rest", "route")
        .repartitionByRange("route", "doc_id")
        .sortWithinPartitions("route", "doc_id")
    )
    return ready.union(rests.mapInArrow(pack, _PIECE))


def _of_size(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``rows`` each, the last one shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - sum(x.num_rows for x in held))
            held.append(part)
            batch = batch.slice(part.num_rows)
            if sum(x.num_rows for x in held) == rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def packed_documents(spark, folder: str) -> DataFrame:
    """Pack all documents into windows of 2048 tokens of the 50k byte-level vocabulary."""
    return pack_with_vocabulary(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_with_vocabulary(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack ``docs`` with the vocabulary file of ``tokenizer_folder`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return pack_documents(docs, file.read(), window=2048, end_id=1)
