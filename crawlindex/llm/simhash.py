"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Every document gets a 64-bit fingerprint.  Fingerprints that differ in few bits
are found in cells that share a masked bit pattern.  Inside a cell they are
sorted by Gray rank, so that runs of neighbours agree on many bits; the agreed
bits of a run become the pattern of an upper node, and a search adds up
differences from the top down and leaves a whole run as soon as they exceed the
limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.llm.components import connected_components
from crawlindex.llm.tables import stored, text_bytes

#: Most fingerprints that one task compares at once; larger cells are split by further bits.
CELL = 20_000
_FANOUT = 8
_CHUNK = 256
_BITS = 64


def fingerprint(data: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of ``data``: a bit is 1 if over half the shingle hashes set it."""
    words = data.lower().split()  # for bytes: A-Z only, and exactly the six ASCII blanks
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    last = ends[size - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    ones = np.zeros(_BITS, dtype=np.int64)
    for at in range(0, len(last), 100_000):
        part = slice(at, at + 100_000)
        hashes = [xxhash.xxh64_intdigest(line[i:j], 42) for i, j in zip(first[part], last[part])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, _BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; no words (or a null text) give fingerprint 0."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"]
            )

    return text_bytes(docs).mapInArrow(scan, "doc_id long, fingerprint long")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _tree(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of ``(pattern, mask)`` from the leaves up; a mask marks the bits a run agrees on."""
    ones, zeros = codes, ~codes
    levels = [(ones, ones | zeros)]
    while len(ones) > 1:
        starts = np.arange(0, len(ones), _FANOUT)
        ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
        levels.append((ones, ones | zeros))
    return levels


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked rows one label, the smallest that they reach."""
    while len(a):
        least = np.minimum(labels[a], labels[b])
        after = labels.copy()
        for side in (labels[a], labels[b], a, b):
            np.minimum.at(after, side, least)
        after = after[after]
        if np.array_equal(after, labels):
            break
        labels = after
    return labels


def link_cell(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For every distinct code of a cell the position of its group's representative."""
    order = np.argsort(_gray_rank(codes), kind="stable")
    codes = codes[order]
    labels = np.arange(len(codes))
    near = np.flatnonzero(np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits)
    labels = _merge(labels, near, near + 1)
    levels = _tree(codes)
    for start in range(0, len(codes), _CHUNK):
        query = np.arange(start, min(start + _CHUNK, len(codes)))
        node = np.zeros(len(query), dtype=np.int64)
        differ = np.zeros(len(query), dtype=np.int64)
        # Runs whose members all have one label: nothing new for a code of that label.
        low, high = [labels], [labels]
        for _ in levels[1:]:
            starts = np.arange(0, len(low[-1]), _FANOUT)
            low.append(np.minimum.reduceat(low[-1], starts))
            high.append(np.maximum.reduceat(high[-1], starts))
        known = np.zeros(1, dtype=np.uint64)
        for level in range(len(levels) - 1, -1, -1):
            pattern, mask = levels[level]
            if level < len(levels) - 1:
                parent = node
                node = (parent[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                query, differ = np.repeat(query, _FANOUT), np.repeat(differ, _FANOUT)
                there = node < len(pattern)
                query, node, differ = query[there], node[there], differ[there]
                fresh = mask[node] & ~known[node // _FANOUT]
            else:
                fresh = mask[node]
            differ = differ + np.bitwise_count((codes[query] ^ pattern[node]) & fresh)
            own = labels[query]
            keep = (differ <= max_bits) & ~((low[level][node] == own) & (high[level][node] == own))
            query, node, differ, known = query[keep], node[keep], differ[keep], mask
        labels = _merge(labels, query, node)
    group = np.empty_like(order)
    group[order] = order[labels]
    return group


def _split(cells: DataFrame, max_bits: int) -> DataFrame:
    """Put each fingerprint into one cell per part of its free bits.

    The free bits are cut into one part more than bits may differ, so two near
    fingerprints agree on a whole part and meet in its cell.
    """
    parts = max_bits + 1

    def masks(mask: int) -> list[int]:
        free = [b for b in range(_BITS) if not mask >> b & 1]
        return [mask | sum(1 << b for b in free[i::parts]) for i in range(parts)]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list[int]] = {}
        for batch in batches:
            old = batch.column(0).to_numpy().view(np.uint64)
            code = batch.column(2).to_numpy().view(np.uint64)
            for value in np.unique(old).tolist():
                rows = np.flatnonzero(old == value)
                for mask in seen.setdefault(value, masks(value)):
                    new = np.full(len(rows), mask, dtype=np.uint64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(new.view(np.int64)),
                            pa.array((code[rows] & new).view(np.int64)),
                            pa.array(code[rows].view(np.int64)),
                            batch.column(3).take(pa.array(rows)),
                        ],
                        ["mask", "shared", "code", "node"],
                    )

    return cells.mapInArrow(spread, "mask long, shared long, code long, node long")


def _search(cells: DataFrame, max_bits: int) -> DataFrame:
    """Link every fingerprint of a cell to its group's representative there."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_none(batches):
            table = np.zeros((4, 0), dtype=np.int64)
            if batch is not None:
                table = np.stack([batch.column(i).to_numpy() for i in range(4)])
            if rest is not None:
                table = np.concatenate([rest, table], axis=1)
            if not table.shape[1]:
                continue
            change = np.flatnonzero((table[:2, 1:] != table[:2, :-1]).any(axis=0)) + 1
            starts = [0, *change.tolist()]
            ends = [*change.tolist(), table.shape[1]]
            if batch is not None:  # the last cell may go on in the next batch
                rest = table[:, starts.pop() :]
                ends.pop()
            a, b = [], []
            for i, j in zip(starts, ends):
                group = link_cell(table[2, i:j].view(np.uint64), max_bits)
                moved = np.flatnonzero(group != np.arange(j - i))
                a.append(table[3, i + moved])
                b.append(table[3, i + group[moved]])
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"]
                )

    return (
        cells.repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared")
        .select("mask", "shared", "code", "node")
        .mapInArrow(scan, "a long, b long")
    )


def _and_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def near_links(codes: DataFrame, max_bits: int, cell: int = CELL) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``(code, node)`` within ``max_bits`` of each other.

    Cells over ``cell`` codes are split again by their free bits.  This ends,
    because n free bits leave at most 2**n distinct codes.
    """
    open_cells = codes.select(F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("shared"), "code", "node")
    links = None
    while True:
        cells = stored(_split(open_cells, max_bits).distinct(), "simhash-cells")
        sizes = cells.groupBy("mask", "shared").count().where("count > 1")
        sized = cells.join(sizes, ["mask", "shared"])
        found = _search(sized.where(F.col("count") <= cell), max_bits)
        links = found if links is None else links.union(found)
        open_cells = sized.where(F.col("count") > cell).drop("count")
        if sizes.where(F.col("count") > cell).isEmpty():
            return links


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words, null ones included, have fingerprint 0 and are linked like
    any other.  Rows repeated with one ``doc_id`` each return a row.  A null
    ``doc_id`` never names a component unless its whole component is null.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    codes = stored(
        prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("least")),
        "simhash-codes",
    )
    groups = connected_components(near_links(codes.select("code", F.col("code").alias("node")), max_bits))
    named = codes.join(groups, codes.code == groups.node, "left").select(
        "code", "least", F.coalesce("component", "code").alias("component")
    )
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_code = named.join(names, "component").select(F.col("code").alias("fingerprint"), "component_id")
    return prints.join(by_code, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows of ``docs`` without near duplicates of a document with a smaller ``doc_id``.

    Rows with a null ``doc_id`` stay, as no decision can be tied to them.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits)
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def simhash_groups(spark, folder: str) -> DataFrame:
    """Group all documents of a folder by near-equal fingerprints over three-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
