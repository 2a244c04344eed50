"""Remove passages that occur more than once, found by sorting suffixes in parallel.

Sorting a suffix for every byte of a corpus would move each byte hundreds of
times.  So neighbouring suffixes are first grouped into runs around an anchor
that their content fixes.  A run that occurs twice as a whole is repeated, and
one whose anchor's surroundings occur once is not.  Only the suffixes of the few
runs between these cases, at the edges of repeated passages, are sorted: sampled
splitters deal them out by their leading bytes, each range is sorted locally,
and equal neighbours are repeated, also across the borders of ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.llm.tables import stored, text_bytes

#: Bytes of a gram, and starts handled at once; their places fit the low bits of a gram's hash.
_GRAM, _PIECE, _PLACES = 16, 2**20, 2**24
_ROW = "doc long, version int"


def _runs(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs ``(first start, starts, key, digest)`` of the strings of ``length`` bytes in a text.

    The anchor of a string is where its smallest gram hash lies.  Neighbouring
    strings with one anchor form a run, cut in two at half the length.  Equal
    strings have equal anchors and so equal keys, which digest the bytes around
    the anchor that all strings of the run hold.
    """
    for at in range(0, len(data) - length + 1, _PIECE):
        piece = data[at : at + _PIECE + length - 1]
        yield from ((at + first, *rest) for first, *rest in _piece_runs(piece, length))


def _piece_runs(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    raw = np.frombuffer(data, np.uint8)
    n = len(raw) - length + 1
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(raw, 8)).view("<u8").ravel()
    hashed = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xD6E8FEB86659FD93))
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    low = (hashed & ~np.uint64(_PLACES - 1)) | np.arange(len(hashed), dtype=np.uint64)
    width = length - _GRAM + 1
    size = 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:n], low[width - size : width - size + n])
    anchor = (low & np.uint64(_PLACES - 1)).astype(np.int64)
    half = length // 2
    far = anchor - np.arange(n) > half
    change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (far[1:] != far[:-1])) + 1
    starts = [0, *change.tolist()]
    for i, j, a, f in zip(starts, [*starts[1:], n], anchor[starts].tolist(), far[starts].tolist()):
        around = data[a - half : a + _GRAM] if f else data[a : a + half]
        yield i, j - i, _digest(around), _digest(data[i : j - 1 + length])


def _digest(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts as bytes under a key that tells apart rows which share an id but not a text."""
    texts = text_bytes(docs)
    return texts.select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), F.hash("data").alias("version"), "data", "doc_id"
    )


def _all_runs(texts: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(_runs(x.as_py(), length)) for x in batch.column(2)]
            row = np.repeat(np.arange(batch.num_rows), [len(x) for x in found])
            table = np.array([r for x in found for r in x], np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), *(pa.array(c.copy()) for c in table.T)],
                ["doc", "version", "start", "starts", "key", "digest"],
            )

    return texts.select("doc", "version", "data").mapInArrow(
        scan, f"{_ROW}, start long, starts long, key long, digest long"
    )


def _suffixes(asked: DataFrame, length: int) -> DataFrame:
    """A row for each start of the asked runs: the suffix's leading 8 bytes and a digest of all ``length``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, runs = batch.column(2)[i].as_py(), batch.column(3)[i].values
                first, size = (runs.field(n).to_numpy() for n in ("start", "starts"))
                start = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                whole = [data[j : j + length] for j in start.tolist()]
                lead = np.frombuffer(b"".join([x[:8] for x in whole]), ">u8").astype(np.uint64) ^ np.uint64(2**63)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(batch.column(0)[i], len(start)),
                        pa.repeat(batch.column(1)[i], len(start)),
                        pa.array(start),
                        pa.array(lead.view(np.int64)),
                        pa.array([_digest(x) for x in whole], pa.int64()),
                    ],
                    ["doc", "version", "start", "lead", "rest"],
                )

    return asked.mapInArrow(scan, f"{_ROW}, start long, lead long, rest long")


def _equal_neighbours(suffixes: DataFrame) -> DataFrame:
    """Suffixes that equal another one, by range partitions that are sorted on their own.

    The id is part of the splitters, so a suffix that fills many rows is dealt to
    many ranges.  The outermost suffixes of each range are compared afterwards.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row, whose next neighbour is still to come
        equal_before, first = False, True
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            lead, rest = batch.column("lead").to_numpy(), batch.column("rest").to_numpy()
            same = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
            repeated = np.concatenate([[equal_before], same])
            repeated[:-1] |= same
            if first:
                yield _marked(batch.slice(0, 1), True)
                first = False
            yield _marked(batch.slice(0, batch.num_rows - 1).filter(pa.array(repeated[:-1])), False)
            held, equal_before = batch.slice(batch.num_rows - 1), bool(repeated[-1])
        if held is not None:
            yield _marked(held, True)
            if equal_before:
                yield _marked(held, False)

    ranges = suffixes.repartitionByRange("lead", "rest", "doc", "start").sortWithinPartitions("lead", "rest")
    found = stored(ranges.mapInArrow(scan, f"{_ROW}, start long, lead long, rest long, outermost boolean"), "suffixes")
    outer = found.where("outermost").drop("outermost").distinct()
    across = outer.groupBy("lead", "rest").count().where("count > 1")
    starts = ["doc", "version", "start"]
    return found.where("not outermost").select(starts).union(outer.join(across, ["lead", "rest"]).select(starts))


def _marked(rows: pa.RecordBatch, outermost: bool) -> pa.RecordBatch:
    return rows.append_column("outermost", pa.array(np.full(rows.num_rows, outermost)))


def _listed(rows: DataFrame, keys: DataFrame, on: list[str], total: int) -> DataFrame:
    """The rows whose key is in ``keys``, which tells each key's ``copies`` among ``total`` rows.

    Fewer than a thousand keys have over a thousandth of all rows each.  These are sent
    to the rows; only rows of rarer keys are sent to their key.
    """
    often = F.col("copies") > total / 1000
    frequent, rare = F.broadcast(keys.where(often)), keys.where(~often)
    return rows.join(frequent, on, "left_semi").union(rows.join(frequent, on, "left_anti").join(rare, on, "left_semi"))


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """``(doc, version, start, last)``: first and last start of strings that occur elsewhere too."""
    every = stored(_all_runs(texts, length), "runs")
    total = every.count()
    # Most keys occur once and end here.
    often = stored(every.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated-keys")
    runs = stored(_listed(every, often, ["key"], total), "repeated-runs")
    groups = stored(
        runs.groupBy("key", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "version", "start", "starts")).alias("one")),
        "run-groups",
    )
    several = groups.groupBy("key").count().where("count > 1").select("key")
    whole = _listed(runs, groups.where("copies > 1"), ["key", "digest"], total).select(
        "doc", "version", "start", (F.col("start") + F.col("starts") - 1).alias("last")
    )
    asked = (
        groups.join(several, "key", "left_semi")
        .select("one.*")
        .groupBy("doc", "version")
        .agg(F.collect_list(F.struct("start", "starts")).alias("runs"))
    )
    # A row that occurs twice gives its suffixes twice, and rightly so: all of them are repeated.
    asked = texts.select("doc", "version", "data").join(asked, ["doc", "version"])
    single = _equal_neighbours(_suffixes(asked, length))
    return whole.union(single.withColumn("last", F.col("start")))


def drop_repeated_passages(docs: DataFrame, *, length: int = 400) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Returns ``doc_id, n_bytes, n_removed, spans`` (start and end of each removed
    stretch) and ``kept`` (the other bytes; a cut may lie inside a character).
    Elsewhere means any other place in any row, the same text included; overlaps
    count.  A null text is empty.  Repeated rows repeat each other's text and so
    lose it.  Other columns are not read.  ``length`` is at least 64.
    """
    texts = _keyed(docs)
    # Starts less than a length apart cover all between them, so their ends are enough.
    spans = (
        repeated_starts(texts, length)
        .groupBy("doc", "version", F.floor(F.col("start") / length).alias("part"))
        .agg(F.min("start").alias("start"), (F.max("last") + length).alias("end"))
        .groupBy("doc", "version")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, merged, kept = [], [], [], []
            for data, found in zip(batch.column(1), batch.column(2)):
                data = data.as_py()
                runs: list[dict[str, int]] = []
                for span in found.as_py() or []:
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
                sizes.append(len(data))
                removed.append(sum(r["end"] - r["start"] for r in runs))
                merged.append(runs)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(merged, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "spans", "kept"],
            )

    return (
        texts.join(spans, ["doc", "version"], "left")
        .select("doc_id", "data", "spans")
        .mapInArrow(
            cut, "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
        )
    )


def passage_dedup(spark, folder: str) -> DataFrame:
    """What each document keeps once repeated passages of 400 bytes or more are removed."""
    found = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), length=400)
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
