"""Drop lines that many documents repeat, by probing a sharded minimal perfect hash.

Each long line gets a 128-bit digest.  Digests found in enough documents are
indexed: a shard is a minimal perfect hash whose slots hold a fingerprint, the
document count and the document that keeps the line.  Documents send their
digests to tasks that hold one shard's arrays; a task needs only the arrays, so
a line that fills a third of the corpus is probed by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.llm.tables import stored, text_bytes, without

_BLANKS = b" \t\n\x0b\x0c\r"
#: Digests in one shard, and probes that one task answers.
SHARD_KEYS, TASK_PROBES = 1_000_000, 400_000


def _long_key(line: bytes, min_chars: int) -> bytes | None:
    """The line without outer blanks and with A-Z lower-cased, or None if it is too short."""
    if len(line) < min_chars:
        return None
    key = line.strip(_BLANKS).lower()
    # Continuation bytes are no code points of their own.
    if len(key) < min_chars or (
        not key.isascii() and sum(b & 0xC0 != 0x80 for b in key) < min_chars
    ):
        return None
    return key


def _digests(docs: DataFrame, min_chars: int) -> DataFrame:
    """The distinct digests of each document's long lines, as two longs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = [], []
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = {_long_key(x, min_chars) for x in data.as_py().split(b"\n")} - {None}
                digests += [xxhash.xxh3_128_digest(k) for k in keys]
                ids += [doc] * len(keys)
            pair = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())],
                ["doc_id", "key", "print"],
            )

    return text_bytes(docs).mapInArrow(scan, "doc_id long, key long, print long")


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A slot from both halves of each digest, so that digests that share one still part at some level."""
    first, second = keys.T
    mixed = (first ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= (second + np.uint64(level)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct 128-bit keys ``[key, half]``.

    A key takes the first level where no other remaining key shares its slot.
    """
    levels = []
    while len(keys):
        size = 2 * len(keys) + 8
        slot = _slots(keys, len(levels), size)
        alone = np.bincount(slot.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[slot]]
    return levels


def look_up(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Positions 0..n-1 of indexed keys; other keys get -1 or the position of some key."""
    found = np.full(len(keys), -1, dtype=np.int64)
    before = 0
    for level, alone in enumerate(levels):
        rank = np.cumsum(alone)
        open_ = np.flatnonzero(found < 0)
        slot = _slots(keys[open_], level, len(alone))
        hit = alone[slot]
        found[open_[hit]] = before + rank[slot[hit]] - 1
        before += int(rank[-1])
    return found


def _pairs(table: pa.Table) -> np.ndarray:
    return np.stack([table[n].to_numpy() for n in ("key", "print")], axis=1).view(np.uint64)


def _build_shard(table: pa.Table) -> pa.Table:
    keys = _pairs(table)
    levels = build_hash(keys)
    order = np.argsort(look_up(levels, keys))
    arrays = {n: table[n].to_numpy()[order].tobytes() for n in ("print", "documents", "keeper")}
    return pa.table(
        {
            "shard": table["shard"][:1],
            "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
            "bits": pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()),
            **{n: pa.array([x], pa.binary()) for n, x in arrays.items()},
        }
    )


def _probe(min_docs: int):
    def probe(lines: pa.Table, shard: pa.Table) -> pa.Table:
        if not lines.num_rows or not shard.num_rows:
            return lines.select(["doc_id", "key", "print"]).slice(0, 0)
        row = shard.slice(0, 1).to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
        levels = np.split(bits[: sum(row["sizes"])], np.cumsum(row["sizes"])[:-1])
        prints, documents, keeper = (
            np.frombuffer(row[n], np.int64) for n in ("print", "documents", "keeper")
        )
        at = look_up(levels, _pairs(lines))
        doc = lines["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        drop = (at >= 0) & (prints[at] == lines["print"].to_numpy())
        drop &= (documents[at] >= min_docs) & (keeper[at] != doc)
        return lines.select(["doc_id", "key", "print"]).filter(pa.array(drop))

    return probe


def repeated_lines(docs: DataFrame, *, min_chars: int, min_docs: int) -> DataFrame:
    """``(doc_id, key, print)`` of the line digests that each document loses."""
    lines = stored(_digests(docs, min_chars), "line-digests")
    # Only digests in enough documents can cost a line, so only they are indexed.
    counted = stored(
        lines.groupBy("key", "print")
        .agg(F.count("*").alias("documents"), F.coalesce(F.max("doc_id"), F.lit(-(2**63))).alias("keeper"))
        .where(F.col("documents") >= min_docs),
        "line-counts",
    )
    shards = counted.count() // SHARD_KEYS + 1
    salts = lines.count() // (shards * TASK_PROBES) + 1
    index = stored(
        counted.withColumn("shard", F.pmod(F.col("key"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(
            _build_shard,
            "shard long, sizes array<int>, bits binary, print binary, documents binary, keeper binary",
        ),
        "line-index",
    )
    dealt = lines.withColumns(
        {"shard": F.pmod(F.col("key"), F.lit(shards)), "salt": F.pmod(F.xxhash64("doc_id"), F.lit(salts))}
    )
    copies = index.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return (
        dealt.groupBy("shard", "salt")
        .cogroup(copies.groupBy("shard", "salt"))
        .applyInArrow(_probe(min_docs), "doc_id long, key long, print long")
    )


def drop_repeated_lines(docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5, counts: bool = True) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, plus ``n_lines`` and ``n_dropped`` if ``counts``.

    A line's key is the line without outer ASCII blanks and with A-Z lower-cased.
    Keys of at least ``min_chars`` code points found in at least ``min_docs`` rows
    stay only in the row with the largest ``doc_id``; there, and for shorter or
    rarer keys, every line stays.  A null or empty text is one empty line and
    becomes ``''``.  Repeated rows count as documents each and are treated alike;
    a null ``doc_id`` counts as the smallest.  Input columns named ``n_lines`` or
    ``n_dropped`` are replaced if ``counts``; all others are kept, but for the names
    ``_lost`` and ``_lost_for``.
    """
    docs = without(docs, "_lost", "_lost_for", *(["n_lines", "n_dropped"] if counts else []))
    lost = (
        repeated_lines(docs, min_chars=min_chars, min_docs=min_docs)
        .groupBy(F.col("doc_id").alias("_lost_for"))
        .agg(F.collect_set(F.struct("key", "print")).alias("_lost"))
    )
    names = docs.columns
    text_at = [n.lower() for n in names].index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for data, lost_keys in zip(batch.column(text_at), batch.column(len(names))):
                lines = (data.as_py() or b"").split(b"\n")
                kept = lines
                if lost_keys.is_valid:
                    lost_here = {(x["key"], x["print"]) for x in lost_keys.as_py()}
                    kept = [x for x in lines if _digest(x, min_chars) not in lost_here]
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            columns = batch.columns[: len(names)]
            columns[text_at] = pa.array(texts, pa.binary())
            if counts:
                columns += [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    joined = docs.withColumn("text", F.col("text").cast("binary")).join(
        lost, F.col("doc_id").eqNullSafe(F.col("_lost_for")), "left"
    )
    raw = joined.select(*[F.col(f"`{c}`") for c in names], "_lost")
    schema = raw.drop("_lost").schema
    if counts:
        schema = schema.add("n_lines", "long").add("n_dropped", "long")
    return raw.mapInArrow(cut, schema).withColumn("text", F.col("text").cast("string"))


def _digest(line: bytes, min_chars: int) -> tuple[int, int] | None:
    key = _long_key(line, min_chars)
    if key is None:
        return None
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(key), np.int64).tolist())


def line_dedup(spark, folder: str) -> DataFrame:
    """What each document keeps once lines of 40 characters in 5 documents or more are dropped."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, min_chars=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
