"""Compact fingerprints that tell how alike two texts are: one-permutation MinHash.

Every word shingle is hashed once.  The leading bits of the hash choose a bin, and
each bin keeps its smallest hash.  A bin without a shingle copies another one,
found in an order that is fixed for the bin, so that like texts copy alike.  Of each bin
only the last bits are stored; two unlike texts agree on these now and then, for
which the comparison corrects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlindex.llm.tables import stored

#: Bins of a fingerprint and stored bits of each; a long holds 16 bins.
BINS, BITS = 256, 4
_PER_LONG = 64 // BITS
#: Hashes have 63 bits; these lead to the bin.
_BIN_SHIFT = 63 - (BINS.bit_length() - 1)
_EMPTY = 2**_BIN_SHIFT - 1
#: Bins tried one by one before all filled ones are compared.
_TRIES = 8
#: Consecutive ids that one window task holds, and so at most as many documents.
BLOCK_IDS = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shingle_hashes(text: Column, size: int) -> Column:
    """63-bit hashes of all runs of ``size`` lower-cased words; of all words if there are fewer."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def shingles(w: Column) -> Column:
        full = F.transform(
            F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])
        )
        few = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<long>"))
        return F.when(F.size(w) >= size, full).otherwise(few)

    hashed = _let(F.transform(words, lambda w: F.xxhash64(w)), shingles)
    return F.transform(hashed, lambda h: F.shiftrightunsigned(h, 1))


def _smallest_by_bin(hashes: Column) -> Column:
    """One hash per bin, in order; an empty bin has the largest hash that it could hold."""
    ends = F.array(*(F.lit((b << _BIN_SHIFT) + _EMPTY).cast("long") for b in range(BINS)))
    return _let(
        F.sort_array(F.concat(hashes, ends)),
        lambda s: F.filter(
            s, lambda x, i: (i == 0) | (F.shiftright(x, _BIN_SHIFT) != F.shiftright(F.get(s, i - 1), _BIN_SHIFT))
        ),
    )


def _is_filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_EMPTY)) != _EMPTY


def _densified(bins: Column) -> Column:
    """The bins' last bits, where an empty bin takes those of the first filled bin in its own order.

    The order is random: some bins by hash, then all others by another hash.
    """
    last = 2**BITS - 1

    def fill(every: Column, filled: Column) -> Column:
        def tried(i: Column, attempt: int) -> Column:
            other = F.get(every, F.pmod(F.xxhash64(i, F.lit(attempt)), F.lit(BINS)).cast("int"))
            return _let(other, lambda x: F.when(_is_filled(x), x))

        def one(value: Column, i: Column) -> Column:
            ranked = F.transform(
                filled,
                lambda x: F.xxhash64(i, F.shiftright(x, _BIN_SHIFT)).bitwiseAND(F.lit(~last)).bitwiseOR(x.bitwiseAND(F.lit(last))),
            )
            copied = F.coalesce(*(tried(i, n) for n in range(_TRIES)), F.array_min(ranked), F.lit(0))
            return F.when(_is_filled(value), value).otherwise(copied).bitwiseAND(F.lit(last))

        return F.transform(every, one)

    return _let(bins, lambda every: _let(F.filter(every, _is_filled), lambda filled: fill(every, filled)))


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """A text's fingerprint as an array of longs, which hold the stored bits of 16 bins each.

    Equal texts have equal fingerprints.  Case and kinds of blanks don't count.  A
    null text is empty, and a text without words has only zeros.
    """
    bins = _densified(_smallest_by_bin(_shingle_hashes(F.coalesce(text, F.lit("")), shingle_words)))
    pack = lambda b: F.transform(
        F.sequence(F.lit(1), F.lit(BINS), F.lit(_PER_LONG)),
        lambda at: F.aggregate(F.slice(b, at, _PER_LONG), F.lit(0).cast("long"), lambda x, y: F.shiftleft(x, BITS).bitwiseOR(y)),
    )
    return _let(bins, pack)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprints."""
    ones = sum(1 << i for i in range(0, 63, BITS))

    def differing(x: Column, y: Column) -> Column:
        folded = _let(x.bitwiseXOR(y), lambda d: d.bitwiseOR(F.shiftrightunsigned(d, 1)))
        return F.bit_count(_let(folded, lambda d: d.bitwiseOR(F.shiftrightunsigned(d, 2))).bitwiseAND(F.lit(ones)))

    differ = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda x, y: x + y)
    by_chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - differ / BINS - by_chance) / (1 - by_chance))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hex digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _first_of_next_block(ids: DataFrame) -> DataFrame:
    """``(id, asked_by)``: the first id of each block, and the block before it; the first one follows the last."""
    blocks = ids.groupBy(F.floor(F.col("id") / BLOCK_IDS).alias("block")).agg(F.min("id").alias("id"))
    # Ranges of blocks are linked on their own, then one row per range tells what follows it.
    ranges = stored(
        blocks.repartitionByRange("block").withColumn("range", F.spark_partition_id()), "fingerprint-blocks"
    )
    after = F.lead("first").over(Window.orderBy("first_block"))
    edges = ranges.groupBy("range").agg(F.min("block").alias("first_block"), F.min("id").alias("first"))
    edges = edges.select("range", F.coalesce(after, F.min("first").over(Window.partitionBy())).alias("after"))
    follows = F.lead("id").over(Window.partitionBy("range").orderBy("block"))
    return (
        ranges.withColumn("follows", follows)
        .join(edges, "range")
        .select(F.coalesce("follows", "after").alias("id"), F.col("block").alias("asked_by"))
    )


def with_next_text(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``(doc_id, text, print, next_text, next_print)``: each document beside the next one by ``doc_id``.

    The first document follows the last one.  Texts are moved once: they are dealt
    out in blocks of neighbouring ids, and the first of each block also goes to the
    block before.  Null ids come first, and of rows with one id the next is the one with the next greater text.
    """
    smallest = F.lit(-(2**63))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), smallest).alias("id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ends = _first_of_next_block(texts.select("id"))
    own = texts.select("*", F.floor(F.col("id") / BLOCK_IDS).alias("block"), F.lit(False).alias("guest"))
    guests = texts.join(ends, "id").select("doc_id", "id", "text", F.col("asked_by").alias("block"), F.lit(True).alias("guest"))
    both = own.union(guests).withColumn("print", fingerprint(F.col("text"), shingle_words))
    along = Window.partitionBy("block").orderBy("guest", "id", "text")
    return both.select(
        "doc_id", "text", "print", "guest", F.lead("text").over(along).alias("next_text"), F.lead("print").over(along).alias("next_print")
    ).where("not guest").drop("guest")


def edited_likeness(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """How much fingerprints change when the second half of each text is replaced by the next text's beginning.

    Returns ``doc_id, n_chars, edited`` (the edited text), ``print, edited_print,
    near_edited`` and ``near_next`` for every row.  Null texts are empty.  Other
    columns are not read.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    return (
        with_next_text(docs, shingle_words)
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
        .withColumn("edited_print", fingerprint(F.col("edited"), shingle_words))
        .withColumn("near_edited", likeness(F.col("print"), F.col("edited_print")))
        .withColumn("near_next", likeness(F.col("print"), F.col("next_print")))
        .drop("next_print")
    )


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprint all documents of a folder, and again after an edit, to see how the likeness follows."""
    return edited_likeness(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
