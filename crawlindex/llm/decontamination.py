"""Find documents that contain benchmark questions, re-parameterised ones included.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are joined by hash with those of the benchmark.
A capitalised word that begins a sentence may be a name or not, so windows with
such words are read both ways.
Windows that line up with one item, give or take some inserted or missing words,
must cover enough of it, and their slots must be consistent: each value of the item stands for one value of the document
throughout, as in a question that was given new numbers.
Items too short for a template window are sought as they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.llm.tables import text_bytes

WINDOW = 8
#: A window needs this many words that are no placeholders.
_MIN_PLAIN = 4
#: Words that may be inserted or missing between two windows of one match.
_MAX_SHIFT = 8
#: Units that may follow a number.
UNITS = (
    "mm|cm|m|km|in|ft|yd|mi|miles?|inch(?:es)?|foot|feet|yards?|(?:milli|centi|kilo)?met(?:er|re)s?|"
    "mg|g|kg|t|lbs?|oz|(?:milli|kilo)?grams?|pounds?|ounces?|tons?|tonnes?|ml|cl|l|(?:milli|centi)?lit(?:er|re)s?|gallons?|"
    "ms|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|years?|°?c|°?f|kmh|mph|usd|eur|dollars?|euros?|cents?|percent|%"
)
_NUMBER, _NAME, _UNIT = "\ue000", "\ue001", "\ue002"
#: Stands before a word that may be a name.
_MAYBE = "\ue003"
_SLOT = re.compile(
    # All alternatives begin with one of these; the look ahead skips other characters fast.
    r"(?=[\dA-ZÀ-ÖØ-Þ])(?:"
    rf"(?P<number>\d+(?:[.,:/]\d+)*)(?:\s?(?P<unit>(?i:{UNITS}))(?!\w))?"
    # A name: capitalised words, the first not at the start of a sentence or line.
    r"|(?<=[^\s.!?:\"'*#>-][ ])(?P<name>[A-ZÀ-ÖØ-Þ][^\W\d_]*(?: [A-ZÀ-ÖØ-Þ][^\W\d_]*)*)"
    # Any other capitalised word.
    r"|(?<![^\W\d_])(?P<first>[A-ZÀ-ÖØ-Þ][^\W\d_]*))"
)
_WORD = re.compile("\ue003?[^\\W\\d_]+|[\ue000-\ue002]")
#: The same for texts compared word for word, where numbers are words.
_ANY_WORD = re.compile(r"[^\W_]+")
_FILTER_BITS = 22
#: Characters hashed together; bounds what a task holds.
_GROUP_CHARS = 4_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _marked_text(text: str) -> tuple[str, list[str]]:
    """The lower-cased text with placeholders and marks, and the placeholders' values in order."""
    values: list[str] = []

    def replace(match: re.Match) -> str:
        if match["first"]:
            return _MAYBE + match["first"]
        if match["name"]:
            values.append(match["name"].lower())
            return f" {_NAME} "
        values.append(match["number"])
        if match["unit"] is None:
            return f" {_NUMBER} "
        values.append(match["unit"].lower())
        return f" {_NUMBER} {_UNIT} "

    for mark in (_NUMBER, _NAME, _UNIT, _MAYBE):
        text = text.replace(mark, " ")
    return _SLOT.sub(replace, text).lower(), values


def template(text: str) -> tuple[list[str], list[str]]:
    """The text's words with placeholders, and the values of these in order."""
    marked, values = _marked_text(text)
    return [w.removeprefix(_MAYBE) for w in _WORD.findall(marked)], values


#: Bits of a word's code that tell whether it is a placeholder and whether it may be a name.
_IS_SLOT, _IS_MAYBE = 1 << 63, 1 << 62


def _code(word: str) -> int:
    code = xxhash.xxh64_intdigest(word.removeprefix(_MAYBE).encode()) >> 2 | 1
    return code | _IS_SLOT * (word in (_NUMBER, _NAME, _UNIT)) | _IS_MAYBE * (word[0] == _MAYBE)


class WordCodes(dict):
    """Codes of a text's words, remembered by the pieces between blanks.

    Most pieces hold one word and map to its code; others map to 0, and ``several``
    has the codes of their words.
    """

    def __init__(self, words: re.Pattern):
        super().__init__()
        self._words = words
        self.several: dict[str, list[int]] = {}

    def __missing__(self, piece: str) -> int:
        codes = [_code(word) for word in self._words.findall(piece)]
        if len(codes) != 1:
            self.several[piece] = codes
        self[piece] = code = codes[0] if len(codes) == 1 else 0
        return code

    def encode(self, text: str) -> np.ndarray:
        if len(self) > 500_000:
            self.clear()
            self.several.clear()
        pieces = text.split()
        codes = np.fromiter(map(self.__getitem__, pieces), np.uint64, len(pieces))
        other = codes == 0
        if not other.any():
            return codes
        inside = [self.several[pieces[i]] for i in np.flatnonzero(other).tolist()]
        times = np.ones(len(codes), np.int64)
        times[other] = [len(x) for x in inside]
        codes = np.repeat(codes, times)
        codes[codes == 0] = np.array([x for some in inside for x in some], np.uint64)
        return codes


def _rolling(codes: np.ndarray, window: int) -> np.ndarray:
    """A hash for each ``window`` neighbouring codes."""
    size = max(0, len(codes) - window + 1)
    hashes = codes[:size].copy()
    for i in range(1, window):
        hashes *= _STEP
        hashes += codes[i : i + size]
    return hashes


def _window_hashes(codes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes for each window of words; 0 where too few are plain or two texts meet.

    The second takes the marked words for names, and is 0 in windows without any.
    """
    if len(codes) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    maybe = codes & np.uint64(_IS_MAYBE) != 0
    codes = codes & np.uint64(~_IS_MAYBE & 2**64 - 1)
    across = text_of[: 1 - WINDOW] != text_of[WINDOW - 1 :]

    def in_window(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[WINDOW:] - sums[:-WINDOW]

    def hashed(codes: np.ndarray) -> np.ndarray:
        hashes = _rolling(codes, WINDOW)
        hashes[across | (in_window(codes >= np.uint64(_IS_SLOT)) > WINDOW - _MIN_PLAIN)] = 0
        return hashes

    named = hashed(np.where(maybe, np.uint64(_code(_NAME)), codes))
    named[in_window(maybe) == 0] = 0
    return hashed(codes), named


def _word_for_word(codes: np.ndarray, text_of: np.ndarray, window: int) -> np.ndarray:
    """A hash for each ``window`` words as they stand; 0 where two texts meet."""
    hashes = _rolling(codes, window) ^ np.uint64(window)
    hashes[text_of[: len(hashes)] != text_of[window - 1 :]] = 0
    return hashes


def _possible(hashes: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    """Places of the hashes that are not 0 and whose end is in the bitmap ``known``, if there is one."""
    keep = hashes != 0
    if known is not None:
        end = hashes & np.uint64(2**_FILTER_BITS - 1)
        keep &= (known[end >> np.uint64(3)] >> (end & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return np.flatnonzero(keep)


_WINDOW_ROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("at", pa.int64()),
        ("named", pa.bool_()),
        ("hash", pa.int64()),
        ("total", pa.int64()),
        ("slots", pa.list_(pa.string())),
        ("exact_words", pa.int64()),
    ]
)


def _in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of a few million characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(data.as_py().decode("utf-8", "replace"))
            size += len(texts[-1])
            if size > _GROUP_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _windows(texts: DataFrame, known: np.ndarray | None, exact_sizes: list[int] | None = None) -> DataFrame:
    """``(doc_id, at, named, hash, total, slots, exact_words)`` of the template windows of each text.

    ``named`` windows take words that may be names for names.  ``slots`` are the
    values in the window.  ``known`` is a bitmap of hash ends; windows outside it
    match nothing and are left out.  ``exact_sizes`` asks for word-for-word windows
    of these sizes too; None asks for them only where a text has no template window.
    ``exact_words`` is the size of such a window, else 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked_codes, plain_codes = WordCodes(_WORD), WordCodes(_ANY_WORD)
        for ids, texts in _in_groups(batches):
            marked = [_marked_text(text) for text in texts]
            codes = [marked_codes.encode(text) for text, _ in marked]
            sizes = [len(x) for x in codes]
            starts = np.cumsum([0, *sizes])
            text_of = np.repeat(np.arange(len(texts)), sizes)
            both = _window_hashes(np.concatenate(codes), text_of)
            totals = np.bincount(text_of[: len(both[0])][both[0] != 0], minlength=len(texts)).tolist()
            rows = []
            filled: dict[int, tuple[list[str], list[str | None]]] = {}
            for named, hashes in enumerate(both):
                for place in _possible(hashes, known).tolist():
                    n = int(text_of[place])
                    if n not in filled:
                        words, value = _WORD.findall(marked[n][0]), iter(marked[n][1])
                        filled[n] = words, [next(value, None) if w in (_NUMBER, _NAME, _UNIT) else None for w in words]
                    at = place - int(starts[n])
                    slots = [
                        word[1:] if named and word[0] == _MAYBE else value
                        for word, value in zip(*(x[at : at + WINDOW] for x in filled[n]))
                    ]
                    found = int(hashes[place].view(np.int64))
                    rows.append((ids[n], at, bool(named), found, totals[n], [x for x in slots if x is not None], 0))
            if exact_sizes is None:
                bare = [n for n, total in enumerate(totals) if not total]
            else:
                bare = range(len(texts)) if exact_sizes else []
            if bare:
                rows += _exact_rows([ids[n] for n in bare], [plain_codes.encode(texts[n].lower()) for n in bare])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _WINDOW_ROW)], schema=_WINDOW_ROW)

    def _exact_rows(ids: list[int], codes: list[np.ndarray]) -> list[tuple]:
        """Word-for-word windows; a text shorter than a window is one window, if it has ``_MIN_PLAIN`` words."""
        rows = []
        for window in exact_sizes or range(_MIN_PLAIN, WINDOW + 1):
            some = [(i, x) for i, x in zip(ids, codes) if exact_sizes or min(len(x), WINDOW) == window]
            if sum(len(x) for _, x in some) < window:
                continue
            sizes = [len(x) for _, x in some]
            text_of, starts = np.repeat(np.arange(len(some)), sizes), np.cumsum([0, *sizes])
            hashes = _word_for_word(np.concatenate([x for _, x in some]), text_of, window)
            for place in _possible(hashes, known).tolist():
                n = int(text_of[place])
                found = int(hashes[place].view(np.int64))
                rows.append((some[n][0], place - int(starts[n]), False, found, sizes[n] - window + 1, [], window))
        return rows

    return text_bytes(texts).mapInArrow(
        scan,
        "doc_id long, at long, named boolean, hash long, total long, slots array<string>, exact_words long",
    )


def _best_match(hits: list[dict], windows: int, min_cover: float) -> tuple[float, int, bool] | None:
    """``(cover, at_word, exact)`` of the best alignment of one item with one document, if any is good enough.

    Each hit is a window of the item found in the document.  A window that matches
    as it stands is not read with more names.  If the names so read break the
    slots' consistency, the other windows may still cover enough.
    """
    placed: dict[int, dict[int, list[dict]]] = {}
    for hit in hits:
        placed.setdefault(hit["item_at"], {}).setdefault(hit["at"] - hit["item_at"], []).append(hit)
    placed = {at: dict(sorted(placed[at].items())) for at in sorted(placed)}
    plain = {
        at: some
        for at, lines in placed.items()
        if (some := {line: kept for line, hits in lines.items() if (kept := [h for h in hits if not h["named"]])})
    }
    both = {at: lines | plain.get(at, {}) for at, lines in placed.items()}
    found = []
    for readings in (plain, both):
        ordered = [(lines, list(lines)) for lines in readings.values()]
        for start in {line for lines in readings.values() for line in lines}:
            for shift in (0, _MAX_SHIFT):
                line, first, covered, slots = start, None, 0, set()
                for lines, order in ordered:
                    near = order[bisect_left(order, line - shift) : bisect_right(order, line + shift)]
                    if near:
                        line = min(near, key=lambda x: abs(x - line))
                        first = line if first is None else first
                        covered += 1
                        slots.update(x for h in lines[line] for x in zip(h["item_slots"], h["slots"]))
                if covered / windows >= min_cover and len(slots) == len({item for item, _ in slots}):
                    found.append((covered / windows, first, all(item == doc for item, doc in slots)))
    return max(found, default=None)


def contaminated(docs: DataFrame, benchmark: DataFrame, *, min_cover: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, cover, at_word, exact)``: benchmark items found in documents.

    ``benchmark(item_id, text)`` may repeat rows.  An item counts if windows on
    one alignment, or on alignments a few words apart, cover at least ``min_cover``
    of its windows and their slots are consistent; ``exact`` tells whether all slot values are those of the item.
    Items with fewer than eight template words, or with hardly any but placeholders, are
    sought word for word, numbers included; under four words they match nothing, as do
    null texts.  Repeated document rows count as one; null ids match as one document.
    """
    items = _windows(benchmark.select(F.col("item_id").alias("doc_id"), "text"), None).select(
        F.col("doc_id").alias("item_id"),
        F.col("at").alias("item_at"),
        F.col("named").alias("item_named"),
        "hash",
        F.col("total").alias("item_windows"),
        F.col("slots").alias("item_slots"),
        "exact_words",
    ).distinct()
    # A bitmap of fixed size tells most windows apart before the join.
    ends = items.select(F.col("hash").bitwiseAND(2**_FILTER_BITS - 1).alias("end"), "exact_words").distinct()
    known, exact_sizes = np.zeros(2**_FILTER_BITS // 8, np.uint8), set()
    for row in ends.toLocalIterator():
        known[row.end >> 3] |= 1 << (row.end & 7)
        exact_sizes.add(row.exact_words)
    hit = F.struct("item_at", "at", (F.col("item_named") | F.col("named")).alias("named"), "item_slots", "slots")
    pairs = (
        _windows(docs, known, sorted(exact_sizes - {0}))
        .join(items, ["hash", "exact_words"])
        .groupBy("doc_id", "item_id", "item_windows")
        .agg(F.collect_set(hit).alias("hits"))
        .where(F.size(F.array_distinct("hits.item_at")) / F.col("item_windows") >= min_cover)
    )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, item, windows, hits in zip(*(column.to_pylist() for column in batch.columns)):
                if best := _best_match(hits, windows, min_cover):
                    rows.append(dict(zip(schema.names, (doc, item, *best))))
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("item_id", pa.int64()), ("cover", pa.float64()), ("at_word", pa.int64()), ("exact", pa.bool_())]
    )
    found = pairs.mapInArrow(match, "doc_id long, item_id long, cover double, at_word long, exact boolean")
    # Different texts under one item id may have different numbers of windows.
    best = F.max(F.struct("cover", "at_word", "exact")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, min_cover: float = 0.5) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item; rows with a null ``doc_id`` stay."""
    found = contaminated(docs, benchmark, min_cover=min_cover).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Which documents contain which benchmark items?"""
    return contaminated(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
