"""Text expressions: null defaults and index-key trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of an index keyword: U+0000 through U+0020,
# the ASCII control characters and the space.  Other Unicode blanks stay.
KEY_TRIM_CHARS = "".join(chr(c) for c in range(0x00, 0x21))


def or_empty(col: Column | str) -> Column:
    """A null string becomes ''; every other value, blanks included, is kept."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def strip_key(col: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, keeping inner text and other Unicode."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(KEY_TRIM_CHARS))
