"""Rendering of stored index postings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_text(col: Column | str) -> Column:
    """A rank as a plain six-place decimal: 1e-10 is added, then half-up rounding.

    The nudge keeps binary rounding ties (powers of 0.85 land on them) from
    flipping the sixth digit; going through DECIMAL avoids exponent notation.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c + F.lit(1e-10)).cast("decimal(38,6)").cast("string")


def posting_text(rank: Column | str, content: Column | str, sep: str) -> Column:
    """Rank text, then ``sep``, then the content exactly."""
    c = F.col(content) if isinstance(content, str) else content
    return F.concat(rank_text(rank), F.lit(sep), c)
