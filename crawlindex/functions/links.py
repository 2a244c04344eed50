"""Expressions over link maps (URL -> anchor text).

Spark maps carry no order, so every "first" here imposes code-point order
(Spark's binary string order) explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlindex import schemas


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def empty_links() -> Column:
    """A typed empty link map."""
    return F.create_map().cast(schemas.LINKS)


def links_or_empty(col: Column | str) -> Column:
    """A null link map becomes an empty map; entries are kept verbatim."""
    return F.coalesce(_c(col), empty_links())


def link_count(col: Column | str) -> Column:
    """Number of entries, a '' key included; 0 for a null map."""
    return F.size(links_or_empty(col)).cast("int")


def linked_urls(col: Column | str) -> Column:
    """Map keys other than '' (a '' key names no page)."""
    return F.filter(F.map_keys(_c(col)), lambda k: k != F.lit(""))


def first_linked_url(col: Column | str) -> Column:
    """Smallest key other than '' in code-point order; null if there is none."""
    return F.array_min(linked_urls(col))


def first_anchor_text(col: Column | str) -> Column:
    """Anchor text of the first entry, in key order ('' included), that has text.

    Null when no entry has at least one character of text.
    """
    with_text = F.filter(
        F.array_sort(F.map_entries(_c(col))),
        lambda e: F.length(e["value"]) > F.lit(0),
    )
    return F.get(with_text, 0)["value"]


def merge_links(old: Column | str, new: Column | str) -> Column:
    """Old entries with every new entry added or replacing the old value.

    The new value is wrapped in a struct so that a new entry whose text is
    null still replaces the old one; the merge is linear in the map sizes.
    """
    boxed = F.transform_values(_c(new), lambda k, v: F.struct(v.alias("v")))
    return F.map_zip_with(
        links_or_empty(old),
        boxed,
        lambda k, v_old, v_new: F.when(v_new.isNull(), v_old).otherwise(v_new["v"]),
    )
