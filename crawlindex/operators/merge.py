"""Re-running jobs into existing tables.

The wide-column store upserts cells: a write replaces the cells it names and
leaves every other cell alone, and nothing is deleted.  Here that becomes a
join by key that builds a new snapshot: named columns replaced, link maps
merged entry by entry, rows only in the old table kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex import schemas
from crawlindex.functions import links

PAGE_COLUMNS = [f.name for f in schemas.PAGE.fields]


def upsert_columns(pages: DataFrame, updates: DataFrame, key: str = "url") -> DataFrame:
    """Set the columns of ``updates`` by key; other columns are kept.

    A null update keeps the stored value; keys unknown to ``pages`` are
    inserted with only the updated columns set.
    """
    cols = [c for c in updates.columns if c != key]
    new = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = pages.join(new, key, "full_outer")
    out = []
    for c in pages.columns:
        if c == key:
            out.append(F.col(key))
        elif c in cols:
            out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def merge_pages(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge freshly cleaned pages into a stored page table.

    A URL only in ``old`` keeps its row.  A URL in ``new`` takes its title,
    content and degrees from the new page (the stored degrees then count only
    the new links), its link maps are the old ones with the new entries added
    or replacing old text, and rank and keyword stay from the old row.
    """
    fresh = new.select(
        "url",
        *[F.col(c).alias(f"_new_{c}") for c in new.columns if c != "url"],
        F.lit(True).alias("_fresh"),
    )
    joined = old.select(*PAGE_COLUMNS).join(fresh, "url", "full_outer")
    is_new = F.col("_fresh").isNotNull()

    def pick(c):
        return F.when(is_new, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)

    def merged(c):
        return F.when(is_new, links.merge_links(c, f"_new_{c}")).otherwise(
            F.col(c)
        ).alias(c)

    return joined.select(
        "url",
        pick("title"),
        pick("content"),
        pick("out_degree"),
        pick("in_degree"),
        merged("outlinks"),
        merged("inlinks"),
        "rank",
        "keyword",
    )


def merge_index(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every new posting plus the old postings whose (keyword, url) is not new."""
    keys = ["keyword", "url"]
    stale = old.join(new.select(*keys), keys, "left_anti")
    return new.unionByName(stale.select(*new.columns))


def stale_postings(old: DataFrame, new: DataFrame, pages: DataFrame) -> DataFrame:
    """Old postings a merge keeps although the new index does not back them, and why.

    ``reason`` is ``page_gone`` when the URL is no longer a page,
    ``not_indexed`` when the page has no new posting (no keyword or no rank),
    and ``keyword_changed`` when the page is now listed under another keyword.
    A URL has at most one new posting, so every join here is on unique keys.
    """
    keys = ["keyword", "url"]
    unbacked = old.select(*keys).join(new.select(*keys), keys, "left_anti")
    flagged = unbacked.join(
        pages.select("url", F.lit(True).alias("_page")), "url", "left"
    ).join(new.select("url", F.lit(True).alias("_listed")), "url", "left")
    reason = (
        F.when(F.col("_page").isNull(), F.lit("page_gone"))
        .when(F.col("_listed").isNull(), F.lit("not_indexed"))
        .otherwise(F.lit("keyword_changed"))
    )
    return flagged.select("keyword", "url", reason.alias("reason"))
