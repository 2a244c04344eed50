"""Keywords: one search term per titled page that others link to.

A page is a candidate when its title has at least one character (blanks
count) and its recorded inlinks map has at least one entry.  The coded
keyword is the title followed directly by the smallest inlink URL other than
''; the documented keyword is the title, a comma and the anchor text of the
first inlink (in URL order) that has text.  Nothing is trimmed or case-folded.
All of it is a narrow projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlindex.functions import links


def is_candidate() -> Column:
    return (F.length("title") >= 1) & (F.coalesce(F.size("inlinks"), F.lit(0)) >= 1)


def keyword_candidates(pages: DataFrame) -> DataFrame:
    """Pages eligible for a keyword: url, title and in_degree."""
    return pages.filter(is_candidate()).select("url", "title", "in_degree")


def first_inlink(pages: DataFrame) -> DataFrame:
    """url and its smallest recorded inlink URL other than '' (null if none)."""
    return pages.select("url", links.first_linked_url("inlinks").alias("inlink"))


def coded_keyword() -> Column:
    """Title immediately followed by the first inlink URL, or the title alone."""
    return F.concat(F.col("title"), F.coalesce(links.first_linked_url("inlinks"), F.lit("")))


def documented_keyword() -> Column:
    """Title, ',' and the first anchor text; the title alone when none has text."""
    anchor = links.first_anchor_text("inlinks")
    return F.when(anchor.isNull(), F.col("title")).otherwise(
        F.concat(F.col("title"), F.lit(","), anchor)
    )


def concat_keyword(pages: DataFrame) -> DataFrame:
    """Coded keyword of every titled row, candidate or not."""
    return pages.filter(F.col("title").isNotNull()).select(
        "url", coded_keyword().alias("keyword")
    )


def extract_keywords(pages: DataFrame, style: str = "coded") -> DataFrame:
    """(url, keyword) for every candidate page, by the ``coded`` or ``documented`` rule."""
    rule = {"coded": coded_keyword, "documented": documented_keyword}[style]
    return pages.filter(is_candidate()).select("url", rule().alias("keyword"))


def first_keyword_per_url(candidates: DataFrame) -> DataFrame:
    """One keyword per URL: the smallest in code-point order, compared exactly."""
    return candidates.groupBy("url").agg(F.min("keyword").alias("keyword"))


def with_keywords(pages: DataFrame, style: str = "coded") -> DataFrame:
    """The page table with a new keyword on every candidate; others keep the stored one.

    A narrow column update: the page table is not joined or shuffled.
    """
    rule = {"coded": coded_keyword, "documented": documented_keyword}[style]
    return pages.withColumn(
        "keyword", F.when(is_candidate(), rule()).otherwise(F.col("keyword"))
    )
