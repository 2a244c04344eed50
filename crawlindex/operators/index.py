"""The inverted index: keyword -> pages with their rank and text.

A page row is indexable when it has both a keyword and a rank.  The index
key is the keyword stripped of U+0000..U+0020 at both ends, with no
tokenizing or case folding; keys that become '' are dropped.  Postings are
stored flat, ordered by keyword and then URL, so a range read by keyword
skips most files; the nested one-row-per-keyword form is built on request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlindex.functions import format as fmt
from crawlindex.functions import text

SEPARATORS = {"coded": "", "documented": "##"}


def filter_indexable(pages: DataFrame) -> DataFrame:
    """Rows with both a stored keyword and a stored rank."""
    return pages.filter(F.col("keyword").isNotNull() & F.col("rank").isNotNull())


def project_postings(pages: DataFrame) -> DataFrame:
    """keyword (untrimmed), url, rank and the full content ('' when null)."""
    return filter_indexable(pages).select(
        "keyword", "url", "rank", text.or_empty("content").alias("content")
    )


def trim_keyword(df: DataFrame) -> DataFrame:
    """Keyword stripped of U+0000..U+0020 at both ends; the result may be ''."""
    return df.withColumn("keyword", text.strip_key("keyword"))


def drop_blank_keywords(postings: DataFrame) -> DataFrame:
    """Trimmed postings whose keyword is not empty."""
    return trim_keyword(postings).filter(F.length("keyword") > 0)


def build_index(pages: DataFrame) -> DataFrame:
    """Flat postings (keyword, url, rank, content) of a page table."""
    return drop_blank_keywords(project_postings(pages))


def group_postings(postings: DataFrame) -> DataFrame:
    """One row per keyword with its postings as (url, rank, content) in URL order."""
    entry = F.struct("url", "rank", "content")
    return postings.groupBy("keyword").agg(
        F.array_sort(F.collect_list(entry)).alias("postings")
    )


def format_postings(postings: DataFrame, style: str = "coded") -> DataFrame:
    """keyword, url and the stored posting string: rank text, separator, content."""
    sep = SEPARATORS[style]
    return postings.select(
        "keyword", "url", fmt.posting_text("rank", "content", sep).alias("posting")
    )


def words_of(column: Column | str) -> Column:
    """All longest runs of letters, marks and numbers in a text, lower-cased afterwards."""
    return F.transform(F.regexp_extract_all(text.or_empty(column), F.lit(r"([\p{L}\p{M}\p{N}]+)")), F.lower)


def _counted(words: Column) -> Column:
    """Each different word of an array with its number of occurrences, in word order."""

    def runs(ordered: Column, starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.struct(
                F.get(ordered, start).alias("word"),
                (F.coalesce(F.get(starts, i + 1), F.size(ordered)) - start).cast("long").alias("occurrences"),
            ),
        )

    def of_ordered(ordered: Column) -> Column:
        starts = F.transform(ordered, lambda word, i: F.when(~word.eqNullSafe(F.get(ordered, i - 1)), i))
        return F.transform(F.array(F.array_compact(starts)), lambda found: runs(ordered, found))[0]

    # Arrays of one element, so that each inner array is made once and not for every word.
    return F.transform(F.array(F.sort_array(words)), of_ordered)[0]


def page_words(pages: DataFrame) -> DataFrame:
    """(url, rank, words) for each page: the different words of its title and text, counted where the page lies.

    Rows without a title are not pages.
    """
    words = F.concat(words_of("title"), words_of("content"))
    return pages.filter(F.col("title").isNotNull()).select("url", "rank", _counted(words).alias("words"))


def word_index(counted: DataFrame) -> DataFrame:
    """(word, url, occurrences, rank) for each word of ``page_words``."""
    return counted.select("url", "rank", F.inline("words")).select("word", "url", "occurrences", "rank")


def enrich_pages(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Page text with the stored rank and keyword of the same URL (both may be null)."""
    return pages.select("url", text.or_empty("content").alias("content")).join(
        stored.select("url", "rank", "keyword"), "url", "left"
    )


def index_keyword_stats(postings: DataFrame) -> DataFrame:
    """Per keyword: postings, best-ranked url (ties: smallest url), its rank, rank sum."""
    best = F.min(F.struct((-F.col("rank")).alias("neg"), F.col("url").alias("url")))
    return postings.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("postings"),
        best.alias("best"),
        F.sum("rank").alias("rank_sum"),
    ).select(
        "keyword",
        "postings",
        F.col("best.url").alias("top_url"),
        (-F.col("best.neg")).alias("top_rank"),
        "rank_sum",
    )
