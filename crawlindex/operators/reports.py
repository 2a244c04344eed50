"""Reports for those who run the crawler and the index.

What to fetch again, which sites carry the link graph, and why a crawled row can't be found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlindex.functions import links, text
from crawlindex.operators import crawl as crawl_ops
from crawlindex.operators import keywords


def refetch_list(crawl: DataFrame, ranks: DataFrame) -> DataFrame:
    """url, rank, fetches, changes, last_fetched and last_changed of every page.

    A page's fetches are the fetched versions of the crawl key that speaks for it.  One
    shows a change if title, content or link targets differ from the one before.  Each
    version is reduced to a 64-bit hash of these before it is moved.
    """
    targets = F.array_sort(F.map_keys(links.links_or_empty("outlinks")))
    seen = crawl_ops.filter_fetched(crawl).select(
        *crawl_ops.VERSION_KEY, F.xxhash64(text.or_empty("title"), text.or_empty("content"), targets).alias("seen")
    )
    pages = crawl_ops.page_versions(crawl).select("row_key", F.col("base_url").alias("url"))
    in_time = Window.partitionBy("row_key").orderBy("fetch_time")
    fetched = crawl_ops.distinct_versions(seen).join(pages, "row_key")
    changed = F.when(F.col("seen") != F.lag("seen").over(in_time), F.col("fetch_time"))
    found = fetched.withColumn("changed", changed).groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count("changed").alias("changes"),
        F.max("fetch_time").alias("last_fetched"),
        F.max("changed").alias("last_changed"),
    )
    return found.join(ranks.select("url", "rank"), "url", "left").select(
        "url", "rank", "fetches", "changes", "last_fetched", "last_changed"
    )


def site_of(url: Column | str) -> Column:
    """The lower-cased text between '://' and the next '/', '?' or '#'; '' without '://'."""
    return F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def site_report(nodes: DataFrame, lists: DataFrame) -> DataFrame:
    """Per site: pages, uncrawled URLs, other sites linking there, and the sum of ranks.

    ``nodes(url, title, rank)`` are pages and uncrawled link targets, which have no
    title; ``lists(src, targets)`` the pages' links.  Links are reduced to pairs of sites in
    the task that reads them.
    """
    is_page = F.col("title").isNotNull()
    sites = nodes.groupBy(site_of("url").alias("site")).agg(
        F.count_if(is_page).alias("pages"), F.count_if(~is_page).alias("uncrawled"), F.sum("rank").alias("rank_sum")
    )
    linked = F.array_distinct(F.transform("targets", site_of))
    pairs = lists.select(site_of("src").alias("from"), F.explode(linked).alias("site")).where(F.col("from") != F.col("site"))
    linking = pairs.distinct().groupBy("site").agg(F.count(F.lit(1)).alias("linking_sites"))
    return sites.join(linking, "site", "left").select(
        "site", "pages", "uncrawled", F.coalesce("linking_sites", F.lit(0)).alias("linking_sites"), "rank_sum"
    )


def unindexed_pages(crawl: DataFrame, ranks: DataFrame) -> DataFrame:
    """(row_key, base_url, reason) of every crawl row without a posting: the first rule that drops it.

    The rules, in order: ``status``, ``url``, ``duplicate``, ``title``, ``inlinks``, ``rank``
    and ``keyword``.  Text is judged where it is read; only the verdicts are moved.
    """
    linked = F.col("inlinks")
    newest = crawl_ops.latest_versions(
        crawl.select(
            *crawl_ops.VERSION_KEY,
            "status",
            "base_url",
            (F.length(text.or_empty("title")) == 0).alias("untitled"),
            (links.link_count(linked) == 0).alias("unlinked"),
            (F.length(text.strip_key(keywords.coded_keyword())) == 0).alias("blank"),
        )
    )
    # Only the rows that speak for a URL meet its rank, so a URL of many rows costs one.
    pages = crawl_ops.page_versions(crawl).select("row_key", F.col("base_url").alias("url"))
    ranked = pages.join(ranks.select("url", "rank"), "url", "left").select("row_key", "rank", F.lit(True).alias("speaks"))
    reason = (
        F.when(F.coalesce(F.col("status") != 2, F.lit(True)), "status")
        .when(F.length(text.or_empty("base_url")) == 0, "url")
        .when(F.col("speaks").isNull(), "duplicate")
        .when(F.col("untitled"), "title")
        .when(F.col("unlinked"), "inlinks")
        .when(F.col("rank").isNull(), "rank")
        .when(F.col("blank"), "keyword")
    )
    found = newest.join(ranked, "row_key", "left").select("row_key", "base_url", reason.alias("reason"))
    return found.where(F.col("reason").isNotNull())
