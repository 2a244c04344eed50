"""The link graph of the page table.

Edges run from a page to each key of its outlinks map other than '' (a ''
key names no page); self-links and targets that were never crawled count.
URLs match byte for byte.  Only ranking reads outlinks; the recorded inlinks
are an independent claim that ``inlink_audit`` checks against the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.functions import links

#: Tasks over which the edges to one page are spread when they are matched with it.
EDGE_SLICES = 16


def link_graph_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, out_degree) for every page and outlinks key other than ''."""
    return pages.select(
        F.col("url").alias("src"),
        F.explode(links.linked_urls("outlinks")).alias("dst"),
        F.col("out_degree"),
    )


def stub_targets(pages: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Link targets that are not pages, with the number of pages linking there.

    Edges are counted before they meet the pages, so a hub costs one row per map task.
    """
    edges = link_graph_edges(pages) if edges is None else edges
    targets = edges.groupBy(F.col("dst").alias("url")).agg(F.count(F.lit(1)).alias("sources"))
    return targets.join(pages.select("url"), "url", "left_anti")


def link_graph_summary(pages: DataFrame) -> DataFrame:
    """One row: pages, edges, self_links, no_outlinks, no_inlinks, stubs.

    Page facts and edge facts are unioned and folded per URL, then once more
    into the single summary row: two partial aggregations, no join.
    """
    page_facts = pages.select(
        "url",
        F.lit(1).alias("is_page"),
        F.size(links.linked_urls("outlinks")).cast("long").alias("edges_out"),
        F.lit(0).cast("long").alias("self"),
        F.lit(0).cast("long").alias("incoming"),
    )
    edge_facts = link_graph_edges(pages).select(
        F.col("dst").alias("url"),
        F.lit(0).alias("is_page"),
        F.lit(0).cast("long").alias("edges_out"),
        (F.col("src") == F.col("dst")).cast("long").alias("self"),
        F.lit(1).cast("long").alias("incoming"),
    )
    per_url = page_facts.unionByName(edge_facts).groupBy("url").agg(
        F.max("is_page").alias("is_page"),
        F.sum("edges_out").alias("edges_out"),
        F.sum("self").alias("self"),
        F.sum("incoming").alias("incoming"),
    )
    page = F.col("is_page") == 1

    def n(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)).cast("long"), F.lit(0))

    return per_url.agg(
        n(page).alias("pages"),
        F.coalesce(F.sum("edges_out"), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(F.sum("self"), F.lit(0)).cast("long").alias("self_links"),
        n(page & (F.col("edges_out") == 0)).alias("no_outlinks"),
        n(page & (F.col("incoming") == 0)).alias("no_inlinks"),
        n(~page).alias("stubs"),
    )


def inlink_audit(pages: DataFrame) -> DataFrame:
    """Every (url, src) where the recorded inlinks and the real edges disagree.

    ``claimed``: src is a key of the page's inlinks; ``linked``: an edge
    src -> url exists.  Pairs are unique, so the full outer join on both
    columns spreads even a heavily linked page over many partitions.  To tell
    which targets are pages, edges are dealt by target and a slice of their
    source, and every page URL is sent to all slices.
    """
    claimed = pages.select(
        "url", F.explode(links.linked_urls("inlinks")).alias("src")
    ).withColumn("claimed", F.lit(True))
    slices = F.explode(F.sequence(F.lit(0), F.lit(EDGE_SLICES - 1))).alias("slice")
    page_urls = pages.select(F.col("url").alias("dst"), slices)
    linked = (
        link_graph_edges(pages)
        .withColumn("slice", F.pmod(F.hash("src"), F.lit(EDGE_SLICES)))
        .join(page_urls, ["dst", "slice"], "left_semi")
        .select(F.col("dst").alias("url"), "src", F.lit(True).alias("linked"))
    )
    both = claimed.join(linked, ["url", "src"], "full_outer")
    return both.select(
        "url",
        "src",
        F.coalesce("claimed", F.lit(False)).alias("claimed"),
        F.coalesce("linked", F.lit(False)).alias("linked"),
    ).filter(F.col("claimed") != F.col("linked"))


def rebuild_inlinks(pages: DataFrame) -> DataFrame:
    """The page table with inlinks and in_degree made from the pages' outlinks.

    Links to URLs that are no pages are dropped before links are gathered by target.
    """
    targets = pages.select(F.col("url").alias("target"))
    found = (
        pages.select(F.col("url").alias("source"), F.explode("outlinks").alias("target", "anchor"))
        .join(targets, "target", "left_semi")
        .groupBy("target")
        .agg(F.map_from_entries(F.collect_list(F.struct("source", "anchor"))).alias("found"))
    )
    joined = pages.join(found, pages.url == found.target, "left")
    return joined.select(
        "url",
        "title",
        "content",
        "out_degree",
        links.link_count("found").alias("in_degree"),
        "outlinks",
        links.links_or_empty("found").alias("inlinks"),
    )


def fetch_list(crawl: DataFrame, pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """url, rank, last_tried of every linked or tried URL that is not the URL of a page.

    Targets are reduced to one row each before they meet the pages, so a target
    that very many pages link to costs one row per map task.
    """
    newest = crawl.groupBy("row_key").agg(F.max_by("base_url", "fetch_time").alias("url"), F.max("fetch_time").alias("tried"))
    linked = pages.select(F.explode(F.map_keys("outlinks")).alias("url"), F.lit(None).cast("timestamp").alias("tried"))
    known = newest.select("url", "tried").union(linked).where("url <> ''").groupBy("url").agg(F.max("tried").alias("last_tried"))
    return (
        known.join(pages.select("url"), "url", "left_anti")
        .join(ranks.select("url", "rank"), "url", "left")
        .select("url", "rank", "last_tried")
    )
