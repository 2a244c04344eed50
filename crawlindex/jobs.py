"""Runnable jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds ``webpage`` (crawl
export), ``webpage_cells`` (a crawl region as raw cells), ``page_state`` (the
page table a previous run left), ``lookup_request`` (front-end lookups) and
``pages`` (raw HTML) as Parquet.  Jobs that store tables write committed
snapshots under ``out`` (by default a fresh folder below the session's
checkpoint folder) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlindex import schemas, session
from crawlindex.operators import clean as clean_ops
from crawlindex.operators import crawl as crawl_ops
from crawlindex.operators import graph, index, keywords, merge, rank, reports, search
from crawlindex.plans import indexing
from crawlindex.plans.pages import PageTable
from crawlindex.plans.profiles import CODED, DOCUMENTED
from crawlindex.sources import cells, html, ordered, snapshots
from crawlindex.sources import tables as scans
from crawlindex.streaming import cells_stream, clean_stream, search_stream
from crawlindex.tables import TableSet


def _crawl(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_crawl(spark, TableSet(folder).crawl)


def _page_state(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_pages(spark, TableSet(folder).pages)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.clean_pages(_crawl(spark, folder))


def _folders(spark: SparkSession, out: str | None, name: str) -> indexing.RunFolders:
    return indexing.RunFolders(out) if out else indexing.RunFolders.fresh(spark, name)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or session.scratch_dir(spark, name)


# Scans ---------------------------------------------------------------------


def scan_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored crawl row with the declared schema."""
    return _crawl(spark, folder)


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored page-table row with the declared schema."""
    return _page_state(spark, folder)


def latest_crawl_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each crawl key, as a table scan sees it."""
    return crawl_ops.latest_versions(_crawl(spark, folder))


# Crawl rows ----------------------------------------------------------------


def filter_fetched(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored versions whose status is 2.

    Copies of a version share its status, so filtering first is equivalent and
    lets the predicate reach the Parquet scan.
    """
    return crawl_ops.distinct_versions(crawl_ops.filter_fetched(_crawl(spark, folder)))


def default_text(spark: SparkSession, folder: str) -> DataFrame:
    """Title and content of every version, null read as ''."""
    rows = crawl_ops.distinct_versions(_crawl(spark, folder), "title", "content")
    return crawl_ops.default_text(rows)


def rekey_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Each version with a base URL, keyed by it verbatim."""
    rows = crawl_ops.distinct_versions(_crawl(spark, folder), "base_url")
    return crawl_ops.rekey_by_url(rows).select("row_key", "fetch_time", "url")


def outlink_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every outlinks entry of every version."""
    rows = crawl_ops.distinct_versions(_crawl(spark, folder), "outlinks")
    return crawl_ops.outlink_list(rows)


def inlink_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded inlinks entry of every version."""
    rows = crawl_ops.distinct_versions(_crawl(spark, folder), "inlinks")
    return crawl_ops.inlink_list(rows)


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Outlinks entry count of every version."""
    rows = crawl_ops.distinct_versions(_crawl(spark, folder), "outlinks")
    return crawl_ops.out_degree(rows).select("row_key", "fetch_time", "out_degree")


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Inlinks entry count of every version."""
    rows = crawl_ops.distinct_versions(_crawl(spark, folder), "inlinks")
    return crawl_ops.in_degree(rows).select("row_key", "fetch_time", "in_degree")


def dedup_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """One crawl record per base URL (smallest crawl key) among the newest versions."""
    rows = _crawl(spark, folder).select("row_key", "fetch_time", "status", "base_url")
    return crawl_ops.dedup_by_url(crawl_ops.latest_versions(rows))


# Cleaning ------------------------------------------------------------------


def clean_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The page table of the crawl, written as a new snapshot."""
    path = _out(spark, out, "clean-pages")
    return indexing.write_pages(_clean(spark, folder), path)


def write_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the cleaned page table and read it back."""
    path = _out(spark, out, "pages")
    return indexing.write_pages(_clean(spark, folder), path)


def keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned pages with a non-empty title and at least one recorded inlink."""
    return keywords.keyword_candidates(_clean(spark, folder))


# Link graph ----------------------------------------------------------------


def _stored_links(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The cleaned pages' URLs and link columns, stored because they are read several times."""
    return indexing.write_pages(_clean(spark, folder).select("url", *columns), session.scratch_dir(spark, "links"))


def link_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the cleaned crawl with each source's out-degree."""
    return graph.link_graph_edges(_clean(spark, folder))


def stub_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets that are not cleaned pages, with their number of sources."""
    return graph.stub_targets(_stored_links(spark, folder, "out_degree", "outlinks"))


def link_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the cleaned crawl's link graph."""
    return graph.link_graph_summary(_stored_links(spark, folder, "out_degree", "outlinks"))


def inlink_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded inlinks that no edge backs, and edges no inlink records."""
    return graph.inlink_audit(_stored_links(spark, folder, "out_degree", "outlinks", "inlinks"))


# Ranking steps over the stored page table -----------------------------------


def seed_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return rank.seed_ranks(_page_state(spark, folder))


def rank_share(spark: SparkSession, folder: str) -> DataFrame:
    return rank.rank_share(_page_state(spark, folder))


def link_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return rank.link_contributions(_page_state(spark, folder))


def sum_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return rank.sum_contributions(rank.link_contributions(_page_state(spark, folder)))


def damp_ranks(spark: SparkSession, folder: str) -> DataFrame:
    pages = _page_state(spark, folder)
    return rank.damp_ranks(rank.sum_contributions(rank.link_contributions(pages)))


def attach_ranks(spark: SparkSession, folder: str) -> DataFrame:
    pages = _page_state(spark, folder)
    return rank.attach_ranks(rank.graph_edges(pages), pages.select("url", "rank"))


def pagerank_step(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One coded round over the stored table; its ranks replace the stored ones."""
    table = PageTable.holding(_page_state(spark, folder), _out(spark, out, "rank-step"))
    table.upsert(rank.pagerank_step(table.read("out_degree", "outlinks", "rank")))
    return table.read("rank")


def pagerank_warm_start(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Nine coded rounds continuing from the stored ranks and out-degrees."""
    folders = _folders(spark, out, "rank-warm")
    return indexing.rank_page_table(_page_state(spark, folder), rank.CODED, folders).read("rank")


# Ranking the crawl ---------------------------------------------------------


def pagerank_coded(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Coded ranks of every node of the cleaned crawl (nullable)."""
    return indexing.ranked_pages(_crawl(spark, folder), CODED, _folders(spark, out, "rank")).read("rank")


def pagerank_documented(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Documented ranks (ten rounds, floor 0.15) of every node."""
    return indexing.ranked_pages(_crawl(spark, folder), DOCUMENTED, _folders(spark, out, "rank-doc")).read("rank")


def pagerank_trace(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Coded ranks after each of the nine rounds."""
    folders = _folders(spark, out, "rank-trace")
    indexing.ranked_pages(_crawl(spark, folder), CODED, folders)
    return rank.stored_rounds(spark, folders.ranks, rank.CODED.iterations)


def rank_convergence(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per coded round: ranked nodes, nodes whose rank moved, largest moves, rank total."""
    folders = _folders(spark, out, "rank-convergence")
    indexing.ranked_pages(_crawl(spark, folder), CODED, folders)
    changes = rank.round_changes(spark, folders.ranks, rank.CODED.iterations)
    stored = session.scratch_dir(spark, "rank-convergence-result")
    snapshots.write_snapshot(changes.coalesce(1), stored)
    rank.RoundStore(spark, folders.ranks).release()
    return snapshots.read_snapshot(spark, stored)


def top_ranked_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The hundred best-ranked nodes under the coded rule, stubs included."""
    table = indexing.ranked_pages(
        _crawl(spark, folder), CODED, _folders(spark, out, "rank-top")
    )
    return search.top_ranked(table.read("rank"), table.read("title").filter(F.col("title").isNotNull()))


# Keywords ------------------------------------------------------------------


def _keywords_written(spark, folder, style, out, name) -> DataFrame:
    table = PageTable(spark, _folders(spark, out, name).pages)
    table.restart(_clean(spark, folder))
    table.upsert(keywords.extract_keywords(table.read("title", "inlinks"), style))
    return table.read("keyword").filter(F.col("keyword").isNotNull())


def extract_keywords_coded(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Title + smallest non-empty inlink URL, written into the page table."""
    return _keywords_written(spark, folder, "coded", out, "keywords-coded")


def extract_keywords_documented(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Title + ',' + first anchor text with text, written into the page table."""
    return _keywords_written(spark, folder, "documented", out, "keywords-doc")


def first_inlink(spark: SparkSession, folder: str) -> DataFrame:
    pages = _page_state(spark, folder).filter(F.col("inlinks").isNotNull())
    return keywords.first_inlink(pages)


def concat_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.concat_keyword(_page_state(spark, folder))


def upsert_keywords(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Coded keywords re-extracted from the stored table and written back by URL."""
    table = PageTable.holding(_page_state(spark, folder), _out(spark, out, "upsert-keywords"))
    table.upsert(keywords.extract_keywords(table.read("title", "inlinks"), "coded"))
    return table.read()


def first_keyword_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest keyword per URL among stored and freshly extracted ones."""
    stored = _page_state(spark, folder).filter(F.col("keyword").isNotNull())
    fresh = keywords.extract_keywords(_clean(spark, folder), "coded")
    candidates = stored.select("url", "keyword").unionByName(fresh)
    return keywords.first_keyword_per_url(candidates)


# Index over the stored page table -------------------------------------------


def filter_indexable(spark: SparkSession, folder: str) -> DataFrame:
    return index.filter_indexable(_page_state(spark, folder)).select("url", "keyword", "rank")


def project_postings(spark: SparkSession, folder: str) -> DataFrame:
    return index.project_postings(_page_state(spark, folder))


def trim_keyword(spark: SparkSession, folder: str) -> DataFrame:
    pages = _page_state(spark, folder).filter(F.col("keyword").isNotNull())
    return index.trim_keyword(pages.select("url", "keyword"))


def drop_blank_keywords(spark: SparkSession, folder: str) -> DataFrame:
    postings = index.project_postings(_page_state(spark, folder))
    return index.drop_blank_keywords(postings).select("keyword", "url")


def build_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Postings of the stored table, written sorted by keyword then URL."""
    postings = index.build_index(_page_state(spark, folder))
    return indexing.write_index(postings, _out(spark, out, "index"))


def group_postings(spark: SparkSession, folder: str) -> DataFrame:
    return index.group_postings(index.build_index(_page_state(spark, folder)))


def sort_index(spark: SparkSession, folder: str) -> DataFrame:
    """Postings numbered in (keyword, url) order over the whole index."""
    path = session.scratch_dir(spark, "sort-index")
    indexing.write_index(index.build_index(_page_state(spark, folder)), path)
    return ordered.with_positions(spark, path, schemas.POSTINGS)


def format_postings_coded(spark: SparkSession, folder: str) -> DataFrame:
    return index.format_postings(index.build_index(_page_state(spark, folder)), "coded")


def format_postings_documented(spark: SparkSession, folder: str) -> DataFrame:
    return index.format_postings(index.build_index(_page_state(spark, folder)), "documented")


def enrich_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh page text with the stored rank and keyword of the same URL."""
    return index.enrich_pages(_clean(spark, folder), _page_state(spark, folder))


# Whole runs ----------------------------------------------------------------


def crawl_to_index_coded(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean, nine coded rounds, URL keywords, index."""
    folders = _folders(spark, out, "crawl-to-index-coded")
    return indexing.crawl_to_index(_crawl(spark, folder), CODED, folders)


def crawl_to_index_documented(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Clean, ten floored rounds, anchor-text keywords, index."""
    folders = _folders(spark, out, "crawl-to-index-documented")
    return indexing.crawl_to_index(_crawl(spark, folder), DOCUMENTED, folders)


def write_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The coded index of the crawl, stored at ``out`` in keyword and URL order.

    Writing again replaces the table there; the run's own tables lie elsewhere.
    """
    folders = indexing.RunFolders.fresh(spark, "write-index", index_at=out)
    return indexing.crawl_to_index(_crawl(spark, folder), CODED, folders)


def index_keyword_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per keyword of the coded index, with its best page and rank sum."""
    return index.index_keyword_stats(crawl_to_index_coded(spark, folder))


def _asked_postings(spark: SparkSession, folder: str, requests: DataFrame, prefixes: bool = False) -> DataFrame:
    """Postings from the files of a fresh coded index that can answer the requests."""
    folders = indexing.RunFolders.fresh(spark, "search")
    indexing.crawl_to_index(_crawl(spark, folder), CODED, folders)
    asked = search.request_keywords(requests).select("keyword")
    return indexing.find_postings(spark, folders.index, asked, prefixes=prefixes)


def keyword_search_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best pages under each lookup's exact keyword in the coded index."""
    requests = scans.scan_requests(spark, TableSet(folder).requests)
    return search.keyword_search_topk(requests, _asked_postings(spark, folder, requests))


def keyword_search_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the coded index whose keyword begins with what was looked up."""
    requests = scans.scan_requests(spark, TableSet(folder).requests)
    return search.prefix_matches(requests, _asked_postings(spark, folder, requests, prefixes=True))


def unanswered_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups the coded index has no page for, to see what users miss."""
    requests = scans.scan_requests(spark, TableSet(folder).requests)
    return search.unanswered(requests, _asked_postings(spark, folder, requests))


def word_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The crawl's pages by every word they hold, with coded ranks, stored in word order."""
    return snapshots.read_snapshot(spark, _store_words(spark, folder, _folders(spark, out, "word-index")))


def _store_words(spark: SparkSession, folder: str, folders: indexing.RunFolders) -> str:
    """Store the crawl's word index; returns its path.

    Each page's counted words are stored first, as putting them in order reads them twice.
    """
    pages = indexing.ranked_pages(_crawl(spark, folder), CODED, folders)
    path = f"{folders.root}/words"
    counted = indexing.write_pages(index.page_words(pages.read("title", "content", "rank")), f"{folders.root}/page_words")
    pages.release()
    ordered.write_ordered(index.word_index(counted), path, "word", "url")
    return path


def word_search(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For each lookup the ten best-ranked pages that hold every word asked, from the stored word index."""
    asked = search.word_queries(scans.scan_requests(spark, TableSet(folder).requests))
    path = _store_words(spark, folder, _folders(spark, out, "word-search"))
    words = asked.select(F.explode(F.split("keyword", " ")).alias("word"))
    found = ordered.read_keys(spark, path, schemas.WORDS, words).select("word", "url", "rank")
    return search.word_search(asked, found.join(words.distinct(), "word", "left_semi"))


def index_all_regions_coded(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """The coded index over the exported rows and the region held as cells."""
    folders = _folders(spark, out, "index-all-regions")
    decoded = indexing.write_pages(decode_crawl_cells(spark, folder), f"{folders.root}/decoded_cells")
    return indexing.crawl_to_index(_crawl(spark, folder), CODED, folders, rows=decoded)


# Storage cells -------------------------------------------------------------


def decode_crawl_cells(spark: SparkSession, folder: str) -> DataFrame:
    return cells.decode_crawl_cells(scans.scan_cells(spark, TableSet(folder).cells))


def encode_crawl_cells(spark: SparkSession, folder: str) -> DataFrame:
    return cells.encode_crawl_cells(_crawl(spark, folder))


def encode_page_cells(spark: SparkSession, folder: str) -> DataFrame:
    return cells.encode_page_cells(_page_state(spark, folder))


def encode_index_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table's postings as cells of the index table, rank and text in one value."""
    return cells.encode_index_cells(format_postings_coded(spark, folder))


def decode_page_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Page rows read back from the cells that the stored table is written out as."""
    return cells.decode_page_cells(encode_page_cells(spark, folder))


def fetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Known URLs that are no pages yet, with link rank and last try, to plan the next crawl."""
    crawl = _crawl(spark, folder)
    table = indexing.ranked_pages(crawl, CODED)
    return graph.fetch_list(crawl, table.read("outlinks"), table.read("rank"))


def rebuild_inlinks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The crawl's page table with the inlinks that its pages really carry, stored."""
    root = _folders(spark, out, "rebuild-inlinks").root
    pages = indexing.write_pages(_clean(spark, folder), f"{root}/recorded")
    return indexing.write_pages(graph.rebuild_inlinks(pages), f"{root}/pages")


def refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its rank and how often it was fetched and had changed, to plan further fetches."""
    return reports.refetch_list(_crawl(spark, folder), pagerank_coded(spark, folder))


def site_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per site of the link graph: pages, uncrawled URLs, linking sites and ranks, stored."""
    folders = _folders(spark, out, "site-report")
    table = indexing.ranked_pages(_crawl(spark, folder), CODED, folders)
    report = reports.site_report(table.read("title", "rank"), rank.link_lists(table.read("outlinks")))
    snapshots.write_snapshot(report, f"{folders.root}/sites")
    table.release()
    return snapshots.read_snapshot(spark, f"{folders.root}/sites")


def unindexed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl rows that don't reach the coded index, each with the first rule that drops it."""
    return reports.unindexed_pages(_crawl(spark, folder), pagerank_coded(spark, folder))


def expire_snapshots(spark: SparkSession, folder: str, out: str | None = None, keep: int = 1, older_than: float = 0) -> DataFrame:
    """Rank the crawl anew in its run folder, then remove what only earlier versions need.

    Lists every version of the page table and every rank round with its state: the newest
    ``keep`` and those younger than ``older_than`` seconds are ``kept``, others ``removed``, or
    ``due`` if another process wrote them.
    """
    folders = _folders(spark, out, "expire")
    for _ in range(2):  # the second run finds the first one's rounds and replaces its pages
        table = indexing.ranked_pages(_crawl(spark, folder), CODED, folders)
    rounds = rank.RoundStore(spark, folders.ranks).expire(CODED.rank_rule.iterations, keep=keep, older_than=older_than)
    rows = [("pages", *x) for x in table.expire(keep=keep, older_than=older_than)] + [("rank_rounds", *x) for x in rounds]
    return spark.createDataFrame(rows, "table string, version string, state string")


def clean_pages_from_cells(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Page rows of the region held as cells, written as a snapshot."""
    decoded = decode_crawl_cells(spark, folder)
    return indexing.write_pages(
        clean_ops.clean_rows(decoded), _out(spark, out, "clean-cells")
    )


# Refresh runs --------------------------------------------------------------


def refresh_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored page table with the crawl's cleaned pages merged in."""
    table = PageTable.holding(_page_state(spark, folder), _out(spark, out, "refresh-pages"))
    table.merge(_clean(spark, folder))
    return table.read()


def refresh_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored table's index with the crawl's coded index merged in."""
    folders = _folders(spark, out, "refresh-index")
    old = index.build_index(_page_state(spark, folder))
    new = indexing.crawl_to_index(_crawl(spark, folder), CODED, folders)
    return indexing.write_index(merge.merge_index(old, new), f"{folders.root}/merged_index")


def stale_postings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Postings of the stored table's index that the crawl's coded index no longer backs."""
    old = index.build_index(_page_state(spark, folder))
    folders = _folders(spark, out, "stale-postings")
    new = indexing.crawl_to_index(_crawl(spark, folder), CODED, folders)
    return merge.stale_postings(old, new, PageTable(spark, folders.pages).read("outlinks"))


def refresh_all(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All four stages re-run over the crawl into the stored page table and index."""
    folders = _folders(spark, out, "refresh-all")
    return indexing.refresh_all(_page_state(spark, folder), _crawl(spark, folder), CODED, folders)


# Raw HTML ------------------------------------------------------------------


def html_to_crawl(
    spark: SparkSession, folder: str, fetched_at: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Crawl rows parsed from the raw HTML pages, all timed ``fetched_at``: the pages carry no time."""
    pages = scans.scan_html(spark, TableSet(folder).html)
    return html.html_to_crawl(pages, F.lit(fetched_at).cast("timestamp"))


# Streams -------------------------------------------------------------------


def clean_pages_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The crawl cleaned as a stream; the page table once the stream is done."""
    root = _out(spark, out, "clean-stream")
    return clean_stream.clean_pages_stream(
        spark, TableSet(folder).crawl, f"{root}/tables", f"{root}/checkpoint"
    )


def decode_cells_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The cells decoded as a stream; the rows table once the stream is done."""
    root = _out(spark, out, "cells-stream")
    return cells_stream.decode_cells_stream(
        spark, TableSet(folder).cells, f"{root}/tables", f"{root}/checkpoint"
    )


def keyword_search_stream(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Lookups answered as a stream against the coded index of the crawl."""
    root = _out(spark, out, "search-stream")
    postings = crawl_to_index_coded(spark, folder, f"{root}/index_run")
    lists = search_stream.store_hit_lists(postings, f"{root}/hit_lists")
    return search_stream.keyword_search_stream(
        spark, TableSet(folder).requests, lists, f"{root}/answers", f"{root}/checkpoint"
    )
