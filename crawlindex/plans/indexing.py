"""The indexing run and its re-runs.

Stages run in order, each reading the tables that earlier ones wrote:

1. clean: crawl rows -> text and links of the page table;
2. rank: rounds over the page table's link lists, each round stored;
3. keywords: written with the final ranks as the page table's marks;
4. index: postings of pages with keyword and rank, written in key order.

The page table keeps text, links and marks apart, in parts by URL that are bucketed
like the rank rounds.  Attaching ranks and keywords therefore writes two narrow
columns and joins without a shuffle: after cleaning, page text is read once
more, for the index.  Every table is committed whole, so a failed stage leaves
each earlier table readable and readers never see a half-written one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crawlindex import schemas, session
from crawlindex.operators import clean, index, keywords, merge, rank
from crawlindex.plans.pages import GROUPS, PageTable
from crawlindex.plans.profiles import CODED, Profile
from crawlindex.sources import ordered, snapshots


@dataclass(frozen=True)
class RunFolders:
    """Where one run keeps its tables; the index may lie elsewhere."""

    root: str
    index_at: str | None = None

    @property
    def ranks(self) -> str:
        return f"{self.root}/rank_rounds"

    @property
    def pages(self) -> str:
        return f"{self.root}/pages"

    @property
    def index(self) -> str:
        return self.index_at or f"{self.root}/index"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, index_at: str | None = None) -> "RunFolders":
        return cls(session.scratch_dir(spark, name), index_at)


def write_pages(pages: DataFrame, path: str) -> DataFrame:
    """Commit ``pages`` as the table's next snapshot and return it read back."""
    snapshots.write_snapshot(pages, path)
    return snapshots.read_snapshot(pages.sparkSession, path)


def write_index(postings: DataFrame, path: str) -> DataFrame:
    """Commit the postings ordered by keyword then URL; return them read back."""
    ordered.write_ordered(postings, path, "keyword", "url")
    return snapshots.read_snapshot(postings.sparkSession, path, schemas.POSTINGS)


def find_postings(spark: SparkSession, path: str, keys: DataFrame, *, prefixes: bool = False) -> DataFrame:
    """Postings from only those files of a stored index that can hold a key of ``keys``, or one that begins so."""
    return ordered.read_keys(spark, path, schemas.POSTINGS, keys, prefixes=prefixes)


class _Run:
    """One run's page table and rank rounds, bucketed alike; catalog entries end with the run."""

    def __init__(self, spark: SparkSession, folders: RunFolders):
        self.folders = folders
        self.rounds = rank.RoundStore(spark, folders.ranks)
        self.pages = PageTable(spark, folders.pages, self.rounds.buckets)

    def __enter__(self) -> _Run:
        return self

    def __exit__(self, *_) -> None:
        self.rounds.release()
        self.pages.release()

    def mark(self, profile: Profile, keyword: bool = True) -> None:
        """Write ``profile``'s ranks, stubs included, and the keywords: new ones where there are any, if asked."""
        ranks = rank.run_rounds(self.pages.read("out_degree", "outlinks", "rank", bucketed=True), profile.rank_rule, self.rounds)
        if keyword:
            marked = keywords.with_keywords(self.pages.read("title", "inlinks", "keyword"), profile.keyword_style)
        else:
            marked = self.pages.read("keyword", bucketed=True)
        # Ranking has a row for every page.
        self.pages.replace({"marks": ranks.select("url", "rank").join(marked.select("url", "keyword"), "url", "left")})

    def postings(self) -> DataFrame:
        return index.build_index(self.pages.read("content", "rank", "keyword"))


def crawl_to_index(
    crawl: DataFrame, profile: Profile = CODED, folders: RunFolders | None = None, rows: DataFrame | None = None
) -> DataFrame:
    """Clean, rank, keyword and index a crawl export; returns the stored postings.

    ``rows`` are crawl rows of another region, one per crawl key.
    """
    spark = crawl.sparkSession
    folders = folders or RunFolders.fresh(spark, f"index-{profile.name}")
    with _Run(spark, folders) as run:
        run.pages.restart(clean.clean_pages(crawl, rows))
        run.mark(profile)
        return write_index(run.postings(), folders.index)


def ranked_pages(
    crawl: DataFrame, profile: Profile = CODED, folders: RunFolders | None = None
) -> PageTable:
    """Clean and rank a crawl; the stored page table with ranks and stubs, without keywords."""
    spark = crawl.sparkSession
    folders = folders or RunFolders.fresh(spark, f"rank-{profile.name}")
    with _Run(spark, folders) as run:
        run.pages.restart(clean.clean_pages(crawl))
        run.mark(profile, keyword=False)
    return PageTable(spark, folders.pages)


def rank_page_table(pages: DataFrame, rule: rank.RankRule, folders: RunFolders) -> PageTable:
    """Continue ranking a page table from its ranks; the stored result."""
    spark = pages.sparkSession
    with _Run(spark, folders) as run:
        run.pages.replace({tuple(GROUPS): pages}, deal=True)
        run.mark(Profile("custom", rule, "coded", ""), keyword=False)
    return PageTable(spark, folders.pages)


def refresh_all(
    old_pages: DataFrame,
    crawl: DataFrame,
    profile: Profile = CODED,
    folders: RunFolders | None = None,
) -> DataFrame:
    """Re-run all four stages over a new crawl into an existing page table and index.

    Pages are merged, ranks continue from the merged table's stored ranks and
    degrees, new keywords replace stored ones where extracted, and the fresh
    postings are merged into the old table's index (new wins per keyword and
    URL, stale postings stay).  Returns the merged index.
    """
    spark = crawl.sparkSession
    folders = folders or RunFolders.fresh(spark, f"refresh-{profile.name}")
    with _Run(spark, folders) as run:
        # A join by URL has dealt the merged pages to their parts already.
        run.pages.replace({tuple(GROUPS): merge.merge_pages(old_pages, clean.clean_pages(crawl))})
        run.mark(profile)
        return write_index(merge.merge_index(index.build_index(old_pages), run.postings()), folders.index)
