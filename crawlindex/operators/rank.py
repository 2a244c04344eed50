"""Link ranking over the page table's graph.

Each round is synchronous: a node's new rank uses only the previous round's
ranks.  A source passes ``share = r / deg`` along each edge (``r`` undivided
when its stored out-degree is 0, and 1.0 when it has no rank yet), shares are
summed per target and damped.  Two rules exist:

* ``CODED`` (nine rounds): only nodes with an incoming edge change, to
  ``0.85 * total``; every other node keeps its rank (null on a cold start).
* ``DOCUMENTED`` (ten rounds): every node gets ``0.15 + 0.85 * total``,
  starting from 1.0.

Ranks are never normalized.  Nodes are the pages plus every link target
that is not a page (a stub, out-degree 0).

At scale a round is two joins and one aggregation with a single shuffle:
each source's link targets are stored once, as one row bucketed by source, and every
round's ranks bucketed by URL with the same bucket count, so both joins read co-located
buckets, and shares are partially summed per target before the one exchange
of the round.  Every round is committed before the next reads it, which cuts
the lineage and lets a stopped run resume from the last stored round.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlindex import session
from crawlindex.functions import links
from crawlindex.sources import snapshots


@dataclass(frozen=True)
class RankRule:
    """How ranks are updated.

    ``floor`` None means only linked-to nodes change; a number gives every
    node ``floor + damping * total``.  ``initial`` is the starting rank of a
    node that has none stored (None keeps it null).  ``unranked`` is what an
    unranked source contributes with.
    """

    iterations: int = 9
    damping: float = 0.85
    floor: float | None = None
    initial: float | None = None
    unranked: float = 1.0


CODED = RankRule(iterations=9)
DOCUMENTED = RankRule(iterations=10, floor=0.15, initial=1.0)


def seed_expr(rank: Column, rule: RankRule = CODED) -> Column:
    return F.coalesce(rank, F.lit(rule.unranked))


def share_expr(rank: Column, degree: Column, rule: RankRule = CODED) -> Column:
    """Rank passed along each outgoing edge; undivided when the degree is 0."""
    seed = seed_expr(rank, rule)
    deg = F.coalesce(degree, F.lit(0))
    return F.when(deg > 0, seed / deg.cast("double")).otherwise(seed)


def seed_ranks(pages: DataFrame, rule: RankRule = CODED) -> DataFrame:
    """url and the rank a round starts from: the stored one, else 1.0."""
    return pages.select("url", seed_expr(F.col("rank"), rule).alias("seed"))


def rank_share(pages: DataFrame, rule: RankRule = CODED) -> DataFrame:
    """url and the share it passes per link, using the stored out-degree."""
    return pages.select(
        "url", share_expr(F.col("rank"), F.col("out_degree"), rule).alias("share")
    )


def graph_edges(pages: DataFrame) -> DataFrame:
    """(src, dst) for each page row and outlinks key other than ''."""
    return pages.select(
        F.col("url").alias("src"), F.explode(links.linked_urls("outlinks")).alias("dst")
    )


def link_lists(pages: DataFrame) -> DataFrame:
    """(src, targets) for each page row that links anywhere: all outlinks keys other than ''."""
    lists = pages.select(F.col("url").alias("src"), links.linked_urls("outlinks").alias("targets"))
    return lists.filter(F.size("targets") > 0)


def link_contributions(pages: DataFrame, rule: RankRule = CODED) -> DataFrame:
    """One row per link: src, dst and the source's share."""
    return pages.select(
        F.col("url").alias("src"),
        F.explode(links.linked_urls("outlinks")).alias("dst"),
        share_expr(F.col("rank"), F.col("out_degree"), rule).alias("share"),
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Total share received per link target (partially summed before the shuffle)."""
    return contributions.groupBy(F.col("dst").alias("url")).agg(
        F.sum("share").alias("total")
    )


def damp_ranks(totals: DataFrame, rule: RankRule = CODED) -> DataFrame:
    """New rank of each linked-to URL: damping times total, plus the floor if any."""
    rank = F.lit(rule.damping) * F.col("total")
    if rule.floor is not None:
        rank = F.lit(rule.floor) + rank
    return totals.select("url", rank.alias("rank"))


def attach_ranks(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each edge with its source's rank; edges from unranked sources stay."""
    src = ranks.select(F.col("url").alias("src"), F.col("rank").alias("src_rank"))
    return edges.join(src, "src", "left")


def rank_nodes(pages: DataFrame, rule: RankRule = CODED, lists: DataFrame | None = None) -> DataFrame:
    """(url, deg, rank) for every page and every stub target.

    ``lists`` are the pages' ``link_lists`` if they are stored already.

    ``deg`` is the stored out-degree (null read as 0); ``rank`` the stored
    rank, or ``rule.initial`` where there is none.
    """
    start = F.col("rank")
    if rule.initial is not None:
        start = F.coalesce(start, F.lit(rule.initial))
    own = pages.select(
        "url",
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("int").alias("deg"),
        start.cast("double").alias("rank"),
    )
    stub_rank = F.lit(rule.initial).cast("double") if rule.initial is not None else (
        F.lit(None).cast("double")
    )
    stubs = (
        (link_lists(pages) if lists is None else lists)
        .select(F.explode("targets").alias("url"))
        .distinct()
        .join(pages.select("url"), "url", "left_anti")
        .select("url", F.lit(0).alias("deg"), stub_rank.alias("rank"))
    )
    return own.unionByName(stubs)


def rank_round(ranks: DataFrame, lists: DataFrame, rule: RankRule = CODED) -> DataFrame:
    """One synchronous round over (url, deg, rank) nodes and (src, targets) link lists.

    Lists are taken apart after the join, so that sorts one row per page, not per link.
    """
    sources = ranks.select(F.col("url").alias("src"), "deg", "rank")
    shares = lists.join(sources, "src", "left").select(
        F.explode("targets").alias("dst"), share_expr(F.col("rank"), F.col("deg"), rule).alias("share")
    )
    totals = shares.groupBy(F.col("dst").alias("url")).agg(F.sum("share").alias("total"))
    joined = ranks.join(totals, "url", "left")
    damped = F.lit(rule.damping) * F.col("total")
    if rule.floor is None:
        new = F.when(F.col("total").isNotNull(), damped).otherwise(F.col("rank"))
    else:
        new = F.lit(rule.floor) + F.lit(rule.damping) * F.coalesce(
            F.col("total"), F.lit(0.0)
        )
    return joined.select("url", "deg", new.alias("rank"))


def pagerank_step(pages: DataFrame, rule: RankRule = CODED) -> DataFrame:
    """One round from the stored ranks and degrees: (url, rank) per node."""
    nodes = rank_nodes(pages, rule)
    return rank_round(nodes, link_lists(pages), rule).select("url", "rank")


class RoundStore:
    """Folder holding the link lists and each finished round's ranks.

    Link lists are stored bucketed by source and every round bucketed by URL, all
    with the same bucket count, which is also the shuffle width of the
    per-round aggregation.  Both joins of a round then read co-located buckets
    and the only exchange left is the partially summed shares.  Round ``n`` is
    committed before round ``n + 1`` reads it.  Rounds of different graphs or
    rules lie in different runs: ``open_run`` continues after the newest
    committed round of the same graph and rule (even for a new driver, and with
    the bucket count the run began with), and starts afresh for any other.
    """

    def __init__(self, spark, folder: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or session.shuffle_partitions(spark)
        self.root = folder.rstrip("/")
        self.folder = f"{self.root}/run-none-{self.buckets}"
        if snapshots.is_snapshot_table(spark, f"{self.root}/newest-run"):
            self._use(snapshots.read_snapshot(spark, f"{self.root}/newest-run").first().run)

    def _use(self, run: str) -> None:
        self.folder = f"{self.root}/{run}"
        self.buckets = int(run.rsplit("-", 1)[1])

    def open_run(self, graph: DataFrame, rule: RankRule) -> None:
        """Turn to the run of this graph and rule, whatever its number of rounds."""
        name = f"run-{_identity(graph, rule)}-"
        runs = [f.rsplit("/", 1)[1] for f in snapshots.child_folders(self.spark, self.root)]
        run = next((r for r in runs if r.startswith(name)), f"{name}{self.buckets}")
        self._use(run)
        snapshots.write_snapshot(
            self.spark.range(1).select(F.lit(run).alias("run")), f"{self.root}/newest-run"
        )

    def path(self, n: int) -> str:
        return f"{self.folder}/round-{n:04d}"

    @property
    def lists_path(self) -> str:
        return f"{self.folder}/links"

    def has(self, n: int) -> bool:
        return snapshots.is_snapshot_table(self.spark, self.path(n))

    def last(self, upto: int) -> int:
        done = -1
        for n in range(upto + 1):
            if self.has(n):
                done = n
        return done

    def write(self, df: DataFrame, n: int) -> None:
        snapshots.write_bucketed(df, self.path(n), "url", self.buckets)

    def read(self, n: int) -> DataFrame:
        return snapshots.read_bucketed(self.spark, self.path(n), "url", self.buckets)

    def lists(self, pages: DataFrame) -> DataFrame:
        if not snapshots.is_snapshot_table(self.spark, self.lists_path):
            snapshots.write_bucketed(link_lists(pages), self.lists_path, "src", self.buckets)
        return snapshots.read_bucketed(self.spark, self.lists_path, "src", self.buckets)

    def expire(self, upto: int, *, keep: int = 1, older_than: float = 0) -> list[tuple[str, str]]:
        """Remove rounds before the newest ``keep``, as ``snapshots.expire`` does; ``(round, state)`` of each."""
        found = []
        last = self.last(upto)
        for n in range(last + 1):
            if n > last - max(1, keep):
                found.append((f"round-{n:04d}", "kept"))
            else:
                snapshots.forget_bucketed(self.spark, self.path(n))
                found.append((f"round-{n:04d}", snapshots.expire_table(self.spark, self.path(n), older_than=older_than)))
        return found

    def release(self) -> None:
        """Drop the catalog entries of the stored tables; their files stay."""
        for table in snapshots.child_folders(self.spark, self.folder):
            snapshots.forget_bucketed(self.spark, table)


def _identity(graph: DataFrame, rule: RankRule) -> str:
    """A digest of all that ranking reads: URLs, degrees, link targets, stored ranks and the rule."""
    row = F.xxhash64("url", "out_degree", "rank", F.sort_array(F.map_keys("outlinks")))
    sums = graph.agg(F.count("*"), F.bit_xor(row), F.sum(row % 1_000_000_007)).first()
    return hashlib.sha256(f"{tuple(sums)} {replace(rule, iterations=0)}".encode()).hexdigest()[:20]


def run_rounds(pages: DataFrame, rule: RankRule, rounds: RoundStore) -> DataFrame:
    """Run the rounds ``rounds`` does not hold yet; the last round, bucketed by URL.

    The result is a catalog table over the stored round: joins with other
    tables bucketed by URL need no shuffle.  Call ``rounds.release()`` once
    it is no longer read.
    """
    graph = pages.select("url", "out_degree", "outlinks", "rank")
    rounds.open_run(graph, rule)
    done = rounds.last(rule.iterations)
    if done < max(rule.iterations, 1):
        lists = rounds.lists(graph)
    if done < 0:
        rounds.write(rank_nodes(graph, rule, lists), 0)
        done = 0
    if done < rule.iterations:
        ranks = rounds.read(done)
        for n in range(done + 1, rule.iterations + 1):
            rounds.write(rank_round(ranks, lists, rule), n)
            ranks = rounds.read(n)
    return rounds.read(rule.iterations)


def pagerank(
    pages: DataFrame, rule: RankRule = CODED, *, store: str | None = None
) -> DataFrame:
    """Run ``rule.iterations`` rounds over the page table; (url, rank) per node.

    ``pages`` needs url, out_degree, outlinks and rank (content is never
    read).  ``store`` is the round folder; a stopped run over the same pages and
    rule resumes there after its newest committed round.
    """
    spark = pages.sparkSession
    rounds = RoundStore(spark, store or session.scratch_dir(spark, "rank"))
    run_rounds(pages, rule, rounds)
    rounds.release()
    return snapshots.read_snapshot(spark, rounds.path(rule.iterations)).select("url", "rank")


def stored_rounds(spark, store: str, iterations: int) -> DataFrame:
    """Ranks after every stored round: (round, url, rank) for non-null ranks."""
    rounds = RoundStore(spark, store)
    parts = [
        snapshots.read_snapshot(spark, rounds.path(n))
        .filter(F.col("rank").isNotNull())
        .select(F.lit(n).alias("round"), "url", "rank")
        for n in range(1, iterations + 1)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def round_changes(spark, store: str, iterations: int) -> DataFrame:
    """How far ranks still move: one row per round from the stored rounds.

    round, nodes (with a rank after the round), changed (rank differs from the
    previous round, appearing counts), max_change (largest absolute change),
    max_relative_change (largest change relative to the previous rank) and
    total (sum of ranks).  Consecutive rounds are bucketed alike, so each
    comparison is a join of co-located buckets.
    """
    rounds = RoundStore(spark, store)
    parts = []
    for n in range(1, iterations + 1):
        now = rounds.read(n).select("url", F.col("rank").alias("now"))
        before = rounds.read(n - 1).select("url", F.col("rank").alias("before"))
        delta = F.abs(F.col("now") - F.col("before"))
        moved = F.col("now").isNotNull() & (
            F.col("before").isNull() | (F.col("now") != F.col("before"))
        )
        parts.append(
            now.join(before, "url", "left").agg(
                F.lit(n).alias("round"),
                F.count("now").alias("nodes"),
                F.count(F.when(moved, 1)).alias("changed"),
                F.max(delta).alias("max_change"),
                F.max(delta / F.abs(F.col("before"))).alias("max_relative_change"),
                F.sum("now").alias("total"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
