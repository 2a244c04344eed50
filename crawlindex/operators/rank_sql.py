"""DuckDB SQL for ranking; the rounds are unrolled, one CTE pair per round."""

from crawlindex.operators.clean_sql import CLEAN_CTE

SHARE = (
    "CASE WHEN coalesce({deg}, 0) > 0 THEN coalesce({rank}, 1.0::DOUBLE) / {deg} "
    "ELSE coalesce({rank}, 1.0::DOUBLE) END"
)


def graph_ctes(pages: str, start: str) -> str:
    """CTEs ``edges`` (src, dst) and ``r0`` (url, deg, rank) from page table ``pages``.

    ``start`` is the SQL for a page's starting rank (it may use ``rank``).
    Stubs start at ``start`` evaluated with a null rank.
    """
    stub_start = start.replace("rank", "CAST(NULL AS DOUBLE)")
    return f"""
all_edges AS (SELECT url AS src, unnest(map_keys(outlinks)) AS dst FROM {pages}),
edges AS (SELECT src, dst FROM all_edges WHERE dst <> ''),
r0 AS (
  SELECT url, coalesce(out_degree, 0) AS deg, CAST({start} AS DOUBLE) AS rank FROM {pages}
  UNION ALL
  SELECT DISTINCT dst, 0, CAST({stub_start} AS DOUBLE) FROM edges
  WHERE dst NOT IN (SELECT url FROM {pages}))"""


def round_ctes(rounds: int, floor: float | None = None, damping: float = 0.85) -> str:
    """CTEs t1, r1 ... tN, rN: each round from the previous round's ranks only."""
    parts = []
    for k in range(1, rounds + 1):
        share = SHARE.format(deg="s.deg", rank="s.rank")
        if floor is None:
            new = f"CASE WHEN t.total IS NOT NULL THEN {damping}::DOUBLE * t.total ELSE n.rank END"
        else:
            new = f"{floor}::DOUBLE + {damping}::DOUBLE * coalesce(t.total, 0.0::DOUBLE)"
        parts.append(
            f"""t{k} AS (SELECT e.dst AS url, sum({share}) AS total
         FROM edges e LEFT JOIN r{k - 1} s ON s.url = e.src GROUP BY e.dst),
r{k} AS (SELECT n.url, n.deg, {new} AS rank FROM r{k - 1} n LEFT JOIN t{k} t ON t.url = n.url)"""
        )
    return ",\n".join(parts)


def coded_crawl_ranks(rounds: int = 9) -> str:
    """CLEAN_CTE, the graph and ``rounds`` coded rounds (cold start)."""
    return CLEAN_CTE + "," + graph_ctes("clean", "NULL") + ",\n" + round_ctes(rounds)


def documented_crawl_ranks(rounds: int = 10) -> str:
    return (
        CLEAN_CTE + "," + graph_ctes("clean", "1.0") + ",\n" + round_ctes(rounds, floor=0.15)
    )


def warm_ranks(pages: str, rounds: int = 9) -> str:
    return graph_ctes(pages, "rank") + ",\n" + round_ctes(rounds)


PAGERANK_CODED_SQL = f"WITH {coded_crawl_ranks()} SELECT url, rank FROM r9"

PAGERANK_DOCUMENTED_SQL = f"WITH {documented_crawl_ranks()} SELECT url, rank FROM r10"

PAGERANK_TRACE_SQL = f"WITH {coded_crawl_ranks()} " + " UNION ALL ".join(
    f"SELECT {k}::INTEGER AS round, url, rank FROM r{k} WHERE rank IS NOT NULL"
    for k in range(1, 10)
)

PAGERANK_WARM_START_SQL = f"WITH {warm_ranks('page_state')} SELECT url, rank FROM r9"

PAGERANK_STEP_SQL = f"WITH {warm_ranks('page_state', 1)} SELECT url, rank FROM r1"

SEED_RANKS_SQL = "SELECT url, coalesce(rank, 1.0::DOUBLE) AS seed FROM page_state"

RANK_SHARE_SQL = (
    f"SELECT url, {SHARE.format(deg='out_degree', rank='rank')} AS share FROM page_state"
)

LINK_CONTRIBUTIONS_SQL = f"""
SELECT src, dst, share FROM (
  SELECT url AS src, unnest(map_keys(outlinks)) AS dst,
         {SHARE.format(deg='out_degree', rank='rank')} AS share
  FROM page_state)
WHERE dst <> ''"""

SUM_CONTRIBUTIONS_SQL = f"""
SELECT dst AS url, sum(share) AS total FROM ({LINK_CONTRIBUTIONS_SQL}) GROUP BY dst"""

DAMP_RANKS_SQL = f"""
SELECT dst AS url, 0.85::DOUBLE * sum(share) AS rank FROM ({LINK_CONTRIBUTIONS_SQL}) GROUP BY dst"""

ATTACH_RANKS_SQL = """
SELECT e.src, e.dst, p.rank AS src_rank FROM (
  SELECT url AS src, unnest(map_keys(outlinks)) AS dst FROM page_state) e
LEFT JOIN page_state p ON p.url = e.src
WHERE e.dst <> ''"""

def rank_order(rank: str = "rank", url: str = "url") -> str:
    """Ranks within a relative 1e-9 tie; they are then ordered by URL."""
    return f"round(ln({rank}) / 1e-9) DESC, {url}"


RANK_ORDER = rank_order()

TOP_RANKED_PAGES_SQL = f"""WITH {coded_crawl_ranks()},
best AS (SELECT url, rank FROM r9 WHERE rank IS NOT NULL ORDER BY {RANK_ORDER} LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY {RANK_ORDER}) AS INTEGER) AS position, url, rank,
       url IN (SELECT url FROM clean) AS is_page
FROM best"""

RANK_CONVERGENCE_SQL = f"WITH {coded_crawl_ranks()} " + " UNION ALL ".join(
    f"""SELECT {k}::INTEGER AS round, count(n.rank) AS nodes,
       count(CASE WHEN n.rank IS NOT NULL AND (p.rank IS NULL OR n.rank <> p.rank) THEN 1 END)
         AS changed,
       max(abs(n.rank - p.rank)) AS max_change,
       max(abs(n.rank - p.rank) / abs(p.rank)) AS max_relative_change,
       sum(n.rank) AS total
FROM r{k} n LEFT JOIN r{k - 1} p ON p.url = n.url"""
    for k in range(1, 10)
)
