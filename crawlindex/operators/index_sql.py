"""DuckDB SQL for the index over a page table, over a ``page_state`` view."""

# Strip U+0000..U+0020 at both ends.
STRIP_KEY = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def rank_text(col: str) -> str:
    return f"CAST(CAST({col} + 1e-10 AS DECIMAL(38,6)) AS VARCHAR)"


def postings_cte(pages: str = "page_state", name: str = "postings") -> str:
    """CTE ``name``: flat postings of page table ``pages``."""
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT {STRIP_KEY.format('keyword')} AS keyword, url, rank,
           coalesce(content, '') AS content
    FROM {pages} WHERE keyword IS NOT NULL AND rank IS NOT NULL)
  WHERE length(keyword) > 0
)"""


POSTINGS_CTE = postings_cte()

FILTER_INDEXABLE_SQL = """
SELECT url, keyword, rank FROM page_state WHERE keyword IS NOT NULL AND rank IS NOT NULL"""

PROJECT_POSTINGS_SQL = """
SELECT keyword, url, rank, coalesce(content, '') AS content
FROM page_state WHERE keyword IS NOT NULL AND rank IS NOT NULL"""

TRIM_KEYWORD_SQL = (
    f"SELECT url, {STRIP_KEY.format('keyword')} AS keyword FROM page_state "
    "WHERE keyword IS NOT NULL"
)

DROP_BLANK_KEYWORDS_SQL = f"WITH {POSTINGS_CTE} SELECT keyword, url FROM postings"

BUILD_INDEX_SQL = f"WITH {POSTINGS_CTE} SELECT keyword, url, rank, content FROM postings"

SORT_INDEX_SQL = f"""WITH {POSTINGS_CTE}
SELECT row_number() OVER (ORDER BY keyword, url) AS position, keyword, url, rank, content
FROM postings"""

FORMAT_POSTINGS_CODED_SQL = f"""WITH {POSTINGS_CTE}
SELECT keyword, url, {rank_text('rank')} || content AS posting FROM postings"""

FORMAT_POSTINGS_DOCUMENTED_SQL = f"""WITH {POSTINGS_CTE}
SELECT keyword, url, {rank_text('rank')} || '##' || content AS posting FROM postings"""

GROUP_POSTINGS_SQL = f"""WITH {POSTINGS_CTE}
SELECT keyword,
       list({{'url': url, 'rank': rank, 'content': content}} ORDER BY url) AS postings
FROM postings GROUP BY keyword"""


def keyword_stats_sql(postings: str) -> str:
    return f"""
SELECT keyword, count(*) AS postings,
       arg_min(url, (-rank, url)) AS top_url, max(rank) AS top_rank, sum(rank) AS rank_sum
FROM {postings} GROUP BY keyword"""
