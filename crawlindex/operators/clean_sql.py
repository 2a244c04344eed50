"""DuckDB SQL for cleaning, over a ``webpage`` view."""

from crawlindex.operators.crawl_sql import LATEST_CTE


def clean_cte(rows: str = "latest", name: str = "clean") -> str:
    """CTE ``name``: the page table cleaned from crawl rows ``rows``."""
    return f"""
{name} AS (
  SELECT base_url AS url, coalesce(title, '') AS title, coalesce(content, '') AS content,
         coalesce(cardinality(outlinks), 0)::INTEGER AS out_degree,
         coalesce(cardinality(inlinks), 0)::INTEGER AS in_degree,
         coalesce(outlinks, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS outlinks,
         coalesce(inlinks, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS inlinks
  FROM {rows} WHERE status = 2 AND base_url IS NOT NULL AND base_url <> ''
  QUALIFY row_number() OVER (PARTITION BY base_url ORDER BY row_key) = 1
)"""


# Latest versions, then the cleaned page table ``clean``.
CLEAN_CTE = LATEST_CTE + "," + clean_cte()

CLEAN_PAGES_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"
