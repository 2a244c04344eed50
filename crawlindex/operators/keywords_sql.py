"""DuckDB SQL for keyword extraction, over ``webpage`` and ``page_state`` views."""

from crawlindex.operators.clean_sql import CLEAN_CTE

CODED_KEYWORD = (
    "title || coalesce(list_min(list_filter(map_keys(inlinks), lambda k: k <> '')), '')"
)
FIRST_ANCHOR = (
    "list_filter(list_sort(map_entries(inlinks)), lambda e: length(e.value) > 0)[1].value"
)
DOCUMENTED_KEYWORD = (
    f"CASE WHEN {FIRST_ANCHOR} IS NULL THEN title ELSE title || ',' || {FIRST_ANCHOR} END"
)
CANDIDATE = "length(title) >= 1 AND coalesce(cardinality(inlinks), 0) >= 1"

KEYWORD_CANDIDATES_SQL = f"""WITH {CLEAN_CTE}
SELECT url, title, in_degree FROM clean WHERE {CANDIDATE}"""

EXTRACT_KEYWORDS_CODED_SQL = f"""WITH {CLEAN_CTE}
SELECT url, {CODED_KEYWORD} AS keyword FROM clean WHERE {CANDIDATE}"""

EXTRACT_KEYWORDS_DOCUMENTED_SQL = f"""WITH {CLEAN_CTE}
SELECT url, {DOCUMENTED_KEYWORD} AS keyword FROM clean WHERE {CANDIDATE}"""

FIRST_INLINK_SQL = """
SELECT url, list_min(list_filter(map_keys(inlinks), lambda k: k <> '')) AS inlink
FROM page_state WHERE inlinks IS NOT NULL"""

CONCAT_KEYWORD_SQL = f"SELECT url, {CODED_KEYWORD} AS keyword FROM page_state WHERE title IS NOT NULL"

UPSERT_KEYWORDS_SQL = f"""
SELECT url, title, content, out_degree, in_degree, outlinks, inlinks, rank,
       CASE WHEN {CANDIDATE} THEN {CODED_KEYWORD} ELSE keyword END AS keyword
FROM page_state"""

FIRST_KEYWORD_PER_URL_SQL = f"""WITH {CLEAN_CTE},
candidates AS (
  SELECT url, keyword FROM page_state WHERE keyword IS NOT NULL
  UNION ALL
  SELECT url, {CODED_KEYWORD} FROM clean WHERE {CANDIDATE})
SELECT url, min(keyword) AS keyword FROM candidates GROUP BY url"""
