"""DuckDB SQL stating what the crawl-row operators return, over a ``webpage`` view."""

# One row per stored version: copies share (row_key, fetch_time).
VERSIONS_CTE = """
versions AS (
  SELECT * FROM webpage
  QUALIFY row_number() OVER (PARTITION BY row_key, fetch_time ORDER BY row_key) = 1
)"""

# The newest version of each crawl key.
LATEST_CTE = """
latest AS (
  SELECT * FROM webpage
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY fetch_time DESC) = 1
)"""

LATEST_CRAWL_VERSIONS_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

FILTER_FETCHED_SQL = f"WITH {VERSIONS_CTE} SELECT * FROM versions WHERE status = 2"

DEFAULT_TEXT_SQL = f"""WITH {VERSIONS_CTE}
SELECT row_key, fetch_time, coalesce(title, '') AS title, coalesce(content, '') AS content
FROM versions"""

REKEY_BY_URL_SQL = f"""WITH {VERSIONS_CTE}
SELECT row_key, fetch_time, base_url AS url FROM versions
WHERE base_url IS NOT NULL AND base_url <> ''"""

OUTLINK_LIST_SQL = f"""WITH {VERSIONS_CTE},
e AS (SELECT row_key, fetch_time, unnest(map_entries(outlinks)) AS e FROM versions)
SELECT row_key, fetch_time, e.key AS target, e.value AS anchor FROM e"""

INLINK_LIST_SQL = f"""WITH {VERSIONS_CTE},
e AS (SELECT row_key, fetch_time, unnest(map_entries(inlinks)) AS e FROM versions)
SELECT row_key, fetch_time, e.key AS source, e.value AS anchor FROM e"""

OUT_DEGREE_SQL = f"""WITH {VERSIONS_CTE}
SELECT row_key, fetch_time, coalesce(cardinality(outlinks), 0)::INTEGER AS out_degree
FROM versions"""

IN_DEGREE_SQL = f"""WITH {VERSIONS_CTE}
SELECT row_key, fetch_time, coalesce(cardinality(inlinks), 0)::INTEGER AS in_degree
FROM versions"""

DEDUP_BY_URL_SQL = f"""WITH {LATEST_CTE},
keyed AS (
  SELECT base_url AS url, row_key, status, fetch_time,
         count(*) OVER (PARTITION BY base_url) AS keys,
         row_number() OVER (PARTITION BY base_url ORDER BY row_key) AS n
  FROM latest WHERE base_url IS NOT NULL AND base_url <> '')
SELECT url, row_key, status, fetch_time, keys FROM keyed WHERE n = 1"""
