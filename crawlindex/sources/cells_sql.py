"""DuckDB SQL for encoding rows as storage cells, over ``webpage`` and ``page_state`` views."""

from crawlindex.operators.crawl_sql import VERSIONS_CTE

INT32 = "unhex(lpad(to_hex(CAST({0} AS BIGINT) & 4294967295), 8, '0'))"

ENCODE_CRAWL_CELLS_SQL = f"""WITH {VERSIONS_CTE},
cells AS (
  SELECT row_key, 'f' AS family, 'bas' AS qualifier, encode(base_url) AS value, fetch_time AS ts
  FROM versions WHERE base_url IS NOT NULL
  UNION ALL
  SELECT row_key, 'f', 'st', {INT32.format('status')}, fetch_time FROM versions
  WHERE status IS NOT NULL
  UNION ALL
  SELECT row_key, 'p', 't', encode(title), fetch_time FROM versions WHERE title IS NOT NULL
  UNION ALL
  SELECT row_key, 'p', 'c', encode(content), fetch_time FROM versions WHERE content IS NOT NULL
  UNION ALL
  SELECT row_key, 'ol', e.key, encode(coalesce(e.value, '')), fetch_time
  FROM (SELECT row_key, fetch_time, unnest(map_entries(outlinks)) AS e FROM versions)
  UNION ALL
  SELECT row_key, 'il', e.key, encode(coalesce(e.value, '')), fetch_time
  FROM (SELECT row_key, fetch_time, unnest(map_entries(inlinks)) AS e FROM versions))
SELECT * FROM cells"""
