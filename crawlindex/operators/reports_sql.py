"""DuckDB SQL for the reports, over a ``webpage`` view."""

from crawlindex.operators.keywords_sql import CODED_KEYWORD
from crawlindex.operators.rank_sql import coded_crawl_ranks

_SPEAKING = """speaking AS (
  SELECT row_key, base_url AS url FROM latest WHERE status = 2 AND base_url <> ''
  QUALIFY row_number() OVER (PARTITION BY base_url ORDER BY row_key) = 1)"""

REFETCH_LIST_SQL = f"""WITH {coded_crawl_ranks()},
{_SPEAKING},
fetches AS (
  SELECT DISTINCT ON (row_key, fetch_time) row_key, fetch_time,
         {{'title': coalesce(title, ''), 'content': coalesce(content, ''),
           'targets': coalesce(list_sort(map_keys(outlinks)), [])}} AS seen
  FROM webpage WHERE status = 2),
compared AS (
  SELECT row_key, fetch_time, seen <> lag(seen) OVER (PARTITION BY row_key ORDER BY fetch_time) AS changed
  FROM fetches)
SELECT s.url, any_value(r.rank) AS rank, count(*) AS fetches, count(*) FILTER (changed) AS changes,
       max(fetch_time) AS last_fetched, max(fetch_time) FILTER (changed) AS last_changed
FROM compared JOIN speaking s USING (row_key) LEFT JOIN r9 r ON r.url = s.url GROUP BY s.url"""


def _site(url: str) -> str:
    return f"lower(regexp_extract({url}, '^.*?://([^/?#]*)', 1, 's'))"


SITE_REPORT_SQL = f"""WITH {coded_crawl_ranks()},
links AS (SELECT DISTINCT {_site('src')} AS src, {_site('dst')} AS site FROM edges),
linking AS (SELECT site, count(*) AS n FROM links WHERE src <> site GROUP BY site),
sites AS (
  SELECT {_site('r.url')} AS site, count(c.url) AS pages, count(*) - count(c.url) AS uncrawled, sum(r.rank) AS rank_sum
  FROM r9 r LEFT JOIN clean c ON c.url = r.url GROUP BY 1)
SELECT s.site, s.pages, s.uncrawled, coalesce(n, 0) AS linking_sites, s.rank_sum
FROM sites s LEFT JOIN linking l ON l.site = s.site"""

UNINDEXED_PAGES_SQL = f"""WITH {coded_crawl_ranks()},
{_SPEAKING},
judged AS (
  SELECT l.row_key, l.base_url,
         CASE WHEN status IS NULL OR status <> 2 THEN 'status'
              WHEN base_url IS NULL OR base_url = '' THEN 'url'
              WHEN s.row_key IS NULL THEN 'duplicate'
              WHEN title IS NULL OR title = '' THEN 'title'
              WHEN coalesce(cardinality(inlinks), 0) = 0 THEN 'inlinks'
              WHEN r.rank IS NULL THEN 'rank'
              WHEN regexp_full_match({CODED_KEYWORD}, '[\\x00-\\x20]*') THEN 'keyword' END AS reason
  FROM latest l LEFT JOIN speaking s ON s.row_key = l.row_key LEFT JOIN r9 r ON r.url = s.url)
SELECT * FROM judged WHERE reason IS NOT NULL"""
