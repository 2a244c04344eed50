"""DuckDB SQL for whole runs, over ``webpage``, ``page_state`` and ``lookup_request`` views."""

from crawlindex.operators.clean_sql import CLEAN_CTE
from crawlindex.operators.index_sql import keyword_stats_sql, postings_cte
from crawlindex.operators.keywords_sql import CANDIDATE, CODED_KEYWORD, DOCUMENTED_KEYWORD
from crawlindex.operators.rank_sql import (
    rank_order,
    coded_crawl_ranks,
    documented_crawl_ranks,
    warm_ranks,
)


def _index_from(ranks: str, last: str, keyword: str) -> str:
    return f"""WITH {ranks},
ranked_pages AS (SELECT c.*, r.rank FROM clean c LEFT JOIN {last} r USING (url)),
table_ AS (
  SELECT url, content, rank, CASE WHEN {CANDIDATE} THEN {keyword} END AS keyword
  FROM ranked_pages),
{postings_cte('table_')}"""


CODED_POSTINGS = _index_from(coded_crawl_ranks(), "r9", CODED_KEYWORD)
DOCUMENTED_POSTINGS = _index_from(documented_crawl_ranks(), "r10", DOCUMENTED_KEYWORD)

CRAWL_TO_INDEX_CODED_SQL = f"{CODED_POSTINGS} SELECT keyword, url, rank, content FROM postings"

CRAWL_TO_INDEX_DOCUMENTED_SQL = (
    f"{DOCUMENTED_POSTINGS} SELECT keyword, url, rank, content FROM postings"
)

INDEX_KEYWORD_STATS_SQL = f"{CODED_POSTINGS} {keyword_stats_sql('postings')}"

KEYWORD_SEARCH_TOPK_SQL = f"""{CODED_POSTINGS},
asked AS (
  SELECT DISTINCT request_id,
         regexp_replace(keyword, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS keyword
  FROM lookup_request),
hits AS (
  SELECT a.request_id, p.url, p.rank,
         row_number() OVER (PARTITION BY a.request_id ORDER BY {rank_order('p.rank', 'p.url')}) AS pos
  FROM asked a JOIN postings p ON p.keyword = a.keyword
  WHERE length(a.keyword) > 0)
SELECT request_id, CAST(pos AS INTEGER) AS pos, url, rank FROM hits WHERE pos <= 10"""

_STRIPPED = "regexp_replace(keyword, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

KEYWORD_SEARCH_PREFIX_SQL = f"""{CODED_POSTINGS},
prefixes AS (SELECT DISTINCT {_STRIPPED} AS prefix FROM lookup_request)
SELECT prefix, keyword, url, rank FROM prefixes JOIN postings ON starts_with(keyword, prefix)
WHERE length(prefix) > 0"""

UNANSWERED_LOOKUPS_SQL = f"""{CODED_POSTINGS},
asked AS (
  SELECT DISTINCT ON (request_id) {_STRIPPED} AS keyword, asked_at FROM lookup_request)
SELECT keyword, count(*) AS requests, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM asked WHERE length(keyword) > 0 AND keyword NOT IN (SELECT keyword FROM postings)
GROUP BY keyword"""

WORD_INDEX_SQL = f"""WITH {coded_crawl_ranks()},
words AS (
  SELECT url, unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{M}}\\p{{N}}]+')
                     || regexp_extract_all(content, '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS word
  FROM clean)
SELECT lower(w.word) AS word, w.url, count(*) AS occurrences, any_value(r.rank) AS rank
FROM words w LEFT JOIN r9 r ON r.url = w.url GROUP BY lower(w.word), w.url"""

_WORDS = "list_transform(regexp_extract_all({}, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda w: lower(w))"

WORD_SEARCH_SQL = f"""WITH {coded_crawl_ranks()},
pages AS (SELECT c.url, {_WORDS.format('title')} || {_WORDS.format('content')} AS words, r.rank FROM clean c LEFT JOIN r9 r ON r.url = c.url),
asked AS (SELECT DISTINCT request_id, {_WORDS.format('keyword')} AS words FROM lookup_request WHERE keyword IS NOT NULL),
hits AS (
  SELECT a.request_id, p.url, p.rank,
         row_number() OVER (PARTITION BY request_id ORDER BY round(ln(p.rank) / 1e-9) DESC NULLS LAST, p.url) AS pos
  FROM asked a JOIN pages p ON list_has_all(p.words, a.words)
  WHERE len(a.words) > 0)
SELECT request_id, CAST(pos AS INTEGER) AS pos, url, rank FROM hits WHERE pos <= 10"""

ENRICH_PAGES_SQL = f"""WITH {CLEAN_CTE}
SELECT c.url, c.content, p.rank, p.keyword FROM clean c LEFT JOIN page_state p ON p.url = c.url"""

MERGED_PAGES_CTE = f"""{CLEAN_CTE},
merged AS (
  SELECT coalesce(n.url, o.url) AS url,
         CASE WHEN n.url IS NULL THEN o.title ELSE n.title END AS title,
         CASE WHEN n.url IS NULL THEN o.content ELSE n.content END AS content,
         CASE WHEN n.url IS NULL THEN o.out_degree ELSE n.out_degree END AS out_degree,
         CASE WHEN n.url IS NULL THEN o.in_degree ELSE n.in_degree END AS in_degree,
         CASE WHEN n.url IS NULL THEN o.outlinks
              ELSE map_concat(coalesce(o.outlinks, MAP {{}}::MAP(VARCHAR, VARCHAR)), n.outlinks)
         END AS outlinks,
         CASE WHEN n.url IS NULL THEN o.inlinks
              ELSE map_concat(coalesce(o.inlinks, MAP {{}}::MAP(VARCHAR, VARCHAR)), n.inlinks)
         END AS inlinks,
         o.rank, o.keyword
  FROM page_state o FULL OUTER JOIN clean n ON n.url = o.url)"""

REFRESH_PAGES_SQL = f"WITH {MERGED_PAGES_CTE} SELECT * FROM merged"

OLD_POSTINGS_CTE = postings_cte("page_state", "old_postings")

REFRESH_INDEX_SQL = f"""{CODED_POSTINGS},
{OLD_POSTINGS_CTE}
SELECT keyword, url, rank, content FROM postings
UNION ALL
SELECT o.keyword, o.url, o.rank, o.content FROM old_postings o
WHERE NOT EXISTS (SELECT 1 FROM postings n WHERE n.keyword = o.keyword AND n.url = o.url)"""

REFRESH_ALL_SQL = f"""WITH {MERGED_PAGES_CTE},
{warm_ranks('merged')},
ranked AS (
  SELECT r.url, m.title, m.content, m.inlinks, r.rank, m.keyword
  FROM r9 r LEFT JOIN merged m ON m.url = r.url),
keyed AS (
  SELECT url, content, rank,
         CASE WHEN {CANDIDATE} THEN {CODED_KEYWORD} ELSE keyword END AS keyword
  FROM ranked),
{postings_cte('keyed', 'new_postings')},
{OLD_POSTINGS_CTE}
SELECT keyword, url, rank, content FROM new_postings
UNION ALL
SELECT o.keyword, o.url, o.rank, o.content FROM old_postings o
WHERE NOT EXISTS (SELECT 1 FROM new_postings n WHERE n.keyword = o.keyword AND n.url = o.url)"""


STALE_POSTINGS_SQL = f"""{CODED_POSTINGS},
{OLD_POSTINGS_CTE}
SELECT o.keyword, o.url,
       CASE WHEN o.url NOT IN (SELECT url FROM clean) THEN 'page_gone'
            WHEN o.url NOT IN (SELECT url FROM postings) THEN 'not_indexed'
            ELSE 'keyword_changed' END AS reason
FROM old_postings o
WHERE NOT EXISTS (SELECT 1 FROM postings n WHERE n.keyword = o.keyword AND n.url = o.url)"""
