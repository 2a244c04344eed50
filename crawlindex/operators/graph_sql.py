"""DuckDB SQL for the link graph of the cleaned crawl, over a ``webpage`` view."""

from crawlindex.operators.clean_sql import CLEAN_CTE

EDGES_CTE = CLEAN_CTE + """,
all_edges AS (SELECT url AS src, unnest(map_keys(outlinks)) AS dst, out_degree FROM clean),
edges AS (SELECT * FROM all_edges WHERE dst <> '')"""

LINK_GRAPH_EDGES_SQL = f"WITH {EDGES_CTE} SELECT src, dst, out_degree FROM edges"

STUB_TARGETS_SQL = f"""WITH {EDGES_CTE}
SELECT dst AS url, count(*) AS sources FROM edges
WHERE dst NOT IN (SELECT url FROM clean) GROUP BY dst"""

LINK_GRAPH_SUMMARY_SQL = f"""WITH {EDGES_CTE}
SELECT (SELECT count(*) FROM clean) AS pages,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
       (SELECT count(*) FROM clean WHERE url NOT IN (SELECT src FROM edges)) AS no_outlinks,
       (SELECT count(*) FROM clean WHERE url NOT IN (SELECT dst FROM edges)) AS no_inlinks,
       (SELECT count(DISTINCT dst) FROM edges WHERE dst NOT IN (SELECT url FROM clean)) AS stubs"""

INLINK_AUDIT_SQL = f"""WITH {EDGES_CTE},
claimed AS (
  SELECT url, src FROM (SELECT url, unnest(map_keys(inlinks)) AS src FROM clean) WHERE src <> ''),
linked AS (SELECT dst AS url, src FROM edges WHERE dst IN (SELECT url FROM clean))
SELECT coalesce(c.url, l.url) AS url, coalesce(c.src, l.src) AS src,
       c.url IS NOT NULL AS claimed, l.url IS NOT NULL AS linked
FROM claimed c FULL OUTER JOIN linked l ON c.url = l.url AND c.src = l.src
WHERE (c.url IS NULL) <> (l.url IS NULL)"""

REBUILD_INLINKS_SQL = f"""WITH {CLEAN_CTE},
link AS (
  SELECT url AS source, unnest(map_entries(outlinks)) AS entry FROM clean),
found AS (
  SELECT entry.key AS url, map(list(source), list(entry.value)) AS inlinks, count(*) AS n
  FROM link GROUP BY entry.key)
SELECT c.url, c.title, c.content, c.out_degree, CAST(coalesce(f.n, 0) AS INTEGER) AS in_degree,
       c.outlinks, coalesce(f.inlinks, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS inlinks
FROM clean c LEFT JOIN found f ON f.url = c.url"""
