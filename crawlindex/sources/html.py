"""Raw fetched HTML pages to crawl rows.

Title, visible text and anchors are pulled out with regular expressions
inside the JVM.  Link targets are resolved against the page URL, the first
anchor text per target wins, and inlinks are the reversed links between the
fetched pages.  The crawl key follows the store's layout: reversed host, ':',
scheme, then path and query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^#]*)"
_ANCHOR = r"(?is)<a\s[^>]*?href\s*=\s*[\"']([^\"']*)[\"'][^>]*>(.*?)</a\s*>"

# HTML entities decoded in titles, text and anchors: the five markup
# characters and the non-breaking space.
_ENTITIES = [
    ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
    ("&nbsp;", " "), ("&amp;", "&"),
]


def _unescape(col: Column) -> Column:
    for entity, char in _ENTITIES:
        col = F.replace(col, F.lit(entity), F.lit(char))
    return col


def _visible_text(col: Column) -> Column:
    no_code = F.regexp_replace(col, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    no_tags = F.regexp_replace(no_code, r"(?s)<[^>]*>", " ")
    return F.trim(F.regexp_replace(_unescape(no_tags), r"\s+", " "))


def _resolve(href: Column, page_url: Column) -> Column:
    """Absolute URL of ``href`` relative to ``page_url``; null if it leads to no page.

    Fragments are dropped, ``.`` and ``..`` steps are taken, and only http and
    https lead to pages.
    """
    scheme = F.regexp_extract(page_url, _URL, 1)
    host = F.regexp_extract(page_url, _URL, 2)
    path = F.regexp_extract(page_url, _URL, 3)
    folder = F.regexp_replace(F.regexp_replace(path, r"\?.*$", ""), r"[^/]*$", "")
    h = F.regexp_replace(F.trim(href), r"#.*$", "")
    origin = F.concat(scheme, F.lit("://"), host)
    whole = (
        F.when(h.rlike(r"(?i)^https?://"), h)
        .when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), F.lit(None))
        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
        .when(h.startswith("/"), F.concat(origin, h))
        .when(h == "", F.lit(None))
        .when(h.startswith("?"), F.concat(origin, F.regexp_replace(path, r"\?.*$", ""), h))
        .otherwise(F.concat(origin, F.when(folder == "", F.lit("/")).otherwise(folder), h))
    )
    return F.when(whole.rlike(r"^[^?]*/\.\.?(/|\?|$)"), _without_dot_steps(whole)).otherwise(whole)


def _without_dot_steps(url: Column) -> Column:
    """The URL with ``.`` steps left out and each ``..`` step undoing the one before it."""
    origin = F.regexp_extract(url, r"^[^:]+://[^/?]*", 0)
    path = F.regexp_extract(url, r"^[^:]+://[^/?]*/([^?]*)", 1)
    query = F.regexp_extract(url, r"\?.*$", 0)
    steps = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.array_append(done, step)),
    )
    folder = F.when(path.rlike(r"(^|/)\.\.?$") & (F.size(steps) > 0), F.lit("/")).otherwise(F.lit(""))
    return F.concat(origin, F.lit("/"), F.array_join(steps, "/"), folder, query)


def crawl_key(url: Column) -> Column:
    """Reversed host, ':', scheme, then path and query, as the crawl store keys rows."""
    scheme = F.regexp_extract(url, _URL, 1)
    host = F.regexp_extract(url, _URL, 2)
    rest = F.regexp_extract(url, _URL, 3)
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ".")
    return F.concat(
        reversed_host, F.lit(":"), scheme, F.when(rest == "", F.lit("/")).otherwise(rest)
    )


def html_to_crawl(pages: DataFrame, fetched_at: Column | None = None) -> DataFrame:
    """Crawl rows (status 2) from ``pages (page_id, url, html)``."""
    fetched_at = F.current_timestamp() if fetched_at is None else fetched_at
    parsed = pages.select(
        "url",
        _unescape(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title\s*>", 1)).alias(
            "title"
        ),
        _visible_text(F.col("html")).alias("content"),
        F.arrays_zip(
            F.regexp_extract_all("html", F.lit(_ANCHOR), 1).alias("href"),
            F.regexp_extract_all("html", F.lit(_ANCHOR), 2).alias("text"),
        ).alias("anchors"),
    )
    resolved = parsed.withColumn(
        "anchors",
        F.filter(
            F.transform(
                "anchors",
                lambda a: F.struct(
                    _resolve(a["href"], F.col("url")).alias("k"),
                    _visible_text(a["text"]).alias("v"),
                ),
            ),
            lambda e: e["k"].isNotNull(),
        ),
    )
    first_per_target = F.filter(
        "anchors",
        lambda e, i: F.array_position(F.col("anchors")["k"], e["k"]) == i + 1,
    )
    rows = resolved.select(
        "url", "title", "content", F.map_from_entries(first_per_target).alias("outlinks")
    )
    reversed_links = (
        rows.select(F.col("url").alias("src"), F.explode("outlinks").alias("dst", "text"))
        .join(rows.select(F.col("url").alias("dst")), "dst", "left_semi")
        .dropDuplicates(["src", "dst"])
        .groupBy("dst")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("src", "text")))).alias("inlinks"))
    )
    return rows.join(reversed_links, rows.url == reversed_links.dst, "left").select(
        crawl_key(F.col("url")).alias("row_key"),
        F.col("url").alias("base_url"),
        F.lit(2).alias("status"),
        "title",
        "content",
        "outlinks",
        F.coalesce("inlinks", F.create_map().cast("map<string,string>")).alias("inlinks"),
        fetched_at.alias("fetch_time"),
    )
