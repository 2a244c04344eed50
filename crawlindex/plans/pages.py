"""The stored page table: text, links and marks (rank and keyword) apart, in parts by URL.

Whole runs compute and write new text and links together, in common files.
Ranking and keyword runs write only the marks; merging a few freshly crawled pages
writes only the parts of text and links in which they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlindex import schemas
from crawlindex.operators import merge
from crawlindex.sources.parts import PartedTable

GROUPS = {
    "text": ("title", "content"),
    "links": ("out_degree", "in_degree", "outlinks", "inlinks"),
    "marks": ("rank", "keyword"),
}


class PageTable(PartedTable):
    """The page table at a folder."""

    def __init__(self, spark: SparkSession, path: str, parts: int | None = None):
        super().__init__(spark, path, schemas.PAGE, GROUPS, parts)

    @classmethod
    def holding(cls, pages: DataFrame, path: str, parts: int | None = None) -> PageTable:
        """The table at ``path``, filled with all columns of ``pages`` first if there is none yet."""
        table = cls(pages.sparkSession, path, parts)
        if not table.exists():
            table.replace({group: pages for group in GROUPS}, deal=True)
        return table

    def restart(self, pages: DataFrame) -> None:
        """Hold exactly these cleaned pages, not ranked and without keywords."""
        self.replace({("text", "links"): pages}, clear=["marks"], deal=True)

    def upsert(self, updates: DataFrame) -> None:
        """Set the columns of ``updates`` by URL; see ``merge.upsert_columns``.

        Only parts with an update are written, and text and links only if a column of theirs is updated.
        """
        parts = self.touched(updates)
        marks_only = set(updates.columns) <= {"url", *GROUPS["marks"]}
        changed = ["marks"] if marks_only else list(GROUPS)
        tables = {}
        for group in changed:
            own = updates.select("url", *[c for c in GROUPS[group] if c in updates.columns])
            tables[group] = merge.upsert_columns(self.read(*GROUPS[group], parts=parts, bucketed=True), own)
        self.replace(tables, parts)
        self.release()

    def merge(self, pages: DataFrame) -> None:
        """Merge freshly cleaned pages in, see ``merge.merge_pages``; ranks and keywords are not touched."""
        parts = self.touched(pages)
        merged = merge.merge_pages(self.read(parts=parts), pages)
        self.replace({"text": merged, "links": merged}, parts)
        self.release()
