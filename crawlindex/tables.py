"""Names of the stored tables inside a data folder."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSet:
    """A folder holding the engine's input tables as Parquet files or folders."""

    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def crawl(self) -> str:
        return self._path("webpage")

    @property
    def cells(self) -> str:
        return self._path("webpage_cells")

    @property
    def pages(self) -> str:
        return self._path("page_state")

    @property
    def requests(self) -> str:
        return self._path("lookup_request")

    @property
    def html(self) -> str:
        return self._path("pages")
