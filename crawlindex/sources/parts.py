"""Keyed tables of which a write replaces only what changed.

A table is cut twice: its columns into groups, which are stored apart, and its
rows into parts by a hash of the key.  A manifest names the folder that holds each
part of each group.  A change writes new folders for the parts and groups that it
touches, and then a new manifest, itself a snapshot table: until that is committed,
and whenever a write stops, readers see the table as it was.

Each part is one bucket of Spark's bucketing.  The parts of a group are
registered as partitions of an external catalog table, each in its own folder, so joining
groups, or a group with another table bucketed alike, needs no shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlindex import session
from crawlindex.sources import snapshots

_MANIFEST = "column_group string, part int, folder string, parts int"
_ARROW_MANIFEST = pa.schema([("column_group", pa.string()), ("part", pa.int32()), ("folder", pa.string()), ("parts", pa.int32())])
_PART = "_part"


class PartedTable:
    """A table at ``path`` keyed by the first ``keys`` columns of ``schema``.

    ``groups`` names the columns of each group, the key aside; by default all are in
    one.  The last group may hold keys of its own; all others hold the same keys, so
    they are written together where keys may be new.  The number of parts is fixed by the first write: ``parts``, or the
    session's shuffle width.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        groups: Mapping[str, Sequence[str]] | None = None,
        parts: int | None = None,
        keys: int = 1,
    ):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys = schema.fieldNames()[:keys]
        self.groups = {g: list(c) for g, c in (groups or {"rows": schema.fieldNames()[keys:]}).items()}
        self._registered: list[str] = []
        stored = self._manifest()
        self.parts = stored[0].parts if stored else parts or session.shuffle_partitions(spark)

    @property
    def manifests(self) -> str:
        return f"{self.path}/manifest"

    def exists(self) -> bool:
        return snapshots.is_snapshot_table(self.spark, self.manifests)

    def _manifest(self, before: int | None = None) -> list[T.Row]:
        """Where each part lies: now, or before the version ``before``."""
        if before is None:
            location = snapshots.current_snapshot(self.spark, self.manifests)
        else:
            location = snapshots.snapshot_before(self.spark, self.manifests, before)
        return self.spark.read.schema(_MANIFEST).parquet(location).collect() if location else []

    def _part(self) -> Column:
        """The part of a row's key, the same number as its bucket."""
        return F.pmod(F.hash(*self.keys), F.lit(self.parts))

    def touched(self, keys: DataFrame) -> list[int]:
        """The parts that hold the keys of ``keys``: never more numbers than the table has parts."""
        return [r[0] for r in keys.select(self._part()).distinct().collect()]

    def within(self, rows: DataFrame, parts: Collection[int]) -> DataFrame:
        """The rows whose keys lie in ``parts``."""
        return rows.filter(self._part().isin(list(parts)))

    def deal(self, rows: DataFrame) -> DataFrame:
        """The rows moved to the task that holds their part."""
        return rows.repartition(self.parts, *self.keys)

    def _fields(self, columns: Sequence[str]) -> T.StructType:
        return T.StructType([self.schema[c] for c in (*self.keys, *columns)])

    def _places(self, group: str, manifest: list[T.Row], parts: Collection[int] | None) -> dict[int, str]:
        """The folder of each part of a group."""
        return {r.part: f"{self.path}/{r.folder}" for r in manifest if r.column_group == group and (parts is None or r.part in parts)}

    def _read_files(self, groups: Sequence[str], found: Mapping[int, str], bucketed: bool) -> DataFrame:
        """The columns of groups that lie in the same files."""
        fields = self._fields([c for g in groups for c in self.groups[g]])
        if not found:
            return self.spark.createDataFrame([], fields)
        if not bucketed:
            return self.spark.read.schema(fields).parquet(*found.values())
        name = f"crawlindex_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}, {_PART} INT) USING parquet PARTITIONED BY ({_PART}) "
            f"CLUSTERED BY ({', '.join(f'`{k}`' for k in self.keys)}) INTO {self.parts} BUCKETS LOCATION '{self.path}/{groups[0]}'"
        )
        self._registered.append(name)
        places = " ".join(f"PARTITION ({_PART}={part}) LOCATION '{folder}'" for part, folder in found.items())
        self.spark.sql(f"ALTER TABLE {name} ADD {places}")
        return self.spark.table(name).drop(_PART)

    def read(
        self, *columns: str, parts: Collection[int] | None = None, before: int | None = None, bucketed: bool = False
    ) -> DataFrame:
        """The key and ``columns`` (default: all) of some or all parts.

        Reads only the groups that hold the columns.  With several groups, or if
        ``bucketed``, the result is read through catalog entries: call ``release`` once
        it is no longer needed.
        """
        wanted = [c for c in columns or self.schema.fieldNames() if c not in self.keys]
        groups = [g for g, own in self.groups.items() if set(own) & set(wanted)] or [next(iter(self.groups))]
        manifest = self._manifest(before)
        # A group that was never written has only nulls.
        filled = {r.column_group for r in manifest}
        groups = [g for g in groups if g in filled] or groups[:1]
        together: list[tuple[list[str], dict[int, str]]] = []
        for group in groups:
            places = self._places(group, manifest, parts)
            if together and together[-1][1] == places:
                together[-1][0].append(group)  # written together, so no join is needed
            else:
                together.append(([group], places))
        found = [self._read_files(own, places, bucketed or len(together) > 1) for own, places in together]
        table = found[0]
        for (own, _), other in zip(together[1:], found[1:]):
            # A full outer join ends the common bucketing, so there is one at most, the last.
            table = table.join(other, self.keys, "full_outer" if own[-1] == list(self.groups)[-1] else "left")
        missing = [c for c in wanted if c not in table.columns]
        return table.withColumns({c: F.lit(None).cast(self.schema[c].dataType) for c in missing}).select(*self.keys, *wanted)

    def replace(
        self,
        tables: Mapping[str | tuple[str, ...], DataFrame],
        parts: Collection[int] | None = None,
        *,
        clear: Collection[str] = (),
        version: int | None = None,
        deal: bool = False,
    ) -> None:
        """Replace ``parts`` (default: all) of the given groups; everything else stays where it is.

        Each DataFrame holds all rows that the parts shall have.  One given for a tuple of groups
        is computed and written once, to common files of which each group reads its own columns.
        Groups in ``clear`` lose all their rows.  ``deal`` moves rows to
        their part first; leave it out if a join or aggregation by key did so already.
        """
        together = {(name,) if isinstance(name, str) else name: df for name, df in tables.items()}
        replaced = {g for groups in together for g in groups}
        manifest = [
            r
            for r in self._manifest(version)
            if r.column_group not in clear and (r.column_group not in replaced or (parts is not None and r.part not in parts))
        ]
        written = []
        for groups, df in together.items():
            if parts is not None and not parts:
                continue
            folder = f"{groups[0]}/{uuid.uuid4().hex[:16]}"
            rows = df.select(*self.keys, *[c for g in groups for c in self.groups[g]])
            rows = self.deal(rows) if deal else rows
            name = f"crawlindex_{uuid.uuid4().hex}"
            (
                rows.withColumn(_PART, self._part())
                .write.partitionBy(_PART)
                .bucketBy(self.parts, *self.keys)
                .sortBy(*self.keys)
                .option("path", f"{self.path}/{folder}")
                .saveAsTable(name)
            )
            self.spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
            for place in snapshots.child_folders(self.spark, f"{self.path}/{folder}"):
                last = place.rsplit("/", 1)[1]
                manifest += [(g, int(last.split("=")[1]), f"{folder}/{last}", self.parts) for g in groups]
                written.append(f"{self.path}/{folder}/{last}")
        # From Arrow, as rows from a list would start a Python worker for each slice of them.
        listed = pa.Table.from_pylist([dict(zip(_ARROW_MANIFEST.names, r)) for r in manifest], _ARROW_MANIFEST)
        table = self.spark.createDataFrame(listed).coalesce(1)
        snapshots.write_snapshot(table, self.manifests, version=version)
        for folder in written:
            snapshots.note_written(folder)

    def expire(self, *, keep: int = 1, older_than: float = 0) -> list[tuple[str, str]]:
        """Remove old versions, as ``snapshots.expire`` does, and the parts that only they name."""
        before = {f for name in snapshots.all_snapshots(self.spark, self.manifests) for f in self._folders(name)}
        found = snapshots.expire(self.spark, self.manifests, keep=keep, older_than=older_than)
        after = {f for name in snapshots.all_snapshots(self.spark, self.manifests) for f in self._folders(name)}
        for folder in before - after:
            snapshots.remove_own(self.spark, folder)
        return found

    def _folders(self, manifest: str) -> list[str]:
        return [f"{self.path}/{r.folder}" for r in self.spark.read.schema(_MANIFEST).parquet(manifest).collect()]

    def release(self) -> None:
        """Drop the catalog entries of tables read so far; their files stay."""
        while self._registered:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._registered.pop()}")
