"""Snapshot tables: atomic replace-on-write Parquet folders.

A table folder holds immutable snapshot folders ``v-<version>-<token>`` and a
``_committed`` folder of empty marker files.  A writer writes a complete new
snapshot through Spark's commit protocol and only then creates its marker, so a
reader, which always takes the newest marked snapshot, never sees a half-written
table, and a job can read a table's current snapshot while writing its next one.
Older snapshots are left in place for readers still using them, until ``expire``
removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MARKERS = "_committed"
#: Folders that this process wrote and committed: the only ones that it may remove.
_WRITTEN: set[str] = set()


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _markers(spark: SparkSession, path: str) -> list[str]:
    fs, jvm = _hadoop(spark, path)
    folder = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{_MARKERS}")
    if not fs.exists(folder):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(folder))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders directly inside ``path`` (none if it is missing)."""
    fs, jvm = _hadoop(spark, path)
    folder = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(folder):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(folder) if st.isDirectory())


def is_snapshot_table(spark: SparkSession, path: str) -> bool:
    return bool(_markers(spark, path))


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed snapshot, or None for an empty table."""
    names = _markers(spark, path)
    return f"{path.rstrip('/')}/v-{names[-1]}" if names else None


def all_snapshots(spark: SparkSession, path: str) -> list[str]:
    """Folders of all committed snapshots, oldest first."""
    return [f"{path.rstrip('/')}/v-{name}" for name in _markers(spark, path)]


def resolve(spark: SparkSession, path: str) -> str:
    """The folder to read: the current snapshot, or ``path`` if plain Parquet."""
    return current_snapshot(spark, path) or path


def snapshot_before(spark: SparkSession, path: str, version: int) -> str | None:
    """Folder of the newest committed snapshot with a number below ``version``."""
    names = [m for m in _markers(spark, path) if int(m.split("-")[0]) < version]
    return f"{path.rstrip('/')}/v-{names[-1]}" if names else None


def latest_version(spark: SparkSession, path: str) -> int:
    names = _markers(spark, path)
    return int(names[-1].split("-")[0]) if names else -1


def write_snapshot(
    df: DataFrame, path: str, *, version: int | None = None, before_commit: Callable[[str], None] | None = None
) -> str:
    """Write ``df`` as the next snapshot of the table at ``path``; return its folder.

    ``before_commit`` may write ``details_of`` the snapshot's folder before readers see it.

    ``version`` pins the snapshot number (used by streaming batches so that a
    replayed batch writes the same version again); by default it is one more
    than the newest committed version.
    """
    spark = df.sparkSession
    if version is None:
        version = latest_version(spark, path) + 1
    # A version that is written again comes after its earlier attempts.
    attempt = sum(int(m.split("-")[0]) == version for m in _markers(spark, path))
    name = f"{version:010d}-{attempt:04d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/v-{name}"
    df.write.mode("errorifexists").parquet(target)
    if before_commit:
        before_commit(target)
    _commit(spark, path, name)
    return target


def details_of(folder: str) -> str:
    """Where a table about the files of a snapshot's folder may lie."""
    table, name = folder.rsplit("/v-", 1)
    return f"{table}/details/{name}"


def _commit(spark: SparkSession, path: str, name: str) -> None:
    fs, jvm = _hadoop(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{_MARKERS}/{name}"), False).close()
    note_written(f"{path.rstrip('/')}/v-{name}")


def note_written(folder: str) -> None:
    """Remember that this process made ``folder``, so that it may be removed once it has expired."""
    _WRITTEN.add(folder)


def remove_own(spark: SparkSession, folder: str) -> bool:
    """Remove a folder if this process made it; tells whether it did."""
    if folder not in _WRITTEN:
        return False
    fs, jvm = _hadoop(spark, folder)
    fs.delete(jvm.org.apache.hadoop.fs.Path(folder), True)
    _WRITTEN.discard(folder)
    return True


def expire(spark: SparkSession, path: str, *, keep: int = 1, older_than: float = 0) -> list[tuple[str, str]]:
    """Remove old snapshots of the table at ``path``; ``(snapshot, state)`` of each, newest last.

    The newest ``keep`` (at least the current one) and those committed less than
    ``older_than`` seconds ago are ``kept``.  Of the others, those that this process wrote
    are ``removed``.  Snapshots of other processes are only ``due``: whoever runs the
    storage removes them.
    """
    names = _markers(spark, path)
    old = len(names) - max(1, keep)
    return [(name, _expire_one(spark, path, name, older_than) if at < old else "kept") for at, name in enumerate(names)]


def expire_table(spark: SparkSession, path: str, *, older_than: float = 0) -> str:
    """Remove a whole table that is no longer needed, under the same conditions; its state."""
    states = {_expire_one(spark, path, name, older_than) for name in _markers(spark, path)}
    return "kept" if "kept" in states else "due" if "due" in states else "removed"


def _expire_one(spark: SparkSession, path: str, name: str, older_than: float) -> str:
    fs, jvm = _hadoop(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{_MARKERS}/{name}")
    if time.time() - fs.getFileStatus(marker).getModificationTime() / 1000 < older_than:
        return "kept"
    folder = f"{path.rstrip('/')}/v-{name}"
    if folder not in _WRITTEN:
        return "due"
    fs.delete(marker, False)  # first, so that nobody finds a snapshot without files
    remove_own(spark, folder)
    remove_own(spark, details_of(folder))
    return "removed"


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the current snapshot of a table (with ``schema`` when given)."""
    location = current_snapshot(spark, path)
    if location is None:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(location)


def _bucketed_name(path: str) -> str:
    return "crawlindex_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:20]


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> str:
    """Write ``df`` bucketed and sorted by ``key`` as the table's next snapshot.

    The snapshot is an external catalog table over its own folder, so later
    joins on ``key`` with the same bucket count need no shuffle.
    """
    spark = df.sparkSession
    name = f"{latest_version(spark, path) + 1:010d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/v-{name}"
    (
        df.write.bucketBy(buckets, key)
        .sortBy(key)
        .mode("errorifexists")
        .option("path", target)
        .saveAsTable(_bucketed_name(target))
    )
    _commit(spark, path, name)
    return target


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """The current snapshot as a bucketed table, registering it if this session has not."""
    location = current_snapshot(spark, path)
    if location is None:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    name = _bucketed_name(location)
    if not spark.catalog.tableExists(name):
        fields = spark.read.parquet(location).schema.fields
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
    return spark.table(name)


def forget_bucketed(spark: SparkSession, path: str) -> None:
    """Drop the catalog entries of a bucketed table's snapshots (files stay)."""
    for marker in _markers(spark, path):
        name = _bucketed_name(f"{path.rstrip('/')}/v-{marker}")
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
