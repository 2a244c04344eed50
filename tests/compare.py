"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLES = ("webpage", "webpage_cells", "page_state", "lookup_request")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _micros(value: dt.datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return round(value.timestamp() * 1_000_000)


def normalize(value, dtype: T.DataType):
    """A hashable, engine-neutral form of ``value`` guided by the Spark type."""
    if value is None:
        return None
    if isinstance(dtype, T.MapType):
        if isinstance(value, dict) and set(value) == {"key", "value"} and isinstance(
            value["key"], list
        ):
            items = zip(value["key"], value["value"])
        else:
            items = value.items()
        return tuple(
            sorted(
                ((normalize(k, dtype.keyType), normalize(v, dtype.valueType)) for k, v in items),
                key=repr,
            )
        )
    if isinstance(dtype, T.ArrayType):
        return tuple(normalize(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.StructType):
        fields = value.values() if isinstance(value, dict) else value
        return tuple(normalize(v, f.dataType) for v, f in zip(fields, dtype.fields))
    if isinstance(dtype, T.BinaryType):
        return bytes(value)
    if isinstance(dtype, T.TimestampType):
        return _micros(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    return value


def _sort_key(row):
    return tuple(
        ("~", "") if v is None else ("f", f"{v:.6g}") if isinstance(v, float) else ("v", repr(v))
        for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _float_free(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def differences(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5):
    """Rows in one result and not the other (as a list of strings; empty when equal)."""
    schema = df.schema
    got = [tuple(normalize(r[i], f.dataType) for i, f in enumerate(schema.fields)) for r in df.collect()]
    rel = con.sql(sql)
    names = rel.columns
    want_rows = rel.fetchall()
    if [n.lower() for n in names] != [f.name.lower() for f in schema.fields]:
        return [f"columns differ: spark={schema.fieldNames()} duckdb={names}"]
    want = [tuple(normalize(v, f.dataType) for v, f in zip(r, schema.fields)) for r in want_rows]
    problems = []
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} duckdb={len(want)}")
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    # Pair rows by their float-free part so that float noise does not misalign them.
    pending = {}
    for row in want:
        pending.setdefault(repr(_float_free(row)), []).append(row)
    unmatched = []
    for row in got:
        bucket = pending.get(repr(_float_free(row)), [])
        hit = next((i for i, w in enumerate(bucket) if _close(row, w)), None)
        if hit is None:
            unmatched.append(row)
        else:
            bucket.pop(hit)
    extra = [r for rows in pending.values() for r in rows]
    for r in unmatched[:limit]:
        problems.append(f"only in spark: {str(r)[:300]}")
    for r in extra[:limit]:
        problems.append(f"only in duckdb: {str(r)[:300]}")
    if unmatched or extra:
        problems.append(f"{len(unmatched)} spark-only rows, {len(extra)} duckdb-only rows")
    return problems
