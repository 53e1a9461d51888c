"""Helpers that compare a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows, fold=None) -> list[tuple]:
    out = []
    for row in rows:
        values = tuple(_norm(v) for v in row)
        out.append(fold(values) if fold else values)
    return sorted(out, key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, fold=None, context=""):
    a = normalized(actual, fold)
    e = normalized(expected, fold)
    if a != e:
        a_set, e_set = set(a), set(e)
        missing = [r for r in e if r not in a_set][:5]
        extra = [r for r in a if r not in e_set][:5]
        raise AssertionError(
            f"{context}: {len(a)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
        )
