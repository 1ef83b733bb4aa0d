"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Make a value comparable across engines."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = sorted(a, key=repr), sorted(b, key=repr)
    only_a = [r for r in sa if r not in set(sb)][:limit]
    only_b = [r for r in sb if r not in set(sa)][:limit]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
