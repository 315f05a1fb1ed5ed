"""Order-insensitive comparison of Spark results with DuckDB SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        missing = list((cw - cg).elements())[:5]
        extra = list((cg - cw).elements())[:5]
        raise AssertionError(
            f"rows differ: got {len(got)} want {len(want)}; missing {missing}; unexpected {extra}"
        )
