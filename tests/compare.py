"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def canonical(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canonical(x) for x in v))
    if isinstance(v, dict):
        return ("struct", tuple((k, canonical(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return [tuple(canonical(x) for x in r) for r in df.collect()]


def duck_rows(sql: str, tables: dict[str, str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(canonical(x) for x in r) for r in rel.fetchall()]
    return cols, rows


def table_paths(folder: str) -> dict[str, str]:
    import os

    return {
        f[: -len(".parquet")]: os.path.join(folder, f)
        for f in os.listdir(folder)
        if f.endswith(".parquet")
    }


def diff(left, right, limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in Spark: {only_a}\nonly in DuckDB: {only_b}"


def close(a, b) -> bool:
    """Rows equal, doubles within a relative 1e-9."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, tuple) and isinstance(y, tuple) and x and y and x[0] == "float" and y[0] in ("float", "num"):
            if not math.isclose(x[1], float(y[1]), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def same_rows(left, right) -> bool:
    if Counter(left) == Counter(right):
        return True
    ls, rs = sorted(left, key=repr), sorted(right, key=repr)
    return len(ls) == len(rs) and all(close(x, y) for x, y in zip(ls, rs))
