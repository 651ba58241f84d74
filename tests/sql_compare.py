"""Comparing a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 9)) if abs(v) < 2**53 else ("int", v)
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("num", round(float(v), 9))
    return ("v", v)


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    """Same columns in the same order and the same multiset of rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    if list(spark_df.columns) != list(cols):
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    got = as_multiset(spark_df.collect())
    want = as_multiset(expected)
    if got == want:
        return True, f"{sum(want.values())} rows match"
    missing = want - got
    extra = got - want
    return False, f"{sum(missing.values())} missing, e.g. {list(missing)[:2]}; {sum(extra.values())} extra, e.g. {list(extra)[:2]}"
