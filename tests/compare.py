"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def differences(df, con, sql: str) -> str:
    """Empty when the DataFrame and the SQL give the same columns and the same multiset of rows."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = Counter(tuple(norm(x) for x in r) for r in cur.fetchall())
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    if names != df.columns:
        return f"columns {df.columns} != {names}"
    if got != want:
        return f"only in Spark {list((got - want).items())[:3]}; only in SQL {list((want - got).items())[:3]}"
    return ""
