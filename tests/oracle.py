"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "quote_assets", "pairs", "tokens", "ticks", "risk_flags", "activity_flags", "receipts",
    "token_metadata", "abi_responses", "quotes", "rate_quotes", "probe_responses",
]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "**", "*.parquet")
        if glob.glob(path, recursive=True):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both give the same multiset of rows (floats to 9 digits), else a short report."""
    cols, expected = rows_of_sql(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = rows_of_spark(spark_df)
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    if g == e:
        return None
    extra = [r for r in g if r not in set(e)][:limit]
    missing = [r for r in e if r not in set(g)][:limit]
    return f"rows spark={len(g)} sql={len(e)}; only spark: {extra}; only sql: {missing}"
