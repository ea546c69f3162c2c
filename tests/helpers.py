"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("event_schedule", "race_results", "qualifying", "prediction_requests")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):  # Decimal
        return round(float(v), 9)
    return v


def canonical(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql: str, name: str = ""):
    got = canonical(spark_rows(spark_df))
    want = canonical(duck_rows(con, sql))
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"  unexpected: {extra}\n  missing: {missing}")
