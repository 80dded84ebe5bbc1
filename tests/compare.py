"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("watch_history", "movie_catalog", "tv_catalog", "topics", "idf_weights", "idf_vectors", "topic_documents")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and not isinstance(v, int):  # Decimal
        return round(float(v), digits) + 0.0
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [norm(r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [norm(r) for r in con.execute(sql).fetchall()]


def assert_same(df: DataFrame, con, sql: str, ordered: bool = False) -> int:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if ordered:
        assert got == want
    else:
        g, w = Counter(got), Counter(want)
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        assert g == w, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
    return len(got)
