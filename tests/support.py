"""Helpers shared by the tests: data folders and a Spark-vs-DuckDB compare."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("healthchecks", "event_log", "machine_checks", "tick_rows", "events")


def data_dir(name: str) -> str:
    """Folder of one data set (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df, places: int = 4) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, places: int = 4) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, places: int = 4, show: int = 5) -> None:
    """Spark rows equal the SQL rows as a multiset (floats rounded)."""
    got, want = rows_of_spark(df, places), rows_of_sql(con, sql, places)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}")
