"""Comparing Spark results with DuckDB statements over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "protocol_pages", "page_log", "raw_events", "raw_distances", "raw_results",
    "race_events", "group_params", "participants", "race_results",
    "partner_participants",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return round(value.timestamp(), 6)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same(spark_df, folder: str, sql: str, nonempty: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = multiset(got), multiset(expected)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"{sum(a.values())} rows vs {sum(b.values())}; missing {missing}; extra {extra}")
    if nonempty:
        assert got, "expected rows"
