"""Helpers that run expected-result SQL on DuckDB and compare results with Spark DataFrames."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("athlete_events", "athlete_events_redelivery", "noc_regions", "host_cities", "products", "product_prices", "app_users",
          "gold_members", "purchases")


def duckdb_rows(data_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def assert_same_bag(spark_df, data_dir: str, sql: str):
    """Same column names, same multiset of rows; returns the Spark rows for further checks."""
    got = spark_df.collect()
    names, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got_n, exp_n = norm_rows(got), norm_rows(expected)
    g, e = Counter(got_n), Counter(exp_n)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got_n)} rows vs {len(exp_n)} expected; missing {missing}; extra {extra}")
    return got
