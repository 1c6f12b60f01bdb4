"""Order-insensitive comparison of Spark results with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("pings", "band_sets", "zone_lists", "run_requests")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return ("n", float(int(v)))
        return ("n", float(f"{v:.12g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int | decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("s", str(v))


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, columns=None):
    cols = list(columns or df.columns)
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff(spark_df, con, sql, columns=None):
    """``(only_in_spark, only_in_sql)`` multisets of normalised rows."""
    cols = list(columns or spark_df.columns)
    a = normalise(spark_rows(spark_df, cols))
    b = normalise(duck_rows(con, sql, cols))
    return a - b, b - a


def assert_same(spark_df, con, sql, columns=None):
    only_a, only_b = diff(spark_df, con, sql, columns)
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} rows only in SQL, e.g. {list(only_b)[:3]}")
