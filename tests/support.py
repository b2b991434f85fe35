"""Helpers to compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "menu", "members", "purchases", "runners", "customer_orders", "runner_orders",
    "pizza_names", "pizza_recipes", "pizza_toppings", "pizza_prices", "topping_surcharges", "rating_submissions",
    "order_cancellations", "trip_corrections", "customer_orders_resent",
)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(df, base_dir: str, sql: str, label: str = ""):
    """The Spark frame and the SQL agree on column names and on rows as a bag."""
    names, expected = duckdb_rows(base_dir, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (label, df.columns, names)
    got = bag(df.collect())
    want = bag(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{label}: {sum((want - got).values())} rows missing, "
                             f"{sum((got - want).values())} extra; missing {missing}; extra {extra}")
