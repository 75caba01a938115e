"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "categories",
    "products",
    "inventory",
    "products_discount",
    "customers",
    "customers_address",
    "couriers",
    "shop_orders",
    "shipments",
    "order_items",
    "order_requests",
    "customer_requests",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def spark_rows(df) -> Counter:
    return rows([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> Counter:
    return rows(con.sql(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), sql_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
