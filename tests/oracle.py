"""Helpers to compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "customers", "customer_orders", "order_items", "order_payments",
    "order_reviews", "products", "sellers", "geolocation",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), digits)
    return v


def rows_of(records, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 6):
    """Same columns and the same multiset of rows, floats compared to ``digits`` places."""
    got = spark_df.collect()
    rel = con.sql(sql)
    want = rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], (spark_df.columns, rel.columns)
    a, b = rows_of(got, digits), rows_of(want, digits)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
