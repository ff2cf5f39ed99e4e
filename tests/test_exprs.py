"""Column expressions: floored days, rounding, right-closed bands, quintile buckets and segment rules."""

from __future__ import annotations

import itertools
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.functions import exprs


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_elapsed_days_floors_elapsed_time(spark):
    rows = [
        (datetime(2023, 1, 1, 23, 0), datetime(2023, 1, 2, 1, 0)),  # two hours across midnight
        (datetime(2023, 1, 2, 1, 0), datetime(2023, 1, 2, 0, 0)),  # one hour early
        (datetime(2023, 1, 1, 0, 0), datetime(2023, 6, 30, 23, 0)),  # 180 days 23 hours
        (datetime(2023, 1, 1, 0, 0), datetime(2023, 7, 1, 0, 0)),  # 181 days
        (None, datetime(2023, 1, 1)),
    ]
    got = _one(spark, exprs.elapsed_days("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows)
    assert got == [0, -1, 180, 181, None]


def test_round_half_even_matches_numpy(spark):
    got = _one(spark, exprs.round_half_even("x", 2), "x double", [(0.125,), (1.005,), (1.015,), (2.675,)])
    assert got == [0.12, 1.0, 1.01, 2.68]


def test_risk_and_spend_bands_are_right_closed(spark):
    risk = _one(spark, exprs.risk_band("p"), "p double", [(v,) for v in (0.0, 0.33, 0.3301, 0.67, 0.6701, 1.0)])
    assert risk == [None, "Low", "Medium", "Medium", "High", "High"]
    tiers = _one(spark, exprs.spend_tier("m"), "m double", [(v,) for v in (0.0, 100.0, 100.01, 300.0, 10000.0, 10000.01)])
    assert tiers == [None, "Low Value", "Medium Value", "Medium Value", "High Value", None]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 11, 12, 13, 14, 97, 150])
def test_quintile_bucket_equals_quantile_cut_of_ranks(spark, n):
    rows = [(r, n) for r in range(1, n + 1)]
    got = _one(spark, exprs.quintile_bucket(F.col("r"), F.col("n")), "r bigint, n bigint", rows)
    if n == 1:
        assert got == [1]
        return
    want = list(pd.qcut(pd.Series(range(1, n + 1)), 5, labels=[1, 2, 3, 4, 5]).astype(int))
    assert got == want


def test_seven_tied_customers_split_by_key_order(spark):
    got = _one(spark, exprs.quintile_bucket(F.col("r"), F.lit(7)), "r bigint", [(r,) for r in range(1, 8)])
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_segment_rule_grid(spark):
    rows = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(rows, "R_score int, F_score int, M_score int").select(exprs.segment_label().alias("s"))
    counts = {r["s"]: r["count"] for r in df.groupBy("s").count().collect()}
    assert [counts[s] for s in exprs.SEGMENTS] == [8, 10, 27, 8, 18, 4, 50]


def test_money_treats_nan_as_missing_and_is_exact(spark):
    got = _one(spark, exprs.line_value("p", "f"), "p double, f double", [(10.15, 0.1), (float("nan"), 1.0), (None, 1.0)])
    assert [None if v is None else float(v) for v in got] == [10.25, None, None]
