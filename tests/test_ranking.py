"""Distributed ranks and running sums equal a plain single-partition window, whatever the partitioning."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import attach_min_rank, exact_median, number_rows


def _data(spark, values, parts):
    rows = [(f"k{i:05d}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, v bigint").repartition(parts)


@settings(max_examples=6, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=5),
    ranges=st.integers(min_value=1, max_value=7),
)
def test_row_numbers_and_running_sums_match_window(spark, values, parts, ranges):
    df = _data(spark, values, parts)
    ordered = number_rows(df, [F.col("v").desc(), F.col("key").asc()], rn="rn", running=[("v", "cum")], partitions=ranges)
    w = Window.orderBy(F.col("v").desc(), F.col("key").asc())
    want = df.select("key", F.row_number().over(w).alias("rn"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert ordered.rows == len(values)
    assert sorted(ordered.df.select("key", "rn", "cum").collect()) == sorted(want.collect())


def test_min_rank_matches_sql_rank_with_a_hot_value(spark):
    values = [1] * 40 + [random.Random(3).randint(0, 9) for _ in range(30)]
    df = _data(spark, values, 4)
    got = attach_min_rank(df, "v", "r").select("key", "r")
    want = df.select("key", F.rank().over(Window.orderBy("v")).alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_exact_median_even_odd_and_weighted(spark):
    for values in ([5, 1, 3], [4, 1, 3, 2], [7]):
        df = _data(spark, values, 3)
        assert exact_median(df, "v").collect()[0]["median"] == float(np.median(values))
    weighted = spark.createDataFrame([(1, 3), (10, 1), (None, 5)], "v int, w int")
    assert exact_median(weighted, "v", weight="w").collect()[0]["median"] == 1.0
