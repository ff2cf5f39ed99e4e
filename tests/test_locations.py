"""Postal points and distances against reference SQL, plain medians and known distances."""

from __future__ import annotations

import random
import statistics

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from shoplens.plans import customers, locations


def test_points_match_reference_sql(spark, folder):
    assert_same(locations.postal_prefix_points(spark, folder), duck(folder), locations.POSTAL_PREFIX_POINTS_SQL)


def test_distances_match_reference_sql(spark, folder):
    assert_same(locations.delivery_distance_by_state(spark, folder), duck(folder), locations.DELIVERY_DISTANCE_BY_STATE_SQL)


def test_orders_and_days_equal_the_delay_report(spark, tiny):
    columns = ["customer_state", "orders", "mean_delivery_days"]
    found = locations.delivery_distance_by_state(spark, tiny).select(columns).collect()
    assert found == customers.delivery_delay_by_state(spark, tiny).select(columns).collect()


def test_medians_of_uneven_groups(spark):
    draw = random.Random(4)
    groups = {"busy": [draw.randrange(50) / 4 for _ in range(3001)], "two": [1.0, 4.0], "one": [7.5], "even": [1.0, 1.0, 2.0, 9.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    found = locations.group_medians(spark.createDataFrame(rows, "g string, v double").repartition(6), "g", "v").collect()
    assert dict(map(tuple, found)) == {g: statistics.median(values) for g, values in groups.items()}


@pytest.mark.parametrize("a, b, km", [
    ((0.0, 0.0), (0.0, 180.0), 20015.09), ((52.52, 13.405), (48.8566, 2.3522), 877.46), ((10.0, 20.0), (10.0, 20.0), 0.0),
])
def test_known_distances(spark, a, b, km):
    point = "struct<lat:double,lng:double>"
    row = spark.createDataFrame([(a, b)], f"a {point}, b {point}").select(F.round(locations.distance_km("a", "b"), 2))
    assert row.first()[0] == pytest.approx(km, abs=0.02)
