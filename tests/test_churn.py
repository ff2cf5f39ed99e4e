"""Churn features equal the reference SQL; the as-of snapshot agrees with the full build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from shoplens.plans import churn

JOBS = [
    (churn.churn_feature_build, churn.CHURN_FEATURE_BUILD_SQL),
    (churn.churn_features_no_fanout, churn.CHURN_FEATURES_NO_FANOUT_SQL),
    (churn.churn_features_as_of, churn.CHURN_FEATURES_AS_OF_SQL),
    (churn.churn_feature_preview, churn.CHURN_FEATURE_PREVIEW_SQL),
    (churn.churn_class_distribution, churn.CHURN_CLASS_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_as_of_after_last_purchase_only_shifts_recency(spark, sf001):
    full = churn.features_from(spark, sf001)
    later = churn.features_from(spark, sf001, as_of="2024-01-01 00:00:00")
    latest = spark.read.parquet(f"{sf001}/customer_orders.parquet").agg(F.max("order_purchase_timestamp")).collect()[0][0]
    import datetime as dt

    gap = (dt.datetime(2024, 1, 1) - latest).total_seconds() / 86400
    joined = full.alias("a").join(later.alias("b"), "customer_id")
    assert joined.count() == full.count() == later.count()
    diffs = joined.select((F.col("b.recency_days") - F.col("a.recency_days")).alias("d")).distinct().collect()
    assert {r["d"] for r in diffs} <= {int(gap), int(gap) + 1}
    assert joined.where(F.col("a.monetary_value") != F.col("b.monetary_value")).count() == 0


def test_label_edge(spark):
    df = spark.createDataFrame([(180,), (181,)], "recency_days bigint").select(churn.churn_label().alias("c"))
    assert [r["c"] for r in df.collect()] == [0, 1]


def test_class_weights_follow_the_exact_split_sizes(spark, folder):
    from shoplens.plans import model

    assert_same(model.churn_class_weights(spark, folder), duck(folder), model.CHURN_CLASS_WEIGHTS_SQL)
