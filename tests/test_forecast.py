"""The churn forecast: better than chance on a later period, and blind to everything after its date."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shoplens.plans import forecast
from shoplens.sources.runs import read_current
from shoplens.sources.tables import SCHEMAS, Tables

AS_OF = "2023-06-01 00:00:00"


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("forecast"))
    return forecast.churn_forecast_training(spark, sf001, AS_OF, out), out


def test_ranks_accounts_on_the_later_period(spark, sf001, run):
    scored, out = run
    auc = read_current(spark, f"{out}/evaluation").first()["auc"]
    assert auc > 0.6
    saved = [name for name in os.listdir(f"{out}/model") if name.startswith("run=")]
    assert len(PipelineModel.load(f"{out}/model/{saved[0]}").stages) == 4
    orders = Tables(spark, sf001).customer_orders.where(f"order_purchase_timestamp < timestamp_ntz'{AS_OF}'")
    assert scored.count() == orders.select("customer_id").distinct().count()
    assert scored.where("churn_probability between 0 and 1").count() == scored.count()


def test_later_data_changes_no_probability(spark, sf001, run, tmp_path):
    """All orders, deliveries and reviews from the date on are removed or altered."""
    t, later = Tables(spark, sf001), F.lit(AS_OF).cast("timestamp_ntz")
    orders = t.customer_orders.where(F.col("order_purchase_timestamp") < later)
    for c in ("order_delivered_carrier_date", "order_delivered_customer_date"):
        orders = orders.withColumn(c, F.when(F.col(c) < later, F.col(c)))
    orders = orders.withColumn("order_status", F.lit("created"))
    late = F.greatest("review_creation_date", "review_answer_timestamp") >= later
    reviews = t.order_reviews.withColumn("review_score", F.when(late, 1).otherwise(F.col("review_score")))
    changed = {"customer_orders": orders.union(orders.limit(50)), "order_reviews": reviews, "order_items": t.order_items,
               "order_payments": t.order_payments}
    for name, rows in changed.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    again = forecast.churn_forecast_training(spark, str(tmp_path), AS_OF)
    assert {r.churned for r in again.collect()} == {1}
    before = {r.customer_id: r.churn_probability for r in run[0].collect()}
    after = {r.customer_id: r.churn_probability for r in again.collect()}
    assert after == pytest.approx(before, abs=2e-6)


def test_outcome_covers_180_days(spark):
    at = datetime.datetime(2023, 1, 1)
    days = {"before": -1, "first day": 0, "last day": 179, "too late": 180}
    orders = spark.createDataFrame(
        [(name, name, "created", at + datetime.timedelta(days=n), None, None, None, None) for name, n in days.items()],
        SCHEMAS["customer_orders"],
    )
    found = forecast.with_outcome(orders.select("customer_id"), orders, at).collect()
    assert {r.customer_id: r.churned for r in found} == {"before": 1, "first day": 0, "last day": 0, "too late": 1}


def test_nothing_to_learn_from(spark, sf001):
    with pytest.raises(ValueError, match="no orders"):
        forecast.churn_forecast_training(spark, sf001, "2021-02-01 00:00:00")
