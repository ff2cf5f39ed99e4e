"""Forecast of which accounts will not buy again, tested on a later period than it learned from.

The churn label of ``plans.churn`` describes the present: it follows from the
days since the last purchase.  Here the inputs are what was known about an
account at a date, and the label is what it did in the 180 days after.  The
model learns from one date and is tested 180 days later, so no fact from the
test period reaches it.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.facts import distinct_orders
from shoplens.plans import evaluation
from shoplens.plans.churn import churn_features
from shoplens.session import scratch_path, shared_dir
from shoplens.sources.runs import run_path, write_run
from shoplens.sources.tables import Tables

HORIZON = timedelta(days=180)

# Model inputs as SQL over the columns of ``known_at``.  Counts, amounts and times are skewed, so their logarithms count.
INPUTS = {
    "orders": "ln(frequency)",
    "recency": "ln(1 + recency_days)",
    "age": "ln(1 + age_days)",
    "pace": "ln(1 + (age_days - recency_days) / frequency)",
    "spend": "ln(1 + greatest(monetary_value, 0))",
    "rating": "coalesce(avg_review_score, 4)",
    "unrated": "cast(avg_review_score is null as int)",
    "installments": "ln(1 + coalesce(avg_installments, 1))",
    "delay": "greatest(-30, least(30, avg_delivery_delay))",
    "undelivered": "undelivered / frequency",
}


def _moment(at: datetime) -> Column:
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def known_at(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame, at: datetime) -> DataFrame:
    """One row per account with an order before ``at``, from what was known then.

    Later orders and reviews are left out, and a later hand-over or delivery
    has not happened yet.  An order's status has no date and is not used.
    Repeated rows count once.
    """
    moment = _moment(at)
    happened = {c: F.when(F.col(c) < moment, F.col(c)) for c in ("order_delivered_carrier_date", "order_delivered_customer_date")}
    placed = orders.where(F.col("order_purchase_timestamp") < moment).withColumns(happened)
    written = reviews.where(F.greatest("review_creation_date", "review_answer_timestamp") < moment)
    features = churn_features(placed, items, payments, written, as_of=str(at), fanout=False).drop("churn")
    accounts = distinct_orders(placed, ("customer_id", "order_purchase_timestamp", "order_delivered_customer_date"))
    more = accounts.groupBy("customer_id").agg(
        F.date_diff(moment, F.min("order_purchase_timestamp")).alias("age_days"),
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("undelivered"),
    )
    return features.join(more, "customer_id")


def with_outcome(accounts: DataFrame, orders: DataFrame, at: datetime) -> DataFrame:
    """Add ``churned``: 0 if the account places an order of any status within 180 days from ``at`` on, else 1."""
    when = F.col("order_purchase_timestamp")
    back = orders.where((when >= _moment(at)) & (when < _moment(at + HORIZON))).select("customer_id").distinct()
    return accounts.join(back.withColumn("back", F.lit(True)), "customer_id", "left").withColumn(
        "churned", F.when(F.col("back"), 0).otherwise(1)
    ).drop("back")


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to rows of ``with_outcome``."""
    columns = ", ".join(f"cast({sql} as double) as {name}_input" for name, sql in INPUTS.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{name}_input" for name in INPUTS], outputCol="inputs"),
        StandardScaler(inputCol="inputs", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="churned", regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(examples)


def forecast(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Add ``churn_probability``, to six places: further digits depend on the order in which training added up."""
    found = model.transform(accounts)
    return found.select(*accounts.columns, F.round(vector_to_array("probability")[1], 6).alias("churn_probability"))


def churn_forecast_training(
    spark: SparkSession, folder: str, as_of: str = "2023-06-01 00:00:00", out_dir: str | None = None
) -> DataFrame:
    """Learn from the 180 days before ``as_of`` and score the accounts known at ``as_of``.

    The model is saved under ``<out_dir>/model`` and its AUC on the later
    period written to ``<out_dir>/evaluation``.  Returns each account's
    probability beside what it really did.
    """
    shared_dir(spark)
    out_dir, at, t = out_dir or scratch_path(spark, "churn-forecast"), datetime.fromisoformat(as_of), Tables(spark, folder)
    tables = t.customer_orders, t.order_items, t.order_payments, t.order_reviews
    examples = with_outcome(known_at(*tables, at - HORIZON), t.customer_orders, at - HORIZON).checkpoint()
    if examples.isEmpty():
        raise ValueError(f"there are no orders {HORIZON.days} days before {as_of} to learn from")
    path = run_path(os.path.join(out_dir, "model"))
    train(examples).write().save(path)
    scored = forecast(PipelineModel.load(path), with_outcome(known_at(*tables, at), t.customer_orders, at))
    scored = scored.select("customer_id", "churned", "churn_probability").checkpoint()
    write_run(evaluation.roc_auc(scored, label="churned", score="churn_probability"), os.path.join(out_dir, "evaluation"))
    return scored
