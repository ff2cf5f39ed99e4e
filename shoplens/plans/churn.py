"""Churn features: one row per account with seven behaviour features and a 180-day label.

The feature table feeds the churn model and the retention economics.  An
account is labelled churned (1) when its last purchase lies more than 180
days before the latest purchase in the data.  Features follow the joined
order fact (every order of any status, left-joined to its lines, payments and
reviews), computed with fan-out weights instead of the literal join; see
``operators.facts``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import pct
from shoplens.operators.facts import churn_customer_metrics, churn_order_fact, latest_purchase
from shoplens.session import scratch_path
from shoplens.sources.runs import publish, write_run
from shoplens.sources.sinks import csv_export
from shoplens.sources.tables import Tables

FEATURE_COLUMNS = (
    "customer_id",
    "recency_days",
    "frequency",
    "monetary_value",
    "avg_review_score",
    "avg_payment_value",
    "avg_installments",
    "avg_delivery_delay",
    "churn",
)

# The six model inputs; recency is left out because the label is a threshold on it.
MODEL_INPUTS = (
    "frequency",
    "monetary_value",
    "avg_review_score",
    "avg_payment_value",
    "avg_installments",
    "avg_delivery_delay",
)

CHURN_DAYS = 180


def churn_label(recency: str = "recency_days", days: int = CHURN_DAYS):
    """1 when the account has been inactive strictly longer than ``days``."""
    return F.when(F.col(recency) > F.lit(days), F.lit(1)).otherwise(F.lit(0)).cast("int")


def churn_features(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    *,
    as_of: str | None = None,
    fanout: bool = True,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """The per-account feature table with its churn label.

    ``as_of`` keeps only orders purchased strictly before that time and
    measures recency from it; otherwise recency runs to the latest purchase.
    ``fanout=False`` removes exact repeated rows and counts each child row
    once per order instead of multiplying by the other child tables.
    """
    if as_of is not None:
        cutoff = F.lit(as_of).cast("timestamp_ntz")
        orders = orders.where(F.col("order_purchase_timestamp") < cutoff)
    if not fanout:
        orders = orders.dropDuplicates(["order_id"])
        items = items.dropDuplicates(["order_id", "order_item_id"])
        payments = payments.dropDuplicates(["order_id", "payment_sequential"])
        reviews = reviews.dropDuplicates(["order_id", "review_id"])
    fact = churn_order_fact(orders, items, payments, reviews)
    if as_of is not None:
        anchor = orders.sparkSession.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("anchor"))
    else:
        anchor = latest_purchase(orders)
    metrics = churn_customer_metrics(fact, anchor, fanout=fanout)
    return metrics.select(*FEATURE_COLUMNS[:-1], churn_label(days=days).alias("churn"))


def features_from(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    t = Tables(spark, folder)
    return churn_features(t.customer_orders, t.order_items, t.order_payments, t.order_reviews, **kwargs)


def class_distribution(features: DataFrame) -> DataFrame:
    """Accounts per churn class and their share; the share of class 1 is the churn rate."""
    total = features.agg(F.count(F.lit(1)).alias("_n"))
    per = features.groupBy("churn").agg(F.count(F.lit(1)).alias("customers"))
    return (
        per.crossJoin(F.broadcast(total))
        .select("churn", F.col("customers").cast("bigint"), pct(F.col("customers"), F.col("_n")).alias("pct"))
        .orderBy("churn")
    )


def feature_preview(features: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` accounts in key order, for a quick look."""
    return features.orderBy("customer_id").limit(n)


def build_feature_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the feature table (Parquet and CSV), shown as ``published.churn_features``; return it and its class counts."""
    out_dir = out_dir or scratch_path(spark, "churn-features")
    written = publish(features_from(spark, folder), os.path.join(out_dir, "churn_features"), "published", "churn_features")
    csv_export(written, os.path.join(out_dir, "churn_features_csv"))
    classes = write_run(class_distribution(written), os.path.join(out_dir, "class_counts"))
    return written, spark.read.parquet(classes)


def churn_by_state(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state (NULL for accounts without one): accounts, churned accounts and churn rate."""
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    per = features.join(states, "customer_id", "left").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("churn").cast("bigint").alias("churned")
    )
    return per.select(
        "customer_state", F.col("customers").cast("bigint"), "churned", pct(F.col("churned"), F.col("customers")).alias("churn_pct")
    ).orderBy(F.col("customer_state").asc_nulls_last())


def churn_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate of accounts per customer state, for regional retention planning."""
    return churn_by_state(features_from(spark, folder), Tables(spark, folder).customers)


def churn_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the churn feature table; returns the written rows."""
    features, _ = build_feature_table(spark, folder)
    return features


def churn_features_no_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Churn features counting each child row once per order, repeated rows removed."""
    return features_from(spark, folder, fanout=False)


def churn_features_as_of(spark: SparkSession, folder: str, as_of: str = "2023-06-01 00:00:00") -> DataFrame:
    """Churn features and label as they stood at ``as_of``, from orders placed before it."""
    return features_from(spark, folder, as_of=as_of)


def churn_feature_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five feature rows in account-key order."""
    return feature_preview(features_from(spark, folder))


def churn_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Churned and active account counts with the churn rate."""
    return class_distribution(features_from(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CHURN_FEATURES_SQL = """
WITH fact AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp AS ts,
         CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS v,
         r.review_score AS s, p.payment_value AS pv, p.payment_installments AS inst,
         coalesce(CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date))
                              / 86400000000.0) AS BIGINT), 0) AS delay
  FROM customer_orders o
  LEFT JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN order_payments p ON p.order_id = o.order_id
  LEFT JOIN order_reviews r ON r.order_id = o.order_id
),
anchor AS (SELECT max(order_purchase_timestamp) AS a FROM customer_orders),
features AS (
  SELECT customer_id,
         CAST(floor((epoch_us((SELECT a FROM anchor)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency_days,
         count(DISTINCT order_id) AS frequency,
         CAST(coalesce(sum(v), 0) AS DOUBLE) AS monetary_value,
         avg(s) AS avg_review_score,
         CAST(sum(CAST(pv AS DECIMAL(18,2))) AS DOUBLE) / count(pv) AS avg_payment_value,
         avg(inst) AS avg_installments,
         avg(delay) AS avg_delivery_delay
  FROM fact GROUP BY customer_id
)
"""

CHURN_FEATURE_BUILD_SQL = CHURN_FEATURES_SQL + """
SELECT *, CAST(CASE WHEN recency_days > 180 THEN 1 ELSE 0 END AS INTEGER) AS churn FROM features
"""

CHURN_FEATURE_PREVIEW_SQL = CHURN_FEATURE_BUILD_SQL + " ORDER BY customer_id LIMIT 5"

CHURN_CLASS_DISTRIBUTION_SQL = """
WITH labelled AS (""" + CHURN_FEATURE_BUILD_SQL + """)
SELECT churn, count(*) AS customers, count(*) * 100.0 / (SELECT count(*) FROM labelled) AS pct
FROM labelled GROUP BY churn
"""

CHURN_FEATURES_NO_FANOUT_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM order_payments),
r AS (SELECT DISTINCT * FROM order_reviews),
anchor AS (SELECT max(order_purchase_timestamp) AS a FROM o),
base AS (
  SELECT customer_id,
         CAST(floor((epoch_us((SELECT a FROM anchor)) - epoch_us(max(order_purchase_timestamp))) / 86400000000.0) AS BIGINT) AS recency_days,
         count(DISTINCT order_id) AS frequency,
         avg(coalesce(CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
                                   / 86400000000.0) AS BIGINT), 0)) AS avg_delivery_delay
  FROM o GROUP BY customer_id
),
spend AS (
  SELECT o.customer_id, sum(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))) AS m
  FROM o JOIN i ON i.order_id = o.order_id GROUP BY o.customer_id
),
rev AS (SELECT o.customer_id, avg(r.review_score) AS s FROM o JOIN r ON r.order_id = o.order_id GROUP BY o.customer_id),
pay AS (
  SELECT o.customer_id, CAST(sum(CAST(p.payment_value AS DECIMAL(18,2))) AS DOUBLE) / count(p.payment_value) AS pv,
         avg(p.payment_installments) AS inst
  FROM o JOIN p ON p.order_id = o.order_id GROUP BY o.customer_id
)
SELECT base.customer_id, recency_days, frequency, CAST(coalesce(spend.m, 0) AS DOUBLE) AS monetary_value,
       rev.s AS avg_review_score, pay.pv AS avg_payment_value, pay.inst AS avg_installments, avg_delivery_delay,
       CAST(CASE WHEN recency_days > 180 THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM base LEFT JOIN spend USING (customer_id) LEFT JOIN rev USING (customer_id) LEFT JOIN pay USING (customer_id)
"""

CHURN_FEATURES_AS_OF_SQL = (
    CHURN_FEATURES_SQL.replace("FROM customer_orders o\n", "FROM (SELECT * FROM customer_orders WHERE order_purchase_timestamp < TIMESTAMP '2023-06-01 00:00:00') o\n")
    .replace("SELECT max(order_purchase_timestamp) AS a FROM customer_orders", "SELECT TIMESTAMP '2023-06-01 00:00:00' AS a")
    + """
SELECT *, CAST(CASE WHEN recency_days > 180 THEN 1 ELSE 0 END AS INTEGER) AS churn FROM features
"""
)

CHURN_RATE_BY_STATE_SQL = """
WITH labelled AS (""" + CHURN_FEATURE_BUILD_SQL + """),
st AS (SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY customer_id)
SELECT st.customer_state, count(*) AS customers, CAST(sum(churn) AS BIGINT) AS churned, sum(churn) * 100.0 / count(*) AS churn_pct
FROM labelled LEFT JOIN st USING (customer_id) GROUP BY st.customer_state
"""
