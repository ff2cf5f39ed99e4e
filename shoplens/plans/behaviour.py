"""Account behaviour for churn analysis: age, purchase trend, seasons, order patterns and categories.

Orders, lines and payments are each reduced to one row per account before
they meet, so no child table multiplies another's rows.  Distinct counts come
from counted (account, value) pairs, which stay small also for an account
with a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import DAY_MICROS, elapsed_days, line_value, money, safe_ratio
from shoplens.operators.facts import distinct_orders, latest_purchase
from shoplens.sources.tables import Tables

# "Recent" and "prior" are the two periods of this many days before the latest purchase of all.
PERIOD_DAYS = 180


def order_behaviour(orders: DataFrame, anchor: DataFrame) -> DataFrame:
    """Per account, from distinct orders with ``period``: its age, pace, seasons and troubled orders."""
    when, count = F.col("order_purchase_timestamp"), F.col("orders")
    quarters = [F.count_if(F.quarter(when) == q).alias(f"orders_q{q}") for q in (1, 2, 3, 4)]
    late = elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date") >= 1
    found = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.min(when).alias("first"),
        F.max(when).alias("last"),
        *[F.count_if(F.col("period") == p).alias(f"orders_{p}") for p in ("recent", "prior")],
        *quarters,
        F.count_if(F.weekday(when) >= 5).alias("weekend_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
        F.count_if(late).alias("late_orders"),
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last")) / F.lit(float(DAY_MICROS)) / (count - 1)
    return found.crossJoin(F.broadcast(anchor)).select(
        "*", elapsed_days("first", "anchor").alias("account_age_days"), F.when(count > 1, gap).alias("mean_gap_days")
    )


def line_behaviour(lines: DataFrame) -> DataFrame:
    """Per account, from order lines with ``period`` and ``category``: spend, variety and the main category."""
    spent = [F.sum(F.when(F.col("period") == p, line_value())).alias(f"spend_{p}") for p in ("recent", "prior")]
    pairs = lines.groupBy("customer_id", "product_id", "seller_id", "category").agg(F.count("*").alias("lines"), *spent)
    spent = [F.sum(f"spend_{p}").alias(f"spend_{p}") for p in ("recent", "prior")]
    totals = pairs.groupBy("customer_id").agg(F.sum("lines").alias("lines"), *spent)

    def different(column: str, name: str) -> DataFrame:
        values = pairs.where(F.col(column).isNotNull()).groupBy("customer_id", column).agg(F.sum("lines").alias("n"))
        first = F.min(F.struct(-F.col("n"), column))[column].alias(f"top_{column}")
        return values.groupBy("customer_id").agg(F.count("*").alias(name), first)

    for column, name in (("product_id", "products"), ("seller_id", "sellers"), ("category", "categories")):
        totals = totals.join(different(column, name), "customer_id", "left")
    return totals


def behaviour_features(orders: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """One row per account over its orders of any status; repeated rows count once."""
    anchor = latest_purchase(orders)
    age = F.col("anchor") - F.col("order_purchase_timestamp")

    def within(periods: int) -> Column:
        return age < F.make_dt_interval(F.lit(periods * PERIOD_DAYS))

    period = F.when(within(1), "recent").when(within(2), "prior").alias("period")
    orders = distinct_orders(orders).crossJoin(F.broadcast(anchor)).select("*", period).drop("anchor", "copies")
    owner = orders.select("order_id", "customer_id", "period")
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    lines = items.distinct().join(categories, "product_id", "left").join(owner, "order_id")
    value = money("payment_value")
    paid = payments.distinct().groupBy("order_id").agg(
        F.sum(value).alias("paid"), F.sum(F.when(F.col("payment_type") == "voucher", value)).alias("vouchers")
    )
    shares = paid.join(owner, "order_id").groupBy("customer_id").agg(F.sum("paid").alias("paid"), F.sum("vouchers").alias("vouchers"))
    found = order_behaviour(orders, anchor).join(line_behaviour(lines), "customer_id", "left").join(shares, "customer_id", "left")
    none = F.lit(0)
    return found.select(
        "customer_id", "account_age_days", "mean_gap_days", "orders_recent", "orders_prior",
        *[F.coalesce(f"spend_{p}", none).cast("double").alias(f"spend_{p}") for p in ("recent", "prior")],
        "orders_q1", "orders_q2", "orders_q3", "orders_q4", "weekend_orders", "canceled_orders", "late_orders",
        *[F.coalesce(c, none).cast("bigint").alias(c) for c in ("lines", "products", "sellers", "categories")],
        "top_category",
        safe_ratio(F.coalesce("vouchers", none), F.col("paid")).alias("voucher_share"),
    )


def customer_behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return behaviour_features(t.customer_orders, t.order_items, t.order_payments, t.products)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CUSTOMER_BEHAVIOUR_FEATURES_SQL = """
WITH a AS (SELECT max(order_purchase_timestamp) AS anchor FROM customer_orders),
o AS (SELECT DISTINCT *, anchor - order_purchase_timestamp AS age FROM customer_orders, a),
per_order AS (
  SELECT customer_id, date_diff('microsecond', min(order_purchase_timestamp), any_value(anchor)) // 86400000000 AS account_age_days,
    CASE WHEN count(*) > 1 THEN date_diff('microsecond', min(order_purchase_timestamp), max(order_purchase_timestamp)) / 86400e6 / (count(*) - 1) END AS mean_gap_days,
    count(*) FILTER (age < INTERVAL 180 DAY) AS orders_recent,
    count(*) FILTER (age >= INTERVAL 180 DAY AND age < INTERVAL 360 DAY) AS orders_prior,
    count(*) FILTER (quarter(order_purchase_timestamp) = 1) AS orders_q1, count(*) FILTER (quarter(order_purchase_timestamp) = 2) AS orders_q2,
    count(*) FILTER (quarter(order_purchase_timestamp) = 3) AS orders_q3, count(*) FILTER (quarter(order_purchase_timestamp) = 4) AS orders_q4,
    count(*) FILTER (isodow(order_purchase_timestamp) >= 6) AS weekend_orders, count(*) FILTER (order_status = 'canceled') AS canceled_orders,
    count(*) FILTER (order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 1 DAY) AS late_orders
  FROM o GROUP BY 1),
l AS (SELECT customer_id, age, i.*, product_category_name AS c, price + freight_value AS v
      FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id) LEFT JOIN products USING (product_id)),
per_line AS (
  SELECT customer_id, count(*) AS lines, count(DISTINCT product_id) AS products, count(DISTINCT seller_id) AS sellers, count(DISTINCT c) AS categories,
    sum(v) FILTER (age < INTERVAL 180 DAY) AS recent, sum(v) FILTER (age >= INTERVAL 180 DAY AND age < INTERVAL 360 DAY) AS prior
  FROM l GROUP BY 1),
top AS (SELECT customer_id, c FROM l WHERE c IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, c) = 1),
paid AS (SELECT customer_id, sum(payment_value) AS whole, coalesce(sum(payment_value) FILTER (payment_type = 'voucher'), 0) AS vouchers
         FROM (SELECT DISTINCT * FROM order_payments) JOIN o USING (order_id) GROUP BY 1)
SELECT customer_id, account_age_days, mean_gap_days, orders_recent, orders_prior,
  coalesce(recent, 0)::DOUBLE AS spend_recent, coalesce(prior, 0)::DOUBLE AS spend_prior,
  orders_q1, orders_q2, orders_q3, orders_q4, weekend_orders, canceled_orders, late_orders,
  coalesce(lines, 0) AS lines, coalesce(products, 0) AS products, coalesce(sellers, 0) AS sellers, coalesce(categories, 0) AS categories,
  c AS top_category, vouchers / nullif(whole, 0) AS voucher_share
FROM per_order LEFT JOIN per_line USING (customer_id) LEFT JOIN top USING (customer_id) LEFT JOIN paid USING (customer_id)
"""
