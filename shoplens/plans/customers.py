"""Person-level and delivery analyses: lifetime value, monthly cohorts, delivery performance by state.

Accounts are mapped to persons (``customer_unique_id``, the smallest one if
an account row repeats with another person), repeated export rows count once,
and only delivered orders are used.  Every step is a keyed aggregate or join,
so the work spreads over the cluster; a person with very many orders only
lengthens one partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import elapsed_days, line_value, pct, safe_ratio
from shoplens.sources.tables import Tables


def person_of_account(customers: DataFrame) -> DataFrame:
    """customer_id -> customer_unique_id (the smallest when an account row repeats)."""
    return customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))


def account_state(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))


def _delivered_orders(orders: DataFrame, *cols: str) -> DataFrame:
    return (
        orders.where(F.col("order_status") == F.lit("delivered"))
        .select("order_id", *cols)
        .dropDuplicates(["order_id"])
    )


def lifetime_value(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person with a delivered order: orders, spend, first/last purchase, mean order value, accounts used.

    Orders are rolled up per account first (each order has one account, so
    this is exact), then accounts are joined to their person: the join is
    one row per account, however many orders a busy account holds.
    """
    o = _delivered_orders(orders, "customer_id", "order_purchase_timestamp")
    lines = items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id").agg(
        F.sum(line_value()).alias("order_value")
    )
    per_account = (
        o.join(lines, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("order_value").cast("decimal(28,2)")).alias("spend"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )
    agg = per_account.join(person_of_account(customers), "customer_id", "inner").groupBy("customer_unique_id").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("spend"), F.lit(0).cast("decimal(38,2)")).alias("_spend"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.count(F.lit(1)).alias("accounts"),
    )
    return agg.select(
        "customer_unique_id",
        F.col("orders").cast("bigint"),
        F.col("_spend").cast("double").alias("spend"),
        "first_purchase",
        "last_purchase",
        safe_ratio(F.col("_spend"), F.col("orders")).alias("avg_order_value"),
        F.col("accounts").cast("bigint"),
    )


def _months_between(start: Column, end: Column) -> Column:
    return ((F.year(end) - F.year(start)) * F.lit(12) + F.month(end) - F.month(start)).cast("int")


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month cohort and months since: cohort size, active persons and retention %.

    Purchase months are reduced to distinct (account, month) pairs before the
    person lookup, so a busy account adds a few rows, not all its orders.
    """
    o = _delivered_orders(orders, "customer_id", "order_purchase_timestamp")
    account_months = o.select("customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).distinct()
    active_months = (
        account_months.join(person_of_account(customers), "customer_id", "inner")
        .select("customer_unique_id", "month")
        .distinct()
    )
    cohorts = active_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        active_months.join(cohorts, "customer_unique_id")
        .select("cohort_month", _months_between(F.col("cohort_month"), F.col("month")).alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return (
        activity.join(F.broadcast(sizes), "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            F.col("cohort_size").cast("bigint"),
            F.col("active").cast("bigint"),
            pct(F.col("active"), F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def delivered_with_dates(orders: DataFrame) -> DataFrame:
    o = _delivered_orders(
        orders.where(F.col("order_delivered_customer_date").isNotNull()),
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    return o.select(
        "order_id",
        "customer_id",
        elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_days"),
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    )


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Histogram (customer_state, delivery_days, orders) of distinct delivered orders with a delivery date.

    Counted per (account, days) before the state lookup, so a busy account
    joins as a handful of rows.
    """
    per_account = delivered_with_dates(orders).groupBy("customer_id", "delivery_days").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_account.join(account_state(customers), "customer_id", "left")
        .groupBy("customer_state", "delivery_days")
        .agg(F.sum("n").alias("orders"))
    )


def delivery_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state (NULL included): delivered orders, late orders and share, mean delay and mean delivery days."""
    per_account = delivered_with_dates(orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delay_days") > 0).alias("late_orders"),
        F.sum("delay_days").alias("delay_sum"),
        F.sum("delivery_days").alias("days_sum"),
    )
    per_state = per_account.join(account_state(customers), "customer_id", "left").groupBy("customer_state").agg(
        F.sum("orders").alias("orders"),
        F.sum("late_orders").alias("late_orders"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("days_sum").alias("days_sum"),
    )
    return per_state.select(
        "customer_state",
        F.col("orders").cast("bigint"),
        F.col("late_orders").cast("bigint"),
        pct(F.col("late_orders"), F.col("orders")).alias("late_pct"),
        safe_ratio(F.col("delay_sum"), F.col("orders")).alias("mean_delay_days"),
        safe_ratio(F.col("days_sum"), F.col("orders")).alias("mean_delivery_days"),
    ).orderBy(F.col("customer_state").asc_nulls_last())


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lifetime_value(t.customer_orders, t.order_items, t.customers)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cohort_retention(t.customer_orders, t.customers)


def delivery_delay_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return delivery_by_state(t.customer_orders, t.customers)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_PERSON_ORDERS = """
WITH person AS (SELECT customer_id, min(customer_unique_id) AS pid FROM customers GROUP BY customer_id),
o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM customer_orders WHERE order_status = 'delivered'),
po AS (SELECT o.*, person.pid FROM o JOIN person USING (customer_id))
"""

CUSTOMER_LIFETIME_VALUE_SQL = _PERSON_ORDERS + """
, i AS (SELECT DISTINCT * FROM order_items),
ov AS (SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS v FROM i GROUP BY order_id)
SELECT pid AS customer_unique_id, count(*) AS orders, CAST(coalesce(sum(v), 0) AS DOUBLE) AS spend,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       CAST(coalesce(sum(v), 0) AS DOUBLE) / count(*) AS avg_order_value, count(DISTINCT customer_id) AS accounts
FROM po LEFT JOIN ov USING (order_id) GROUP BY pid
"""

MONTHLY_COHORT_RETENTION_SQL = _PERSON_ORDERS + """
, am AS (SELECT DISTINCT pid, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m FROM po),
c AS (SELECT pid, min(m) AS cohort_month FROM am GROUP BY pid),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST((year(am.m) - year(c.cohort_month)) * 12 + month(am.m) - month(c.cohort_month) AS INTEGER) AS months_since,
       any_value(sz.cohort_size) AS cohort_size, count(*) AS active, count(*) * 100.0 / any_value(sz.cohort_size) AS retention_pct
FROM am JOIN c USING (pid) JOIN sz USING (cohort_month)
GROUP BY 1, 2
"""

DELIVERY_DELAY_BY_STATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
st AS (SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY customer_id),
d AS (
  SELECT st.customer_state,
         CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0) AS BIGINT) AS delay,
         CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS days
  FROM o LEFT JOIN st USING (customer_id)
)
SELECT customer_state, count(*) AS orders, count(*) FILTER (WHERE delay > 0) AS late_orders,
       count(*) FILTER (WHERE delay > 0) * 100.0 / count(*) AS late_pct, avg(delay) AS mean_delay_days, avg(days) AS mean_delivery_days
FROM d GROUP BY customer_state
"""
