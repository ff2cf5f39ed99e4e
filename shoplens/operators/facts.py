"""Order-grain facts and the customer aggregates built on them.

The analyses join child tables (lines, payments, reviews) to orders on
``order_id`` *before* aggregating, so an order with i lines, p payments and
r reviews contributes i x p x r joined rows, and every sum and mean is
weighted by that fan-out.  Materialising that join is wasteful and explodes on
orders with many children.  Here each child table is first reduced to one row
per order (row count, sums, non-NULL counts, all with partial aggregation),
and the fan-out is applied as integer weights:

* line sums are weighted by P x R, payment sums by I x R, review sums by I x P
  and order-level values by I x P x R, where I, P and R are the child row
  counts with a minimum of 1 (a missing child still yields one joined row);
* exact repeated order rows are collapsed to one row with a ``copies`` count
  that multiplies every weight, just as the repeats would multiply the join.

The result equals aggregating the literal join, at the cost of four
order-keyed partial aggregates and co-partitioned joins on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import elapsed_days, line_value, money

ORDER_COLUMNS = (
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def distinct_orders(orders: DataFrame, columns: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """One row per order_id with ``copies``, the number of repeated export rows.

    Rows sharing an order_id are copies of each other, so grouping on the key
    and all kept columns yields one row per order.  Only a count is kept per
    group, so this runs as a hash aggregate, and its map-side partial step
    collapses copies before the shuffle: an order repeated across a large
    share of the export costs no more than any other.
    """
    present = [c for c in columns if c in orders.columns]
    return orders.select("order_id", *present).groupBy("order_id", *present).agg(F.count(F.lit(1)).alias("copies"))


def item_totals(items: DataFrame) -> DataFrame:
    """Per order: line rows, summed line value (NULL lines skipped) and the non-NULL count."""
    value = line_value()
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum(value).alias("item_value"),
        F.count(value).alias("item_value_rows"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: payment rows, summed values and installments, with their non-NULL counts."""
    value = money("payment_value")
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum(value).alias("payment_sum"),
        F.count(value).alias("payment_n"),
        F.sum(F.col("payment_installments").cast("bigint")).alias("installments_sum"),
        F.count("payment_installments").alias("installments_n"),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, summed scores and the non-NULL score count."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum(F.col("review_score").cast("bigint")).alias("score_sum"),
        F.count("review_score").alias("score_n"),
    )


def _at_least_one(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(1)).cast("bigint")


def churn_order_fact(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order of any status with its fan-out weights and child totals.

    Columns: order_id, customer_id, order_purchase_timestamp, copies,
    I, P, R (child rows, at least 1), item_value, payment_sum, payment_n,
    installments_sum, installments_n, score_sum, score_n, delay_days.
    """
    o = distinct_orders(
        orders.select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
        ("customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"),
    )
    fact = (
        o.join(item_totals(items), "order_id", "left")
        .join(payment_totals(payments), "order_id", "left")
        .join(review_totals(reviews), "order_id", "left")
    )
    return fact.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        F.col("copies").cast("bigint").alias("copies"),
        _at_least_one("item_rows").alias("I"),
        _at_least_one("payment_rows").alias("P"),
        _at_least_one("review_rows").alias("R"),
        "item_value",
        "payment_sum",
        "payment_n",
        "installments_sum",
        "installments_n",
        "score_sum",
        "score_n",
        F.coalesce(
            elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date"), F.lit(0).cast("bigint")
        ).alias("delay_days"),
    )


def churn_customer_metrics(fact: DataFrame, anchor: DataFrame | None = None, *, fanout: bool = True) -> DataFrame:
    """Aggregate the weighted order fact to one row per customer_id.

    ``anchor`` is a one-row table with the timestamp column ``anchor`` that
    recency is measured from; by default the latest purchase of any order.
    Means are exact ratios of weighted sums to
    weighted non-NULL counts; money stays decimal until the end.  With
    ``fanout=False`` every child row counts once and the delivery delay is a
    mean over orders.
    """
    if fanout:
        w_items = F.col("copies") * F.col("P") * F.col("R")
        w_pay = F.col("copies") * F.col("I") * F.col("R")
        w_rev = F.col("copies") * F.col("I") * F.col("P")
        w_all = F.col("copies") * F.col("I") * F.col("P") * F.col("R")
    else:
        w_items = w_pay = w_rev = w_all = F.lit(1).cast("bigint")
    agg = fact.groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.col("item_value").cast("decimal(28,2)") * w_items).alias("monetary"),
        F.sum(F.col("score_sum") * w_rev).alias("score_sum"),
        F.sum(F.col("score_n") * w_rev).alias("score_n"),
        F.sum(F.col("payment_sum").cast("decimal(28,2)") * w_pay).alias("payment_sum"),
        F.sum(F.col("payment_n") * w_pay).alias("payment_n"),
        F.sum(F.col("installments_sum") * w_pay).alias("installments_sum"),
        F.sum(F.col("installments_n") * w_pay).alias("installments_n"),
        F.sum(F.col("delay_days") * w_all).alias("delay_sum"),
        F.sum(w_all).alias("fact_rows"),
    )
    if anchor is None:
        anchor = latest_purchase(fact)
    return agg.crossJoin(F.broadcast(anchor)).select(
        "customer_id",
        elapsed_days("last_purchase", "anchor").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("double").alias("monetary_value"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_n").cast("double")).alias("avg_review_score"),
        F.try_divide(F.col("payment_sum").cast("double"), F.col("payment_n").cast("double")).alias("avg_payment_value"),
        F.try_divide(F.col("installments_sum").cast("double"), F.col("installments_n").cast("double")).alias(
            "avg_installments"
        ),
        F.try_divide(F.col("delay_sum").cast("double"), F.col("fact_rows").cast("double")).alias("avg_delivery_delay"),
    )


def rfm_order_fact(orders: DataFrame, items: DataFrame, reviews: DataFrame, status: str = "delivered") -> DataFrame:
    """Orders with the exact status and at least one line, with line and review totals.

    Columns: order_id, customer_id, order_purchase_timestamp, copies, I (line
    rows), R (review rows, at least 1), item_value, score_sum, score_n.
    """
    o = distinct_orders(
        orders.where(F.col("order_status") == F.lit(status)).select("order_id", "customer_id", "order_purchase_timestamp"),
        ("customer_id", "order_purchase_timestamp"),
    )
    fact = o.join(item_totals(items), "order_id", "inner").join(review_totals(reviews), "order_id", "left")
    return fact.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("item_rows").cast("bigint").alias("I"),
        _at_least_one("review_rows").alias("R"),
        "item_value",
        F.coalesce(F.col("score_sum"), F.lit(0)).alias("score_sum"),
        F.coalesce(F.col("score_n"), F.lit(0)).alias("score_n"),
    )


def rfm_customer_metrics(fact: DataFrame) -> DataFrame:
    """Per customer_id over the delivered fact: last purchase, joined-row frequency, spend, mean rating.

    frequency counts joined line x review rows, spend is weighted by review
    rows and the rating by line rows, as aggregating the literal join would.
    Recency is added later with ``add_recency`` once the anchor is known.
    """
    agg = fact.groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.sum(F.col("copies") * F.col("I") * F.col("R")).alias("frequency"),
        F.sum(F.col("item_value").cast("decimal(28,2)") * F.col("copies") * F.col("R")).alias("monetary"),
        F.sum(F.col("score_sum") * F.col("copies") * F.col("I")).alias("score_sum"),
        F.sum(F.col("score_n") * F.col("copies") * F.col("I")).alias("score_n"),
    )
    return agg.select(
        "customer_id",
        "last_purchase",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0).cast("decimal(38,2)")).alias("monetary"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_n").cast("double")).alias("avg_rating"),
    )


def add_recency(metrics: DataFrame, anchor: DataFrame | None = None, plus_days: int = 1) -> DataFrame:
    """Replace ``last_purchase`` by ``recency``: whole days from it to the anchor.

    Without an explicit one-row ``anchor`` table, the anchor is the latest
    ``last_purchase`` in ``metrics`` plus ``plus_days`` days (time of day kept).
    Pass an already materialised table so the anchor is read from it rather
    than recomputed from the facts.
    """
    if anchor is None:
        anchor = metrics.agg((F.max("last_purchase") + F.make_dt_interval(F.lit(plus_days))).alias("anchor"))
    cols = [elapsed_days("last_purchase", "anchor").alias("recency") if c == "last_purchase" else F.col(c) for c in metrics.columns]
    return metrics.crossJoin(F.broadcast(anchor)).select(*cols)


def latest_purchase(orders: DataFrame, plus_days: int = 0) -> DataFrame:
    """One-row table ``anchor``: the latest purchase time (plus whole days, time of day kept)."""
    latest = orders.agg(F.max("order_purchase_timestamp").alias("anchor"))
    if plus_days:
        latest = latest.select((F.col("anchor") + F.make_dt_interval(F.lit(plus_days))).alias("anchor"))
    return latest
