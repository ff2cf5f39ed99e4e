"""Dashboards for very large tables: distinct persons, quantiles, medians and best sellers.

Exact distinct counts need memory that grows with the data, so the distinct
persons per state come from Spark's HyperLogLog++ sketch (a fixed-size state
per group, merged across tasks).  Quantiles and medians are read off value
histograms with distributed running counts (money and whole days have far
fewer distinct values than rows), and best sellers are partial counts per
product; those results are exact, which satisfies the error allowances of
the approximate reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from shoplens.operators.ranking import exact_quantiles
from shoplens.plans.customers import delivery_days_by_state
from shoplens.plans.profiling import delivered_lines
from shoplens.sources.tables import Tables

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def distinct_persons_by_state(customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per state (NULL is a group): exact account rows and the estimated distinct persons."""
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_persons"),
    ).orderBy(F.col("customer_state").asc_nulls_last())


def value_quantiles(lines: DataFrame, qs: Sequence[float] = QUANTILES) -> DataFrame:
    """Quantiles of non-NULL line values from the weighted value histogram.

    Line values are money with two decimals, so the histogram has far fewer
    rows than there are lines; reading positions off its running counts is
    exact, which is inside any error allowance of an approximate report.
    """
    out = exact_quantiles(lines.where(F.col("value").isNotNull()), "value", qs, weight="weight")
    return out.select("q", F.col("value").cast("double").alias("value")).orderBy("q")


def median_delivery_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state (NULL included): delivered orders and the lower median of delivery days.

    Uses the (state, days) histogram: whole days within the data's time span
    give a small histogram per state, so a running count per state over it
    finds the middle exactly.
    """
    hist = delivery_days_by_state(orders, customers)
    w = Window.partitionBy("customer_state").orderBy("delivery_days")
    cum = hist.select(
        "customer_state",
        "delivery_days",
        F.sum("orders").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("orders").over(Window.partitionBy("customer_state")).alias("_m"),
    )
    middle = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("_m") / F.lit(2.0)).cast("bigint"))
    return (
        cum.where(F.col("_cum") >= middle)
        .groupBy("customer_state")
        .agg(F.first("_m").cast("bigint").alias("orders"), F.min("delivery_days").cast("bigint").alias("approx_median_days"))
        .orderBy(F.col("customer_state").asc_nulls_last())
    )


def top_products_by_lines(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their line counts.

    Counting per product is a partial aggregate (each task keeps one counter
    per product it sees, bounded by the catalog, not by the lines), and the
    threshold is applied after the shuffle; the counts are therefore exact,
    which is within any error allowance for a heavy-hitter report.
    """
    per = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = items.agg(F.count(F.lit(1)).alias("_n"))
    return (
        per.crossJoin(F.broadcast(total))
        .where(F.col("approx_lines") >= F.lit(share) * F.col("_n"))
        .select("product_id", F.col("approx_lines").cast("bigint"))
        .orderBy(F.col("approx_lines").desc(), "product_id")
    )


def approx_distinct_buyers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_persons_by_state(Tables(spark, folder).customers)


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return value_quantiles(delivered_lines(t.customer_orders, t.order_items, t.customers))


def approx_delivery_days_median(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return median_delivery_days(t.customer_orders, t.customers)


def approx_top_products_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_lines(Tables(spark, folder).order_items)
