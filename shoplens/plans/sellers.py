"""Reports on sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import line_value, safe_ratio
from shoplens.sources.tables import Tables


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders, lines, delivered revenue, late hand-overs to the carrier and mean review score.

    Sellers without lines are listed too.  An order with several sellers counts
    for each of them, with the seller's own lines and all reviews of the order.
    Repeated rows count once.  Lines are added up per order and seller before
    anything is joined to them, so reviews do not multiply them.
    """
    t = Tables(spark, folder)
    lines = t.order_items.distinct().groupBy("order_id", "seller_id", "shipping_limit_date").agg(
        F.count("*").alias("lines"), F.sum(line_value().cast("decimal(28,2)")).alias("value")
    )
    orders = t.customer_orders.select("order_id", "order_status", "order_delivered_carrier_date").distinct()
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = (
        lines.join(orders, "order_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(F.col("order_status") == "delivered", F.col("value"))).alias("revenue"),
            F.sum(F.when(late, F.col("lines"))).alias("late"),
        )
    )
    reviews = t.order_reviews.distinct().groupBy("order_id").agg(
        F.sum("review_score").alias("scores"), F.count("review_score").alias("scored")
    )
    totals = per_order.join(reviews, "order_id", "left").groupBy("seller_id").agg(
        F.count("*").alias("orders"), *[F.sum(c).alias(c) for c in ("lines", "revenue", "late", "scores", "scored")]
    )

    def total(name: str):
        return F.coalesce(F.col(name), F.lit(0))

    return t.sellers.select("seller_id", "seller_state").distinct().join(totals, "seller_id", "full").select(
        "seller_id",
        "seller_state",
        total("orders").alias("orders"),
        total("lines").alias("lines"),
        total("revenue").cast("double").alias("revenue"),
        total("late").alias("late_handovers"),
        safe_ratio(F.col("scores"), F.col("scored")).alias("mean_review_score"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SELLER_PERFORMANCE_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM customer_orders),
     s AS (SELECT DISTINCT * FROM sellers), r AS (SELECT DISTINCT * FROM order_reviews),
l AS (
    SELECT i.seller_id, count(DISTINCT i.order_id) AS orders, count(*) AS lines,
           sum(CASE WHEN order_status = 'delivered' THEN CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)) END) AS revenue,
           count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late
    FROM i LEFT JOIN o USING (order_id) GROUP BY i.seller_id
),
m AS (
    SELECT seller_id, avg(review_score) AS score
    FROM (SELECT DISTINCT seller_id, order_id FROM i) JOIN r USING (order_id) GROUP BY seller_id
)
SELECT coalesce(s.seller_id, l.seller_id) AS seller_id, s.seller_state, coalesce(l.orders, 0) AS orders,
       coalesce(l.lines, 0) AS lines, CAST(coalesce(l.revenue, 0) AS DOUBLE) AS revenue,
       coalesce(l.late, 0) AS late_handovers, m.score AS mean_review_score
FROM s FULL JOIN l ON s.seller_id = l.seller_id LEFT JOIN m ON m.seller_id = coalesce(s.seller_id, l.seller_id)
"""
