"""RFM segments at the start of every quarter, scored for all quarters in one pass.

An order counts for the first quarter that starts after it and for all later
ones.  Orders are summed per customer and quarter before they are carried on
to later snapshots.  Customers of all snapshots are then ranked together, in
order of snapshot and value, and a snapshot's own ranks follow from how many
rows come before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import elapsed_days, pct, quintile_bucket, segment_label
from shoplens.operators.facts import rfm_order_fact
from shoplens.operators.ranking import attach_min_rank, number_rows
from shoplens.session import shared_dir
from shoplens.sources.tables import Tables


def quarter_after(moment: str) -> Column:
    """The first day of the quarter after a timestamp."""
    return F.add_months(F.trunc(F.to_date(moment), "quarter"), 3)


def snapshot_metrics(fact: DataFrame, last: DataFrame) -> DataFrame:
    """(snapshot_date, customer_id, recency, frequency, monetary) for every customer with an order before the date.

    ``fact`` is ``facts.rfm_order_fact``; ``last`` has the last snapshot in its only row, as ``last_date``.
    """
    weight = F.col("copies") * F.col("R")
    quarters = fact.groupBy("customer_id", quarter_after("order_purchase_timestamp").alias("from_date")).agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.sum(weight * F.col("I")).alias("frequency"),
        F.sum(F.col("item_value").cast("decimal(28,2)") * weight).alias("monetary"),
    )
    dates = F.expr("explode(sequence(from_date, last_date, interval 3 months))").alias("snapshot_date")
    carried = quarters.crossJoin(F.broadcast(last)).where("from_date <= last_date").select("*", dates)
    metrics = (
        carried.groupBy("snapshot_date", "customer_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        )
        .checkpoint()
    )
    # Recency runs to a day after the latest purchase of the snapshot: one row per quarter.
    ends = metrics.groupBy("snapshot_date").agg((F.max("last_purchase") + F.expr("interval 1 day")).alias("end"))
    recency = elapsed_days("last_purchase", "end").alias("recency")
    return metrics.join(F.broadcast(ends), "snapshot_date").select("snapshot_date", "customer_id", recency, "frequency", "monetary")


def snapshot_segments(metrics: DataFrame) -> DataFrame:
    """Add ``Segment`` to the rows of ``snapshot_metrics``, as ``rfm.score`` gives it within each snapshot."""
    ranked = number_rows(metrics, ["snapshot_date", "frequency", "customer_id"], rn="f_place").df
    ranked = number_rows(ranked, ["snapshot_date", "monetary", "customer_id"], rn="m_place").df
    ranked = attach_min_rank(ranked.withColumn("value", F.struct("snapshot_date", "recency")), "value", "r_place")
    # One row per quarter.
    sizes = metrics.groupBy("snapshot_date").agg(F.count("*").alias("n")).withColumn("all", F.lit(0))
    earlier = Window.partitionBy("all").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("snapshot_date", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    r, f, m = [quintile_bucket(F.col(f"{c}_place") - F.col("before"), F.col("n")) for c in "rfm"]
    scored = ranked.join(F.broadcast(sizes), "snapshot_date").select(
        *metrics.columns, (6 - r).alias("R_score"), f.alias("F_score"), m.alias("M_score")
    )
    return scored.select(*metrics.columns, segment_label().alias("Segment"))


def segment_trend(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per quarter start and segment: customers and revenue, with their shares of the snapshot.

    A snapshot knows only the orders placed before it, so later orders never
    change it.
    """
    shared_dir(orders.sparkSession)
    last = orders.agg(F.trunc(F.to_date(F.max("order_purchase_timestamp")), "quarter").alias("last_date"))
    segments = snapshot_segments(snapshot_metrics(rfm_order_fact(orders, items, reviews), last))
    sums = segments.groupBy("snapshot_date", "Segment").agg(F.count("*").alias("customers"), F.sum("monetary").alias("spent"))
    whole = Window.partitionBy("snapshot_date")
    return sums.select(
        "snapshot_date",
        "Segment",
        "customers",
        pct(F.col("customers"), F.sum("customers").over(whole)).alias("customer_pct"),
        F.col("spent").cast("double").alias("revenue"),
        pct(F.col("spent"), F.sum("spent").over(whole)).alias("revenue_share_pct"),
    ).orderBy("snapshot_date", "Segment")


def rfm_segment_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return segment_trend(t.customer_orders, t.order_items, t.order_reviews)
