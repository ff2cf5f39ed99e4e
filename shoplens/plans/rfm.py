"""RFM (recency, frequency, monetary) scoring, segmentation and segment reports.

Buyers of delivered orders are scored 1-5 on how recently they bought, how
much they bought and how much they spent, then placed in one of seven
segments (Champions ... Need Attention).  The reports below answer "which
segments hold the revenue?", list campaign audiences and track how customers
move between segments over time.

Scoring needs exact global ranks over all customers; those come from
``operators.ranking``, which never funnels the customer table into one task.
Money stays an exact decimal through every sum and is turned into a double
only in the returned columns.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import (
    SEGMENTS,
    cohort_slice,
    line_value,
    pct,
    quintile_bucket,
    round_half_even,
    safe_ratio,
    segment_label,
)
from shoplens.operators.facts import add_recency, latest_purchase, rfm_customer_metrics, rfm_order_fact
from shoplens.operators.ranking import BROADCAST_ROWS, exact_median, number_rows, value_ranks
from shoplens.session import scratch_path, shared_dir
from shoplens.sources.runs import current_run, publish
from shoplens.sources.sinks import csv_export
from shoplens.sources.tables import Tables

RESULT_COLUMNS = (
    "customer_id",
    "customer_state",
    "recency",
    "frequency",
    "monetary",
    "avg_rating",
    "R_score",
    "F_score",
    "M_score",
    "RFM_Score",
    "RFM_Score_Avg",
    "Segment",
)

# Segments with their own report rows (Need Attention is left out of the detail reports).
NAMED_SEGMENTS = tuple(s for s in SEGMENTS if s != "Need Attention")

# Recommended action per segment, shown on the action cards.
SEGMENT_ACTIONS = {
    "Champions": "Reward loyalty, exclusive offers, priority support",
    "At Risk": "Win-back campaigns, special discounts, re-engagement",
    "Lost": "Reactivation campaigns, clear inventory offers",
}


def customer_states(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """One state per account: the smallest non-NULL state among its rows."""
    return customers.groupBy(key).agg(F.min("customer_state").alias("customer_state"))


def rfm_metrics(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    customers: DataFrame | None = None,
    *,
    status: str = "delivered",
) -> DataFrame:
    """Per buyer of delivered orders: last purchase, frequency, monetary (decimal) and avg_rating.

    The fact is delivered orders inner-joined to their lines and left-joined to
    reviews, every match multiplying rows.  Recency (from the latest such
    purchase plus one day) is added by ``add_recency``; ``score`` does that
    after its first pass has materialised the customer rows.
    """
    fact = rfm_order_fact(orders, items, reviews, status=status)
    metrics = rfm_customer_metrics(fact)
    if customers is not None:
        metrics = metrics.join(customer_states(customers), "customer_id", "left")
    return metrics


def score(metrics: DataFrame, key: str = "customer_id", *, equal_ties: bool = False) -> DataFrame:
    """Add R/F/M quintile scores, the composite score and the segment.

    R_score = 6 - bucket(rank of recency), where equal recencies share the
    lowest rank.  F_score and M_score are buckets of the row number by
    frequency (resp. spend) with ties broken by ``key``; with ``equal_ties``
    equal values share the lowest rank instead, so they always score alike.
    """
    by_freq = number_rows(metrics, [F.col("frequency").asc(), F.col(key).asc()], rn="_f_pos")
    n = by_freq.rows
    numbered = by_freq.df
    if "recency" not in numbered.columns:
        # The anchor is read from the materialised customer rows, not recomputed from the facts.
        numbered = add_recency(numbered)
    # The remaining rankings all start from the same materialised rows and are independent
    # Spark jobs, so they run side by side.
    tied = ("recency", "frequency", "monetary") if equal_ties else ("recency",)
    with ThreadPoolExecutor(max_workers=1 + len(tied)) as pool:
        by_spend_job = pool.submit(number_rows, numbered, [F.col("monetary").asc(), F.col(key).asc()], rn="_m_pos")
        rank_jobs = {c: pool.submit(value_ranks, numbered, c) for c in tied}
        ranked = by_spend_job.result().df
        for c, job in rank_jobs.items():
            ranks = job.result()
            lookup = ranks.df.select(c, F.col("min_rank").alias(f"_{c[0]}_rank"))
            ranked = ranked.join(F.broadcast(lookup) if ranks.rows <= BROADCAST_ROWS else lookup, c, "left")
    if equal_ties:
        f_pos, m_pos = F.col("_f_rank"), F.col("_m_rank")
    else:
        f_pos, m_pos = F.col("_f_pos"), F.col("_m_pos")
    total = F.lit(n).cast("bigint")
    scored = ranked.select(
        *[c if c != "last_purchase" else "recency" for c in metrics.columns],
        (F.lit(6) - quintile_bucket(F.col("_r_rank"), total)).cast("int").alias("R_score"),
        quintile_bucket(f_pos, total).alias("F_score"),
        quintile_bucket(m_pos, total).alias("M_score"),
    )
    composite = F.col("R_score") + F.col("F_score") + F.col("M_score")
    return scored.select(
        "*",
        composite.cast("int").alias("RFM_Score"),
        (composite.cast("double") / F.lit(3.0)).alias("RFM_Score_Avg"),
        segment_label().alias("Segment"),
    )


def published_rows(scored: DataFrame) -> DataFrame:
    """Scored customers with money as a double, in the published column order."""
    return scored.select(*[F.col(c).cast("double").alias(c) if c == "monetary" else F.col(c) for c in RESULT_COLUMNS])


def customer_metrics(spark: SparkSession, folder: str, *, before: str | None = None) -> DataFrame:
    """Per-customer RFM metrics (before scoring) for the tables in ``folder``."""
    t = Tables(spark, folder)
    orders = t.customer_orders
    if before is not None:
        orders = orders.where(F.col("order_purchase_timestamp") < F.lit(before).cast("timestamp_ntz"))
    return rfm_metrics(orders, t.order_items, t.order_reviews, t.customers)


def scored_customers(spark: SparkSession, folder: str, *, before: str | None = None) -> DataFrame:
    """The scored RFM customer table (monetary kept decimal) for the tables in ``folder``.

    ``before`` limits the orders to those purchased strictly before that
    timestamp, giving the segmentation as it stood at that date.
    """
    return score(customer_metrics(spark, folder, before=before))


# ---------------------------------------------------------------- reports over scored customers


def segment_summary(scored: DataFrame) -> DataFrame:
    """Per segment: size, mean recency/frequency/spend/rating/score, customer and revenue shares (2 places)."""
    totals = scored.agg(F.count(F.lit(1)).alias("_n"), F.sum("monetary").alias("_rev"))
    per = scored.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("Customer_Count"),
        F.sum("recency").alias("_rec"),
        F.sum("frequency").alias("_freq"),
        F.sum("monetary").alias("_mon"),
        F.avg("avg_rating").alias("_rating"),
        F.sum("RFM_Score").alias("_score"),
    )
    cnt = F.col("Customer_Count").cast("double")
    out = per.crossJoin(F.broadcast(totals)).select(
        "Segment",
        F.col("Customer_Count").cast("bigint").alias("Customer_Count"),
        round_half_even(F.col("_rec").cast("double") / cnt, 2).alias("Avg_Recency"),
        round_half_even(F.col("_freq").cast("double") / cnt, 2).alias("Avg_Frequency"),
        round_half_even(F.col("_mon").cast("double") / cnt, 2).alias("Avg_Monetary"),
        round_half_even(F.col("_rating"), 2).alias("Avg_Rating"),
        round_half_even(F.col("_score").cast("double") / cnt / F.lit(3.0), 2).alias("Avg_RFM_Score"),
        round_half_even(pct(F.col("Customer_Count"), F.col("_n")), 2).alias("Percentage"),
        round_half_even(pct(F.col("_mon"), F.col("_rev")), 2).alias("Revenue_Share"),
    )
    return out.orderBy(F.col("Avg_RFM_Score").desc(), F.col("Segment"))


def _segment_figures(scored: DataFrame) -> DataFrame:
    totals = scored.agg(F.count(F.lit(1)).alias("_n"), F.sum("monetary").alias("_rev"))
    per = scored.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("monetary").alias("_mon"),
        F.sum("recency").alias("_rec"),
        F.sum("frequency").alias("_freq"),
        F.avg("avg_rating").alias("avg_rating"),
    )
    cnt = F.col("customer_count").cast("double")
    return per.crossJoin(F.broadcast(totals)).select(
        "Segment",
        F.col("customer_count").cast("bigint").alias("customer_count"),
        pct(F.col("customer_count"), F.col("_n")).alias("customer_pct"),
        F.col("_mon").cast("double").alias("total_revenue"),
        pct(F.col("_mon"), F.col("_rev")).alias("revenue_share_pct"),
        (F.col("_mon").cast("double") / cnt).alias("avg_value"),
        (F.col("_rec").cast("double") / cnt).alias("avg_recency"),
        (F.col("_freq").cast("double") / cnt).alias("avg_frequency"),
        "avg_rating",
    )


def segment_detail(scored: DataFrame) -> DataFrame:
    """Unrounded figures for every named segment except Need Attention."""
    return _segment_figures(scored).where(F.col("Segment").isin(*NAMED_SEGMENTS)).orderBy("Segment")


def segment_actions(scored: DataFrame) -> DataFrame:
    """Action cards for Champions, At Risk and Lost with their key figures."""
    actions = scored.sparkSession.createDataFrame(list(SEGMENT_ACTIONS.items()), "Segment STRING, action STRING")
    fig = _segment_figures(scored).join(F.broadcast(actions), "Segment", "inner")
    champions = F.col("Segment") == F.lit("Champions")
    return fig.select(
        "Segment",
        "customer_count",
        "customer_pct",
        "total_revenue",
        "revenue_share_pct",
        F.when(champions, F.col("avg_value")).alias("avg_value"),
        F.when(champions, F.col("avg_rating")).alias("avg_rating"),
        F.when(~champions, F.col("avg_recency")).alias("avg_recency"),
        "action",
    ).orderBy("Segment")


def rfm_control_totals(scored: DataFrame) -> DataFrame:
    """Customers scored, segments used and revenue covered by one run."""
    return scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.countDistinct("Segment").alias("segments"),
        F.coalesce(F.sum("monetary"), F.lit(0)).cast("double").alias("revenue"),
    )


def rfm_metric_stats(scored: DataFrame) -> DataFrame:
    """Mean, median, min, max and sample deviation of recency, frequency and monetary."""
    base = scored.agg(
        *[
            F.struct(
                (F.sum(c).cast("double") / F.count(c).cast("double")).alias("mean_value"),
                F.min(c).cast("double").alias("min_value"),
                F.max(c).cast("double").alias("max_value"),
                F.stddev_samp(F.col(c).cast("double")).alias("std_value"),
            ).alias(c)
            for c in ("recency", "frequency", "monetary")
        ]
    )
    # Recency (days within the data's time span) and frequency have few distinct values, so
    # Spark's exact median, which keeps one counter per distinct value, stays small; spend is
    # near-unique per customer and uses the distributed exact median instead.
    small = scored.agg(
        F.median("recency").cast("double").alias("m_recency"), F.median("frequency").cast("double").alias("m_frequency")
    )
    medians = small.crossJoin(exact_median(scored, "monetary").select(F.col("median").alias("m_monetary")))
    rows = base.crossJoin(medians)
    parts = [
        rows.select(
            F.lit(c).alias("metric"),
            F.col(f"{c}.mean_value").alias("mean_value"),
            F.col(f"m_{c}").alias("median_value"),
            F.col(f"{c}.min_value").alias("min_value"),
            F.col(f"{c}.max_value").alias("max_value"),
            F.col(f"{c}.std_value").alias("std_value"),
        )
        for c in ("recency", "frequency", "monetary")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cumulative_revenue_curve(scored: DataFrame, key: str = "customer_id") -> DataFrame:
    """Running revenue and share over customers from the largest spender down (ties by key)."""
    ordered = number_rows(
        scored.select(key, "monetary"),
        [F.col("monetary").desc(), F.col(key).asc()],
        rn="revenue_rank",
        running=[("monetary", "cumsum_revenue")],
    )
    total = scored.agg(F.sum("monetary").alias("_total"))
    return ordered.df.crossJoin(F.broadcast(total)).select(
        key,
        F.col("revenue_rank").cast("bigint").alias("revenue_rank"),
        F.col("monetary").cast("double").alias("monetary"),
        F.col("cumsum_revenue").cast("double").alias("cumsum_revenue"),
        pct(F.col("cumsum_revenue"), F.col("_total")).alias("cumsum_pct"),
    )


def pareto_revenue_share(scored: DataFrame, top: float = 0.2, key: str = "customer_id") -> DataFrame:
    """Share of revenue held by the top floor(top x n) customers by spend."""
    ordered = number_rows(
        scored.select(key, "monetary"),
        [F.col("monetary").desc(), F.col(key).asc()],
        rn="_pos",
    )
    n = ordered.rows
    k = int(n * top) if n else 0
    top_spend = F.when(F.col("_pos") <= k, F.col("monetary"))
    totals = ordered.df.agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("_total"), F.sum(top_spend).alias("_top")
    )
    return totals.select(
        F.col("customers").cast("bigint").alias("customers"),
        F.lit(k).cast("bigint").alias("top_customers"),
        F.when(F.lit(k) > 0, pct(F.col("_top"), F.col("_total"))).alias("revenue_pct"),
    )


def segment_top_states(scored: DataFrame, k: int = 3) -> DataFrame:
    """Top k states by customers within each named segment (ties by state)."""
    counts = (
        scored.where(F.col("Segment").isin(*NAMED_SEGMENTS) & F.col("customer_state").isNotNull())
        .groupBy("Segment", "customer_state")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    w = Window.partitionBy("Segment").orderBy(F.col("customer_count").desc(), F.col("customer_state").asc())
    return (
        counts.select("*", F.row_number().over(w).cast("int").alias("state_rank"))
        .where(F.col("state_rank") <= k)
        .select("Segment", "state_rank", "customer_state", F.col("customer_count").cast("bigint"))
        .orderBy("Segment", "state_rank")
    )


def segment_state_labels(scored: DataFrame, k: int = 3) -> DataFrame:
    """Per named segment, its top k states as one display line, e.g. 'AB(120), CD(80), EF(50)'."""
    top = segment_top_states(scored, k)
    entries = F.struct(F.col("state_rank"), F.format_string("%s(%d)", F.col("customer_state"), F.col("customer_count")).alias("t"))
    return (
        top.groupBy("Segment")
        .agg(F.sort_array(F.collect_list(entries)).alias("_e"))
        .select("Segment", F.array_join(F.transform("_e", lambda e: e["t"]), ", ").alias("top_states"))
        .orderBy("Segment")
    )


def segment_members(scored: DataFrame, segment: str = "At Risk") -> DataFrame:
    """The customers of one segment, for a campaign list."""
    cols = ["customer_id", "customer_state", "recency", "frequency", "monetary", "avg_rating", "R_score", "F_score", "M_score"]
    return cohort_slice(published_rows(scored), "Segment", segment).select(*cols)


# ---------------------------------------------------------------- jobs over a table folder


@dataclass
class RfmOutputs:
    results: DataFrame
    summary: DataFrame
    results_path: str
    summary_path: str


def write_rfm_outputs(scored: DataFrame, out_dir: str) -> RfmOutputs:
    """Write the customer results and the segment summary, shown as ``published.rfm_results`` and ``published.segment_summary``.

    The summary is also written as a CSV file.
    """
    base = os.path.join(out_dir, "rfm_results")
    results = publish(published_rows(scored), base, "published", "rfm_results")
    summary, summary_path = write_summary(scored, out_dir)
    return RfmOutputs(results, summary, current_run(scored.sparkSession, base), summary_path)


def write_summary(scored: DataFrame, out_dir: str) -> tuple[DataFrame, str]:
    """Publish the segment summary in place of the earlier one; returns its rows and the folder of its CSV file."""
    summary = publish(segment_summary(scored).coalesce(1), os.path.join(out_dir, "segment_summary"), "published", "segment_summary")
    return summary, csv_export(summary, os.path.join(out_dir, "segment_summary_csv"), single_file=True)


def rfm_segmentation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score and segment every buyer of delivered orders; write the results and the segment summary.

    Returns the written customer results table.
    """
    out_dir = out_dir or scratch_path(spark, "rfm")
    return write_rfm_outputs(scored_customers(spark, folder), out_dir).results


def _report(fn, needs_scores: bool = True):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        if needs_scores:
            return fn(scored_customers(spark, folder))
        shared_dir(spark)
        # Reports read the metrics several times; the order tables are read once.
        return fn(add_recency(customer_metrics(spark, folder).checkpoint()))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def segment_summary_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-segment summary of the RFM run, published in place of the earlier one."""
    return write_summary(scored_customers(spark, folder), out_dir or scratch_path(spark, "segment-summary"))[0]


segment_detail_job = _report(segment_detail)
segment_actions_job = _report(segment_actions)
rfm_control_totals_job = _report(rfm_control_totals)
rfm_metric_stats_job = _report(rfm_metric_stats, needs_scores=False)
cumulative_revenue_curve_job = _report(cumulative_revenue_curve, needs_scores=False)
pareto_revenue_share_job = _report(pareto_revenue_share, needs_scores=False)
segment_top_states_job = _report(segment_top_states)
segment_members_job = _report(segment_members)
segment_state_labels_job = _report(segment_state_labels)


def rfm_scores_equal_ties(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scoring where equal frequency or spend always gets an equal score."""
    t = Tables(spark, folder)
    scored = score(rfm_metrics(t.customer_orders, t.order_items, t.order_reviews), equal_ties=True)
    return scored.select(
        "customer_id", "recency", "frequency", F.col("monetary").cast("double").alias("monetary"),
        "R_score", "F_score", "M_score", "RFM_Score", "Segment",
    )


def rfm_segment_migration(
    spark: SparkSession, folder: str, first: str = "2022-12-01 00:00:00", second: str = "2023-06-01 00:00:00"
) -> DataFrame:
    """Customers per (segment at the first date, segment at the second date); 'None' if new."""
    # The two snapshots are independent Spark jobs; score them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        first_job = pool.submit(scored_customers, spark, folder, before=first)
        second_job = pool.submit(scored_customers, spark, folder, before=second)
        a = first_job.result().select("customer_id", F.col("Segment").alias("from_segment"))
        b = second_job.result().select("customer_id", F.col("Segment").alias("to_segment"))
    moved = b.join(a, "customer_id", "left").select(
        F.coalesce(F.col("from_segment"), F.lit("None")).alias("from_segment"), "to_segment"
    )
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")).orderBy(
        "from_segment", "to_segment"
    )


def person_metrics(orders: DataFrame, items: DataFrame, reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """RFM metrics per person (customer_unique_id), counting each order and child row once.

    Repeated export rows are removed, frequency counts distinct orders and
    spend sums each line once.  Orders are rolled up per account first (each
    order has one account), then accounts are mapped to persons, so the
    person lookup joins one row per account however busy it is.
    """
    person = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    delivered = (
        orders.where(F.col("order_status") == F.lit("delivered"))
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .dropDuplicates(["order_id"])
    )
    lines = (
        items.dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id")
        .agg(F.sum(line_value()).alias("order_value"))
    )
    ratings = (
        reviews.dropDuplicates(["order_id", "review_id"])
        .groupBy("order_id")
        .agg(F.sum(F.col("review_score").cast("bigint")).alias("score_sum"), F.count("review_score").alias("score_n"))
    )
    per_account = (
        delivered.join(lines, "order_id", "inner")
        .join(ratings, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(F.col("order_value").cast("decimal(28,2)")).alias("monetary"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("score_n").alias("score_n"),
        )
    )
    agg = per_account.join(person, "customer_id", "inner").groupBy("customer_unique_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
    )
    return agg.select(
        "customer_unique_id",
        "last_purchase",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0).cast("decimal(38,2)")).alias("monetary"),
        safe_ratio(F.col("score_sum"), F.col("score_n")).alias("avg_rating"),
    )


def rfm_segmentation_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """RFM segments of persons rather than accounts, without join inflation or repeated rows."""
    t = Tables(spark, folder)
    scored = score(person_metrics(t.customer_orders, t.order_items, t.order_reviews, t.customers), key="customer_unique_id")
    return scored.select(
        "customer_unique_id", "recency", "frequency", F.col("monetary").cast("double").alias("monetary"),
        "avg_rating", "R_score", "F_score", "M_score", "Segment",
    )


def delivered_transaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered line x review rows feeding the segmentation, and their distinct accounts."""
    t = Tables(spark, folder)
    fact = rfm_order_fact(t.customer_orders, t.order_items, t.order_reviews)
    return fact.agg(
        F.coalesce(F.sum(F.col("copies") * F.col("I") * F.col("R")), F.lit(0)).cast("bigint").alias("transactions"),
        F.countDistinct("customer_id").alias("customers"),
    )


def analysis_anchor_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The times recency is measured from: segmentation's (delivered, with lines, +1 day) and churn's (all orders)."""
    t = Tables(spark, folder)
    delivered_with_lines = t.customer_orders.where(F.col("order_status") == F.lit("delivered")).join(
        t.order_items.select("order_id"), "order_id", "left_semi"
    )
    rfm_anchor = latest_purchase(delivered_with_lines, plus_days=1).select(F.col("anchor").alias("rfm_anchor"))
    churn_anchor = latest_purchase(t.customer_orders).select(F.col("anchor").alias("churn_anchor"))
    return rfm_anchor.crossJoin(churn_anchor)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Written from the definitions with the literal fan-out join and plain window
# functions, as an independent statement of what the jobs above return.

RFM_RESULTS_SQL = """
WITH fact AS (
  SELECT o.customer_id, o.order_purchase_timestamp AS ts,
         CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS v,
         r.review_score AS s
  FROM customer_orders o
  JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN order_reviews r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered'
),
anchor AS (SELECT max(ts) + INTERVAL 1 DAY AS a FROM fact),
m AS (
  SELECT customer_id,
         CAST(floor((epoch_us((SELECT a FROM anchor)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
         count(*) AS frequency,
         coalesce(sum(v), 0) AS monetary,
         avg(s) AS avg_rating
  FROM fact GROUP BY customer_id
),
st AS (SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY customer_id),
ranked AS (
  SELECT m.*, st.customer_state, (SELECT count(*) FROM m) AS n,
         rank() OVER (ORDER BY recency) AS r_rank,
         row_number() OVER (ORDER BY frequency, customer_id) AS f_pos,
         row_number() OVER (ORDER BY monetary, customer_id) AS m_pos
  FROM m LEFT JOIN st USING (customer_id)
),
scored AS (
  SELECT *,
    CAST(6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS R_score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (f_pos - 1) + n - 2) // (n - 1)) END AS INTEGER) AS F_score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (m_pos - 1) + n - 2) // (n - 1)) END AS INTEGER) AS M_score
  FROM ranked
),
rfm AS (
  SELECT customer_id, customer_state, recency, frequency, monetary, avg_rating,
         R_score, F_score, M_score,
         CAST(R_score + F_score + M_score AS INTEGER) AS RFM_Score,
         (R_score + F_score + M_score) / 3.0 AS RFM_Score_Avg,
         CASE
           WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'Champions'
           WHEN R_score >= 4 AND F_score >= 3 AND M_score >= 3 THEN 'Loyal Customers'
           WHEN R_score >= 3 AND F_score >= 1 AND M_score >= 3 THEN 'Potential Loyalist'
           WHEN R_score >= 4 AND F_score <= 2 AND M_score <= 2 THEN 'New Customers'
           WHEN R_score <= 2 AND F_score >= 3 AND M_score >= 3 THEN 'At Risk'
           WHEN R_score <= 1 AND F_score <= 2 AND M_score <= 2 THEN 'Lost'
           ELSE 'Need Attention'
         END AS Segment
  FROM scored
)
"""

RFM_SEGMENTATION_SQL = RFM_RESULTS_SQL + """
SELECT customer_id, customer_state, recency, frequency, CAST(monetary AS DOUBLE) AS monetary, avg_rating,
       R_score, F_score, M_score, RFM_Score, RFM_Score_Avg, Segment
FROM rfm
"""

SEGMENT_SUMMARY_SQL = RFM_RESULTS_SQL + """
SELECT Segment,
       count(*) AS Customer_Count,
       round_even(avg(recency), 2) AS Avg_Recency,
       round_even(avg(frequency), 2) AS Avg_Frequency,
       round_even(CAST(sum(monetary) AS DOUBLE) / count(*), 2) AS Avg_Monetary,
       round_even(avg(avg_rating), 2) AS Avg_Rating,
       round_even(sum(RFM_Score) / count(*) / 3.0, 2) AS Avg_RFM_Score,
       round_even(count(*) * 100.0 / (SELECT count(*) FROM rfm), 2) AS Percentage,
       round_even(CAST(sum(monetary) AS DOUBLE) * 100.0 / CAST((SELECT sum(monetary) FROM rfm) AS DOUBLE), 2) AS Revenue_Share
FROM rfm GROUP BY Segment
"""

SEGMENT_DETAIL_SQL = RFM_RESULTS_SQL + """
SELECT Segment, count(*) AS customer_count,
       count(*) * 100.0 / (SELECT count(*) FROM rfm) AS customer_pct,
       CAST(sum(monetary) AS DOUBLE) AS total_revenue,
       CAST(sum(monetary) AS DOUBLE) * 100.0 / nullif(CAST((SELECT sum(monetary) FROM rfm) AS DOUBLE), 0) AS revenue_share_pct,
       CAST(sum(monetary) AS DOUBLE) / count(*) AS avg_value,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(avg_rating) AS avg_rating
FROM rfm WHERE Segment <> 'Need Attention' GROUP BY Segment
"""

SEGMENT_ACTIONS_SQL = RFM_RESULTS_SQL + """
SELECT Segment, count(*) AS customer_count,
       count(*) * 100.0 / (SELECT count(*) FROM rfm) AS customer_pct,
       CAST(sum(monetary) AS DOUBLE) AS total_revenue,
       CAST(sum(monetary) AS DOUBLE) * 100.0 / nullif(CAST((SELECT sum(monetary) FROM rfm) AS DOUBLE), 0) AS revenue_share_pct,
       CASE WHEN Segment = 'Champions' THEN CAST(sum(monetary) AS DOUBLE) / count(*) END AS avg_value,
       CASE WHEN Segment = 'Champions' THEN avg(avg_rating) END AS avg_rating,
       CASE WHEN Segment <> 'Champions' THEN avg(recency) END AS avg_recency,
       CASE Segment
         WHEN 'Champions' THEN 'Reward loyalty, exclusive offers, priority support'
         WHEN 'At Risk' THEN 'Win-back campaigns, special discounts, re-engagement'
         ELSE 'Reactivation campaigns, clear inventory offers' END AS action
FROM rfm WHERE Segment IN ('Champions', 'At Risk', 'Lost') GROUP BY Segment
"""

RFM_CONTROL_TOTALS_SQL = RFM_RESULTS_SQL + """
SELECT count(*) AS customers, count(DISTINCT Segment) AS segments,
       CAST(coalesce(sum(monetary), 0) AS DOUBLE) AS revenue
FROM rfm
"""

RFM_METRIC_STATS_SQL = RFM_RESULTS_SQL + """
SELECT 'recency' AS metric, avg(recency) AS mean_value, median(CAST(recency AS DOUBLE)) AS median_value,
       CAST(min(recency) AS DOUBLE) AS min_value, CAST(max(recency) AS DOUBLE) AS max_value, stddev_samp(recency) AS std_value FROM rfm
UNION ALL
SELECT 'frequency', avg(frequency), median(CAST(frequency AS DOUBLE)), CAST(min(frequency) AS DOUBLE),
       CAST(max(frequency) AS DOUBLE), stddev_samp(frequency) FROM rfm
UNION ALL
SELECT 'monetary', CAST(sum(monetary) AS DOUBLE) / count(*), median(CAST(monetary AS DOUBLE)), CAST(min(monetary) AS DOUBLE),
       CAST(max(monetary) AS DOUBLE), stddev_samp(CAST(monetary AS DOUBLE)) FROM rfm
"""

CUMULATIVE_REVENUE_CURVE_SQL = RFM_RESULTS_SQL + """
SELECT customer_id,
       row_number() OVER w AS revenue_rank,
       CAST(monetary AS DOUBLE) AS monetary,
       CAST(sum(monetary) OVER w AS DOUBLE) AS cumsum_revenue,
       CAST(sum(monetary) OVER w AS DOUBLE) * 100.0 / nullif(CAST((SELECT sum(monetary) FROM rfm) AS DOUBLE), 0) AS cumsum_pct
FROM rfm
WINDOW w AS (ORDER BY monetary DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PARETO_REVENUE_SHARE_SQL = RFM_RESULTS_SQL + """
, k AS (SELECT count(*) AS n, CAST(floor(count(*) * 0.2) AS BIGINT) AS top FROM rfm),
ordered AS (SELECT monetary, row_number() OVER (ORDER BY monetary DESC, customer_id) AS pos FROM rfm)
SELECT n AS customers, top AS top_customers,
       CASE WHEN top > 0 THEN CAST((SELECT sum(monetary) FROM ordered WHERE pos <= top) AS DOUBLE) * 100.0
            / nullif(CAST((SELECT sum(monetary) FROM rfm) AS DOUBLE), 0) END AS revenue_pct
FROM k
"""

SEGMENT_TOP_STATES_SQL = RFM_RESULTS_SQL + """
, counts AS (
  SELECT Segment, customer_state, count(*) AS customer_count FROM rfm
  WHERE Segment <> 'Need Attention' AND customer_state IS NOT NULL GROUP BY ALL
)
SELECT Segment, CAST(state_rank AS INTEGER) AS state_rank, customer_state, customer_count FROM (
  SELECT *, row_number() OVER (PARTITION BY Segment ORDER BY customer_count DESC, customer_state) AS state_rank FROM counts
) WHERE state_rank <= 3
"""

SEGMENT_MEMBERS_SQL = RFM_RESULTS_SQL + """
SELECT customer_id, customer_state, recency, frequency, CAST(monetary AS DOUBLE) AS monetary, avg_rating,
       R_score, F_score, M_score
FROM rfm WHERE Segment = 'At Risk'
"""

DELIVERED_TRANSACTION_COUNTS_SQL = """
SELECT count(*) AS transactions, count(DISTINCT o.customer_id) AS customers
FROM customer_orders o
JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN order_reviews r ON r.order_id = o.order_id
WHERE o.order_status = 'delivered'
"""

ANALYSIS_ANCHOR_DATES_SQL = """
SELECT (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY FROM customer_orders o
        WHERE order_status = 'delivered' AND EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)) AS rfm_anchor,
       (SELECT max(order_purchase_timestamp) FROM customer_orders) AS churn_anchor
"""

RFM_SCORES_EQUAL_TIES_SQL = (
    RFM_RESULTS_SQL.replace("row_number() OVER (ORDER BY frequency, customer_id) AS f_pos", "rank() OVER (ORDER BY frequency) AS f_pos")
    .replace("row_number() OVER (ORDER BY monetary, customer_id) AS m_pos", "rank() OVER (ORDER BY monetary) AS m_pos")
    + """
SELECT customer_id, recency, frequency, CAST(monetary AS DOUBLE) AS monetary, R_score, F_score, M_score, RFM_Score, Segment FROM rfm
"""
)


def _snapshot_sql(before: str) -> str:
    return RFM_RESULTS_SQL.replace(
        "FROM customer_orders o\n",
        f"FROM (SELECT * FROM customer_orders WHERE order_purchase_timestamp < TIMESTAMP '{before}') o\n",
    ) + "SELECT customer_id, Segment FROM rfm"


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH a AS ({_snapshot_sql("2022-12-01 00:00:00")}),
b AS ({_snapshot_sql("2023-06-01 00:00:00")})
SELECT coalesce(a.Segment, 'None') AS from_segment, b.Segment AS to_segment, count(*) AS customers
FROM b LEFT JOIN a USING (customer_id) GROUP BY ALL
"""

RFM_SEGMENTATION_BY_PERSON_SQL = (
    """
WITH person AS (SELECT customer_id, min(customer_unique_id) AS pid FROM customers GROUP BY customer_id),
o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM customer_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT DISTINCT * FROM order_reviews),
ov AS (SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS v FROM i GROUP BY order_id),
orv AS (SELECT order_id, sum(review_score) AS ss, count(review_score) AS sn FROM r GROUP BY order_id),
po AS (SELECT o.*, person.pid, ov.v, orv.ss, orv.sn FROM o JOIN ov USING (order_id) JOIN person USING (customer_id) LEFT JOIN orv USING (order_id)),
anchor AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS a FROM po),
m AS (
  SELECT pid AS customer_id,
         CAST(floor((epoch_us((SELECT a FROM anchor)) - epoch_us(max(order_purchase_timestamp))) / 86400000000.0) AS BIGINT) AS recency,
         count(*) AS frequency, coalesce(sum(v), 0) AS monetary, sum(ss) / nullif(sum(sn), 0) AS avg_rating
  FROM po GROUP BY pid
),
st AS (SELECT NULL::VARCHAR AS customer_id, NULL::VARCHAR AS customer_state WHERE false),
"""
    + RFM_RESULTS_SQL.split("st AS (SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY customer_id),\n", 1)[1]
    + """
SELECT customer_id AS customer_unique_id, recency, frequency, CAST(monetary AS DOUBLE) AS monetary, avg_rating,
       R_score, F_score, M_score, Segment FROM rfm
"""
)

SEGMENT_STATE_LABELS_SQL = SEGMENT_TOP_STATES_SQL.replace(
    "SELECT Segment, CAST(state_rank AS INTEGER) AS state_rank, customer_state, customer_count FROM (",
    "SELECT Segment, string_agg(customer_state || '(' || customer_count || ')', ', ' ORDER BY state_rank) AS top_states FROM (",
).replace(") WHERE state_rank <= 3", ") WHERE state_rank <= 3 GROUP BY Segment")
