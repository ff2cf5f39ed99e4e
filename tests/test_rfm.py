"""RFM segmentation and every segment report equal the reference SQL over the literal joins."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from shoplens.plans import rfm


@pytest.fixture(scope="module")
def scored_by_folder(spark):
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = rfm.scored_customers(spark, folder)
        return cache[folder]

    return get


REPORTS = [
    (rfm.published_rows, rfm.RFM_SEGMENTATION_SQL),
    (rfm.segment_summary, rfm.SEGMENT_SUMMARY_SQL),
    (rfm.segment_detail, rfm.SEGMENT_DETAIL_SQL),
    (rfm.segment_actions, rfm.SEGMENT_ACTIONS_SQL),
    (rfm.rfm_control_totals, rfm.RFM_CONTROL_TOTALS_SQL),
    (rfm.rfm_metric_stats, rfm.RFM_METRIC_STATS_SQL),
    (rfm.cumulative_revenue_curve, rfm.CUMULATIVE_REVENUE_CURVE_SQL),
    (rfm.pareto_revenue_share, rfm.PARETO_REVENUE_SHARE_SQL),
    (rfm.segment_top_states, rfm.SEGMENT_TOP_STATES_SQL),
    (rfm.segment_members, rfm.SEGMENT_MEMBERS_SQL),
    (rfm.segment_state_labels, rfm.SEGMENT_STATE_LABELS_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_reports_match_sql(spark, folder, scored_by_folder, report, sql):
    assert_same(report(scored_by_folder(folder)), duck(folder), sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (rfm.delivered_transaction_counts, rfm.DELIVERED_TRANSACTION_COUNTS_SQL),
        (rfm.analysis_anchor_dates, rfm.ANALYSIS_ANCHOR_DATES_SQL),
        (rfm.rfm_scores_equal_ties, rfm.RFM_SCORES_EQUAL_TIES_SQL),
        (rfm.rfm_segment_migration, rfm.RFM_SEGMENT_MIGRATION_SQL),
        (rfm.rfm_segmentation_by_person, rfm.RFM_SEGMENTATION_BY_PERSON_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_jobs_match_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_segmentation_writes_results_and_summary(spark, tiny, scratch):
    out = rfm.write_rfm_outputs(rfm.scored_customers(spark, tiny), scratch)
    assert out.results.count() == spark.read.parquet(out.results_path).count()
    summary = out.summary.collect()
    assert {r["Segment"] for r in summary} <= set(rfm.SEGMENTS)
    assert abs(sum(r["Percentage"] for r in summary) - 100) < 0.1


def test_pareto_on_small_inputs(spark):
    from pyspark.sql import functions as F

    spends = spark.createDataFrame([(f"c{i:02d}", i) for i in range(1, 11)], "customer_id string, m int").select(
        "customer_id", F.col("m").cast("decimal(38,2)").alias("monetary")
    )
    row = rfm.pareto_revenue_share(spends).collect()[0]
    assert (row["customers"], row["top_customers"]) == (10, 2)
    assert round(row["revenue_pct"], 2) == 34.55
    few = rfm.pareto_revenue_share(spends.limit(4)).collect()[0]
    assert few["top_customers"] == 0 and few["revenue_pct"] is None


def test_all_equal_recency_scores_five(spark):
    from datetime import datetime

    from shoplens.sources.tables import SCHEMAS

    orders = spark.createDataFrame(
        [(f"o{i}", f"c{i}", "delivered", datetime(2023, 1, 1), None, None, None, datetime(2023, 1, 20)) for i in range(6)],
        SCHEMAS["customer_orders"],
    )
    items = spark.createDataFrame([(f"o{i}", 1, "p", "s", None, 10.0 + i, 1.0) for i in range(6)], SCHEMAS["order_items"])
    reviews = spark.createDataFrame([], SCHEMAS["order_reviews"])
    scored = rfm.score(rfm.rfm_metrics(orders, items, reviews))
    assert {r["R_score"] for r in scored.collect()} == {5}


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    key = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rfm.published_rows(rfm.scored_customers(spark, sf001)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rfm.published_rows(rfm.scored_customers(spark, sf001)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", key)
    assert sorted(few) == sorted(many)
