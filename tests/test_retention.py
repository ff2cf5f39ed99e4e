"""Retention economics on hand-made scored accounts."""

from __future__ import annotations

import pytest

from shoplens.plans import retention

SCHEMA = "customer_id string, recency_days bigint, frequency bigint, monetary_value double, avg_review_score double, churn_probability double"


@pytest.fixture()
def scored(spark):
    rows = [
        ("a", 250, 1, 400.0, 2.0, 0.9),  # High, inactive long enough for win-back
        ("b", 30, 3, 350.0, 4.5, 0.5),  # Medium
        ("c", 10, 5, 250.0, 5.0, 0.1),  # Low
        ("d", 5, 1, 0.0, None, 0.0),  # no band, no tier
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_scenarios_and_uplift(scored):
    rows = retention.retention_scenarios(scored).collect()
    assert [(r["retention_rate"], r["recovered_revenue"], r["growth_pct"]) for r in rows] == [(10, 40.0, 4.0), (20, 80.0, 8.0), (30, 120.0, 12.0)]
    up = retention.rating_uplift_roi(scored).collect()[0]
    assert (up["recovery"], up["new_total"], round(up["roi_pct"], 6)) == (60.0, 1060.0, 0.06)


def test_revenue_at_risk_and_campaigns(scored):
    r = retention.revenue_at_risk(scored).collect()[0]
    assert (r["total_revenue"], r["high_risk_revenue"], r["medium_risk_revenue"]) == (1000.0, 400.0, 350.0)
    c = {x["campaign"]: (x["audience"], x["low_potential"], x["high_potential"]) for x in retention.campaign_sizing(scored).collect()}
    assert c["service_quality"] == (1, 60.0, 80.0)
    assert c["loyalty"] == (1, 35.0, pytest.approx(52.5))
    assert c["win_back"] == (1, 20.0, 40.0)


def test_winback_is_strictly_above_200_days(spark):
    df = spark.createDataFrame([("a", 200, 1, 10.0, 3.0, 0.68), ("b", 201, 1, 20.0, 3.0, 0.68)], SCHEMA)
    row = retention.winback_audience(df).collect()[0]
    assert (row["customers"], row["revenue"]) == (1, 20.0)


def test_spend_tiers_round_before_the_rate(spark):
    rows = [("a", 1, 1, 150.0, 4.0, 0.456)]
    df = spark.createDataFrame(rows, SCHEMA)
    tiers = {r["spending_segment"]: r for r in retention.churn_by_spend(df).collect()}
    assert len(tiers) == 3 and tiers["Low Value"]["Customer_Count"] == 0 and tiers["Low Value"]["Avg_Churn_Probability"] is None
    assert tiers["Medium Value"]["Churn_Rate_pct"] == 46.0
    rates = {r["spending_segment"]: r["churn_pct"] for r in retention.spend_churn_rates(df).collect()}
    assert rates == {"Medium Value": pytest.approx(45.6)}


def test_report_and_rating_gap(scored):
    gap = retention.rating_gap(scored).collect()[0]
    assert (gap["low_rating"], gap["high_rating"], gap["rating_diff"], gap["rating_ratio"]) == (5.0, 2.0, 3.0, 2.5)
    report = retention.retention_report(scored)
    assert {r["section"] for r in report.select("section").distinct().collect()} >= {"spend_tier", "risk_band", "campaign"}
