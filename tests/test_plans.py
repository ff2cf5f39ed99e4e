"""Physical plans: no Python in the hot path, filters and columns pushed into the scans."""

from __future__ import annotations

import pytest

from shoplens.plans import churn, profiling, rfm


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, f: rfm.scored_customers(s, f),
        lambda s, f: churn.features_from(s, f),
        lambda s, f: profiling.kpi_summary(profiling.Tables(s, f)),
        lambda s, f: profiling.top_categories_by_price(s, f),
    ],
)
def test_no_python_evaluation(spark, tiny, build):
    plan = _plan(build(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_status_filter_and_columns_reach_the_scan(spark, tiny):
    plan = _plan(profiling.monthly_sales_trend(spark, tiny))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string,order_purchase_timestamp" in plan
    assert "ReadSchema: struct<order_id:string,price:double,freight_value:double>" in plan


def _windows_fed_by_one_partition(plan: str) -> list[str]:
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = next((x for x in lines[i + 1:] if "Exchange" in x), "")
            if "SinglePartition" in below:
                bad.append(line.strip()[:120])
    return bad


@pytest.mark.parametrize(
    "build",
    [
        lambda s, f: rfm.scored_customers(s, f),
        lambda s, f: rfm.cumulative_revenue_curve_job(s, f),
        lambda s, f: rfm.rfm_metric_stats_job(s, f),
    ],
)
def test_no_window_over_customers_in_one_partition(spark, tiny, build):
    assert _windows_fed_by_one_partition(_plan(build(spark, tiny))) == []


def test_repeated_orders_collapse_before_the_shuffle(spark):
    from shoplens.operators.facts import distinct_orders
    from shoplens.sources.tables import SCHEMAS

    # made-up export where one order is copied over and over
    rows = [("hot", "c1", "delivered", None, None, None, None, None)] * 50 + [
        (f"o{i}", "c2", "delivered", None, None, None, None, None) for i in range(10)
    ]
    orders = spark.createDataFrame(rows, SCHEMAS["customer_orders"])
    plan = _plan(distinct_orders(orders))
    partial = plan.find("partial_count")
    exchange = plan.find("Exchange hashpartitioning")
    assert partial > exchange > 0  # the partial count sits below (after, in the text) the exchange
    got = {r["order_id"]: r["copies"] for r in distinct_orders(orders).collect()}
    assert got["hot"] == 50 and len(got) == 11
