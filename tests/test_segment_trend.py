"""Every snapshot of the trend equals a segmentation of its own."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.plans import rfm, segment_trend
from shoplens.sources.tables import Tables


@pytest.fixture(scope="module")
def trend(spark, sf001):
    return segment_trend.rfm_segment_trend(spark, sf001).collect()


def test_snapshots_are_all_quarter_starts_within_the_orders(spark, sf001, trend):
    first, last = Tables(spark, sf001).customer_orders.agg(
        F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")
    ).first()
    days = [datetime.datetime(y, m, 1) for y in range(first.year, last.year + 1) for m in (1, 4, 7, 10)]
    assert sorted({r.snapshot_date for r in trend}) == [d.date() for d in days if first < d <= last]


@pytest.mark.parametrize("date", ["2021-04-01", "2022-07-01", "2023-10-01"])
def test_snapshot_equals_a_segmentation_of_its_own(spark, sf001, trend, date):
    scored = rfm.scored_customers(spark, sf001, before=f"{date} 00:00:00")
    alone = scored.groupBy("Segment").agg(F.count("*").alias("n"), F.sum("monetary").cast("double").alias("spent")).collect()
    customers, revenue = sum(r.n for r in alone), sum(r.spent for r in alone)
    found = {r.Segment: r for r in trend if str(r.snapshot_date) == date}
    assert set(found) == {r.Segment for r in alone}
    for r in alone:
        row = found[r.Segment]
        assert (row.customers, row.revenue) == (r.n, pytest.approx(r.spent))
        assert row.customer_pct == pytest.approx(100 * r.n / customers)
        assert row.revenue_share_pct == pytest.approx(100 * r.spent / revenue)


def test_later_orders_change_no_earlier_snapshot(spark, sf001, trend):
    t = Tables(spark, sf001)
    early = t.customer_orders.where("order_purchase_timestamp < timestamp_ntz'2022-08-15 00:00:00'")
    found = segment_trend.segment_trend(early, t.order_items, t.order_reviews).collect()
    assert found == [r for r in trend if r.snapshot_date <= datetime.date(2022, 7, 1)]


def test_no_orders(spark, sf001):
    t = Tables(spark, sf001)
    assert segment_trend.segment_trend(t.customer_orders.limit(0), t.order_items, t.order_reviews).count() == 0
