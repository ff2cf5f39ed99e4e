"""Approximate dashboards stay within their error allowances against brute-force exact answers."""

from __future__ import annotations

import math

from oracle import duck
from shoplens.plans import approx

LINES_SQL = """
SELECT CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS v
FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND i.price IS NOT NULL AND i.freight_value IS NOT NULL
"""


def _positions(sorted_values, value):
    first = next(i for i, v in enumerate(sorted_values, 1) if v == value)
    last = max(i for i, v in enumerate(sorted_values, 1) if v == value)
    return first, last


def test_distinct_persons_within_five_percent(spark, folder):
    exact = dict(duck(folder).sql(
        "SELECT customer_state, count(DISTINCT customer_unique_id) FROM customers GROUP BY customer_state"
    ).fetchall())
    for r in approx.approx_distinct_buyers_by_state(spark, folder).collect():
        assert abs(r["approx_persons"] - exact[r["customer_state"]]) <= 0.05 * exact[r["customer_state"]]


def test_line_value_quantiles_within_rank_allowance(spark, folder):
    values = sorted(float(v) for (v,) in duck(folder).sql(LINES_SQL).fetchall())
    n = len(values)
    for r in approx.approx_line_value_quantiles(spark, folder).collect():
        first, last = _positions(values, r["value"])
        allowed = 0.01 * n + 1
        assert first - allowed <= r["q"] * n <= last + allowed


def test_median_delivery_days_within_rank_allowance(spark, folder):
    rows = duck(folder).sql("""
        WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
        st AS (SELECT customer_id, min(customer_state) AS s FROM customers GROUP BY customer_id)
        SELECT st.s, CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT)
        FROM o LEFT JOIN st USING (customer_id)
    """).fetchall()
    by_state: dict = {}
    for s, d in rows:
        by_state.setdefault(s, []).append(d)
    for r in approx.approx_delivery_days_median(spark, folder).collect():
        days = sorted(by_state[r["customer_state"]])
        assert r["orders"] == len(days)
        first, last = _positions(days, r["approx_median_days"])
        allowed = 0.01 * len(days) + 1
        assert first - allowed <= 0.5 * len(days) <= last + allowed


def test_top_products_bounds(spark, folder):
    counts = dict(duck(folder).sql("SELECT product_id, count(*) FROM order_items GROUP BY product_id").fetchall())
    n = sum(counts.values())
    got = {r["product_id"]: r["approx_lines"] for r in approx.approx_top_products_by_lines(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())
    assert not math.isnan(n)
