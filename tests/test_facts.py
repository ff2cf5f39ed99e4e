"""Fan-out weighting: hand-sized orders give the figures of the literal joins."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.operators.facts import add_recency
from shoplens.plans import churn, profiling, rfm
from shoplens.sources.tables import SCHEMAS

ORDER = ("o1", "c1", "delivered", datetime(2023, 3, 1, 10, 0), None, None, datetime(2023, 3, 5, 9, 0), datetime(2023, 3, 20))


def _tables(spark, orders, items=(), payments=(), reviews=(), customers=()):
    def df(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return (
        df("customer_orders", orders),
        df("order_items", items),
        df("order_payments", payments),
        df("order_reviews", reviews),
        df("customers", customers),
    )


@pytest.fixture()
def fanout(spark):
    items = [("o1", 1, "p1", "s1", None, 10.0, 1.0), ("o1", 2, "p2", "s1", None, 20.0, 2.0)]
    payments = [("o1", 1, "credit_card", 1, 30.0), ("o1", 2, "voucher", 1, 3.0)]
    reviews = [("r1", "o1", 5, None, None, datetime(2023, 3, 6), datetime(2023, 3, 7)),
               ("r2", "o1", 3, None, None, datetime(2023, 3, 6), datetime(2023, 3, 7))]
    customers = [("c1", "u1", 1000, "city", "AA")]
    return _tables(spark, [ORDER], items, payments, reviews, customers)


def test_line_value_stats_count_each_line_once(fanout):
    orders, items, _, _, customers = fanout
    row = profiling.line_value_stats(profiling.delivered_lines(orders, items, customers)).collect()[0]
    assert (row["total_value"], row["mean_value"]) == (33.0, 16.5)


def test_rfm_fact_multiplies_lines_by_reviews(fanout):
    orders, items, _, reviews, customers = fanout
    m = add_recency(rfm.rfm_metrics(orders, items, reviews, customers)).collect()[0]
    assert (m["recency"], m["frequency"], float(m["monetary"]), m["avg_rating"]) == (1, 4, 66.0, 4.0)


def test_churn_fact_multiplies_all_children(fanout):
    orders, items, payments, reviews, _ = fanout
    f = churn.churn_features(orders, items, payments, reviews).collect()[0]
    assert (f["recency_days"], f["frequency"], f["monetary_value"], f["avg_payment_value"]) == (0, 1, 132.0, 16.5)
    assert f["avg_review_score"] == 4.0
    flat = churn.churn_features(orders, items, payments, reviews, fanout=False).collect()[0]
    assert (flat["monetary_value"], flat["avg_payment_value"]) == (33.0, 16.5)


def test_bare_canceled_order(spark):
    bare = ("o2", "c2", "canceled", datetime(2023, 3, 1), None, None, None, datetime(2023, 3, 20))
    orders, items, payments, reviews, customers = _tables(spark, [bare])
    assert rfm.rfm_metrics(orders, items, reviews, customers).count() == 0
    f = churn.churn_features(orders, items, payments, reviews).collect()[0]
    assert (f["monetary_value"], f["avg_delivery_delay"]) == (0.0, 0.0)
    assert (f["avg_review_score"], f["avg_payment_value"], f["avg_installments"]) == (None, None, None)


def test_repeated_order_rows_multiply_like_the_join(spark, fanout):
    orders, items, payments, reviews, customers = fanout
    doubled = orders.unionAll(orders)
    f = churn.churn_features(doubled, items, payments, reviews).collect()[0]
    assert (f["frequency"], f["monetary_value"]) == (1, 264.0)
    m = rfm.rfm_metrics(doubled, items, reviews, customers).collect()[0]
    assert (m["frequency"], float(m["monetary"])) == (8, 132.0)
    assert m["frequency"] == doubled.join(items, "order_id").join(reviews, "order_id", "left").where(F.col("order_status") == "delivered").count()
