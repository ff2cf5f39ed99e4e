"""Behaviour features against reference SQL, and one account worked out by hand."""

from __future__ import annotations

from datetime import datetime

from oracle import assert_same, duck

from shoplens.plans import behaviour
from shoplens.sources.tables import SCHEMAS


def test_features_match_reference_sql(spark, folder):
    assert_same(behaviour.customer_behaviour_features(spark, folder), duck(folder), behaviour.CUSTOMER_BEHAVIOUR_FEATURES_SQL)


def test_one_account_by_hand(spark):
    """Three orders of one account: a late one in winter, a canceled one on a Sunday, and the latest of all."""
    orders = [
        ("o1", "c", "delivered", datetime(2022, 2, 1), None, None, datetime(2022, 2, 20), datetime(2022, 2, 19)),
        ("o2", "c", "canceled", datetime(2022, 7, 3), None, None, None, datetime(2022, 7, 30)),
        ("o3", "c", "delivered", datetime(2022, 12, 28), None, None, datetime(2022, 12, 30), datetime(2022, 12, 30)),
        ("o4", "other", "created", datetime(2022, 12, 28), None, None, None, datetime(2022, 12, 30)),
    ]
    lines = [("o1", 1, "p1", "s1", None, 10.0, 1.0), ("o2", 1, "p2", "s1", None, 5.0, 0.5), ("o3", 1, "p1", "s2", None, 20.0, 2.0),
             ("o3", 2, "p2", "s1", None, None, 2.0), ("o3", 3, "unknown", "s1", None, 1.0, 0.0)]
    payments = [("o1", 1, "voucher", 1, 11.0), ("o3", 1, "credit_card", 3, 33.0)]
    products = [("p1", "toys", *[None] * 7), ("p2", "books", *[None] * 7)]
    tables = [
        spark.createDataFrame(rows + rows[:1], SCHEMAS[name]) if name != "products" else spark.createDataFrame(rows, SCHEMAS[name])
        for name, rows in (("customer_orders", orders), ("order_items", lines), ("order_payments", payments), ("products", products))
    ]
    found = {r.customer_id: r.asDict() for r in behaviour.behaviour_features(*tables).collect()}
    assert found["c"] == {
        "customer_id": "c", "account_age_days": 330, "mean_gap_days": 165.0, "orders_recent": 2, "orders_prior": 1,
        "spend_recent": 28.5, "spend_prior": 11.0, "orders_q1": 1, "orders_q2": 0, "orders_q3": 1, "orders_q4": 1,
        "weekend_orders": 1, "canceled_orders": 1, "late_orders": 1, "lines": 5, "products": 3, "sellers": 2, "categories": 2,
        "top_category": "books", "voucher_share": 0.25,
    }
    assert found["other"]["lines"] == 0 and found["other"]["top_category"] is None and found["other"]["voucher_share"] is None
