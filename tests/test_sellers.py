"""Seller report against reference SQL, and on a case worked out by hand."""

from __future__ import annotations

import os
from datetime import datetime

from oracle import assert_same, duck
from shoplens.plans import sellers
from shoplens.sources.tables import SCHEMAS


def test_matches_reference_sql(spark, folder):
    assert_same(sellers.seller_performance(spark, folder), duck(folder), sellers.SELLER_PERFORMANCE_SQL)


def test_order_with_two_sellers(spark, scratch):
    # made-up orders: o1 has lines of sellers a and b, o2 is cancelled
    early, late = datetime(2023, 1, 1), datetime(2023, 1, 5)
    tables = {
        "sellers": [("a", 1, "x", "AA"), ("b", 2, "y", "BB"), ("idle", 3, "z", "CC")],
        "customer_orders": [("o1", "c1", "delivered", early, early, late, late, late), ("o2", "c2", "canceled", early, early, None, None, late)],
        "order_items": [
            ("o1", 1, "p", "a", early, 10.0, 1.0), ("o1", 2, "p", "a", late, 10.0, None), ("o1", 3, "p", "b", early, 5.0, 0.5),
            ("o1", 3, "p", "b", early, 5.0, 0.5), ("o2", 1, "p", "b", early, 99.0, 1.0),
        ],
        "order_reviews": [("r1", "o1", 5, None, None, early, early), ("r2", "o1", 2, None, None, early, early), ("r3", "o2", None, None, None, early, early)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = sorted(tuple(r) for r in sellers.seller_performance(spark, scratch).collect())
    assert found == [("a", "AA", 1, 2, 11.0, 1, 3.5), ("b", "BB", 2, 2, 5.5, 1, 3.5), ("idle", "CC", 0, 0, 0.0, 0, None)]
