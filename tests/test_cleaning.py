"""Clean tables against reference SQL and on made-up odd rows."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from shoplens.plans import cleaning
from shoplens.sources.tables import TABLE_NAMES, Tables


def test_counts_match_reference_sql(spark, folder):
    counts = cleaning.clean_marketplace_tables(spark, folder)
    assert_same(counts, duck(folder), cleaning.CLEAN_MARKETPLACE_TABLES_SQL)
    for r in counts.collect():
        assert r.source_rows == r.repeated_rows + r.quarantined_rows + r.clean_rows


def test_cleaning_twice_changes_nothing(spark, tiny):
    first = {r.table_name: r.clean_rows for r in cleaning.clean_marketplace_tables(spark, tiny).collect()}
    before = {name: Tables(spark, "catalog:clean").get(name).collect() for name in TABLE_NAMES}
    again = {r.table_name: r for r in cleaning.clean_marketplace_tables(spark, "catalog:clean").collect()}
    assert {name: (r.source_rows, r.clean_rows) for name, r in again.items()} == {name: (n, n) for name, n in first.items()}
    for name, rows in before.items():
        assert sorted(map(repr, rows)) == sorted(map(repr, Tables(spark, "catalog:clean").get(name).collect()))


@pytest.mark.parametrize("text, plain", [
    ("  São  PAULO\t", "sao paulo"), ("Açaí", "acai"), ("Açaí", "acai"), ("a  b\n", "a b"),
    ("", ""), (" ", ""), (None, None), ("Việt Nam", "viet nam"), ("straße 1", "straße 1"),
])
def test_plain_text(spark, text, plain):
    row = spark.createDataFrame([(text,)], "t string").select(cleaning.plain_text("t").alias("t"))
    assert row.first().t == plain and row.select(cleaning.plain_text("t")).first()[0] == plain


def test_rows_that_break_rules_keep_their_reason(spark, tmp_path):
    lines = [("o", i, "p", "s", None, price, freight) for i, (price, freight) in enumerate([(1.0, 0.0), (0.0, 1.0), (None, 1.0), (2.0, -1.0), (2.0, None)])]
    items = spark.createDataFrame(lines * 2, "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp, price double, freight_value double")
    count = cleaning.clean_tables({"order_items": items}, str(tmp_path), "clean_test").first()
    assert tuple(count) == ("order_items", 10, 5, 4, 1)
    aside = spark.table("clean_test.order_items_quarantine").groupBy("reason").agg(F.count("*")).collect()
    assert dict(map(tuple, aside)) == {"price": 2, "freight": 2}
