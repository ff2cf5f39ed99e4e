"""Profile, quality and KPI reports equal the reference SQL; dirty rows are counted the stated way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from shoplens.plans import customers, profiling

P = profiling
JOBS = [
    (P.table_shapes_job, P.TABLE_SHAPES_SQL),
    (P.duplicate_key_check, P.DUPLICATE_KEY_CHECK_SQL),
    (P.domain_rule_check, P.DOMAIN_RULE_CHECK_SQL),
    (P.order_status_metrics, P.ORDER_STATUS_METRICS_SQL),
    (P.items_per_order, P.ITEMS_PER_ORDER_SQL),
    (P.customer_cardinalities, P.CUSTOMER_CARDINALITIES_SQL),
    (P.repeat_purchase_rate, P.REPEAT_PURCHASE_RATE_SQL),
    (P.purchase_date_range, P.PURCHASE_DATE_RANGE_SQL),
    (P.product_cardinalities, P.PRODUCT_CARDINALITIES_SQL),
    (P.review_score_stats, P.REVIEW_SCORE_STATS_SQL),
    (P.rating_distribution, P.RATING_DISTRIBUTION_SQL),
    (P.payment_type_mix, P.PAYMENT_TYPE_MIX_SQL),
    (P.top_customer_states, P.TOP_CUSTOMER_STATES_SQL),
    (P.top_categories_by_price, P.TOP_CATEGORIES_BY_PRICE_SQL),
    (P.top_installment_counts, P.TOP_INSTALLMENT_COUNTS_SQL),
    (P.top_items_by_price, P.TOP_ITEMS_BY_PRICE_SQL),
    (P.delivered_line_value_stats, P.DELIVERED_LINE_VALUE_STATS_SQL),
    (P.order_value_stats, P.ORDER_VALUE_STATS_SQL),
    (P.monthly_sales_trend, P.MONTHLY_SALES_TREND_SQL),
    (P.exploratory_kpi_report, P.EXPLORATORY_KPI_REPORT_SQL),
    (customers.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (customers.monthly_cohort_retention, customers.MONTHLY_COHORT_RETENTION_SQL),
    (customers.delivery_delay_by_state, customers.DELIVERY_DELAY_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_missing_values_only_lists_columns_with_nulls(spark):
    # made-up rows: 'NA' and spaces are values, not missing
    df = spark.createDataFrame([("a", None, "NA"), ("b", None, " "), ("c", 1, None)], "k string, x int, t string")
    got = {(r["column_name"], r["null_count"], round(r["null_pct"], 4)) for r in P.missing_values(df, "t").collect()}
    assert got == {("x", 2, 66.6667), ("t", 1, 33.3333)}


def test_dirty_prices_and_keys(spark):
    # made-up dirty export rows: a non-numeric price and a repeated key
    raw = spark.createDataFrame([("1", "5"), ("1", "abc"), ("2", "0")], "k string, price string")
    typed = raw.select("k", F.col("price").try_cast("double").alias("price"), F.lit(1.0).alias("freight_value"))
    assert typed.where("price IS NULL").count() == 1
    checks = {r["check_name"]: r["violations"] for r in P.domain_checks(typed, spark.createDataFrame([(3,)], "review_score int")).collect()}
    assert checks["price_positive"] == 2
    assert P.duplicate_keys(raw, "k").collect()[0]["duplicates"] == 1


def test_null_state_stays_in_the_denominator(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "customer_state string")
    got = {(r["customer_state"], r["pct"]) for r in P.top_states(df).collect()}
    assert got == {("A", 50.0), ("B", 25.0)}


def test_kpi_text_formats(spark):
    kpis = spark.createDataFrame(
        [("Total Revenue (R$)", 1234567.891), ("Total Orders", 12345.0), ("Repeat Purchase Rate (%)", 8.5149), ("Average Review Score", None)],
        "Metric string, Value double",
    )
    got = {r["Metric"]: r["Value"] for r in P.kpi_summary_text(kpis).collect()}
    assert got == {
        "Total Revenue (R$)": "1,234,567.89",
        "Total Orders": "12,345",
        "Repeat Purchase Rate (%)": "8.51",
        "Average Review Score": "nan",
    }
