"""The monthly run publishes four results together, and keeps the earlier ones when it fails."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.plans import churn, refresh, rfm
from shoplens.sources.runs import publish_together
from shoplens.sources.tables import SCHEMAS


def even_odds(features):
    return features.withColumn("churn_probability", F.lit(0.5))


def small_shop(spark, folder: str, orders: int, status: str = "delivered") -> str:
    """Made-up tables with one line for each order."""
    day, rows = datetime.datetime(2023, 1, 1), {name: [] for name in SCHEMAS}
    for i in range(orders):
        rows["customers"].append((f"c{i}", f"p{i}", 1000, "city", "AB"))
        rows["customer_orders"].append((f"o{i}", f"c{i}", status, day + datetime.timedelta(days=i), None, None, None, day))
        rows["order_items"].append((f"o{i}", 1, "product", "seller", day, 10.0 * (i + 1), 0.5))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_results_follow_the_tables_and_replace_earlier_ones(spark, tiny, tmp_path):
    names = {"namespace": "refresh_test", "loaded": "refresh_loaded"}
    totals = {r.table_name: (r.row_count, r.control_total) for r in refresh.monthly_refresh(spark, tiny, even_odds, **names).collect()}
    scored, features = rfm.scored_customers(spark, tiny), churn.features_from(spark, tiny)
    spent = scored.agg(F.sum("monetary").cast("double")).first()[0]
    accounts, value = features.agg(F.count("*"), F.sum("monetary_value")).first()
    assert totals["rfm_analysis_results"] == (scored.count(), pytest.approx(spent))
    assert totals["segment_summary"][1] == scored.count()
    assert totals["customer_churn_features"] == totals["customer_churn_analysis"] == (accounts, pytest.approx(value))

    small = refresh.monthly_refresh(spark, small_shop(spark, f"{tmp_path}/a", 5), even_odds, **names).collect()
    assert [(r.row_count, r.control_total) for r in small][:3:2] == [(5, 152.5)] * 2
    # Without a delivered order there are no segments; the tables are then empty, not as they were.
    none = refresh.monthly_refresh(spark, small_shop(spark, f"{tmp_path}/b", 4, "created"), even_odds, **names).collect()
    assert [r.row_count for r in none] == [0, 0, 4, 4] and none[0].control_total == 0


def test_stopped_run_leaves_all_earlier_results(spark, tmp_path):
    def results(value: int, broken: str | None = None):
        rows = {name: spark.range(value).select(F.lit(value).alias("value")) for name in ("first", "second", "third")}
        if broken:
            rows[broken] = rows[broken].select(F.raise_error(F.lit("stopped")).cast("int").alias("value"))
        return rows

    def shown():
        return [{r.value for r in spark.table(f"together_test.{name}").collect()} for name in ("first", "second", "third")]

    publish_together(results(3), str(tmp_path), "together_test")
    with pytest.raises(Exception, match="stopped"):
        publish_together(results(4, "third"), str(tmp_path), "together_test")
    assert shown() == [{3}] * 3
    publish_together(results(5), str(tmp_path), "together_test")
    assert shown() == [{5}] * 3


def test_nothing_is_published_when_a_table_is_missing(spark, tmp_path):
    with pytest.raises(RuntimeError, match="customers"):
        refresh.monthly_refresh(spark, str(tmp_path), even_odds, "refresh_never", "refresh_missing")
    assert not spark.catalog.databaseExists("refresh_never")
