"""Streaming jobs: the final tables equal the batch answers, also after a stop and restart."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from shoplens.sources.tables import SCHEMAS
from shoplens.streaming import jobs

CASES = [
    (jobs.streaming_order_ingest, jobs.STREAMING_ORDER_INGEST_SQL),
    (jobs.streaming_customer_running_totals, jobs.STREAMING_CUSTOMER_RUNNING_TOTALS_SQL),
    (jobs.streaming_daily_status_counts, jobs.STREAMING_DAILY_STATUS_COUNTS_SQL),
    (jobs.streaming_review_score_monitor, jobs.STREAMING_REVIEW_SCORE_MONITOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_table_matches_batch(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def _split_into_files(spark, tiny, scratch, name, parts):
    """Write a table as several files in arrival order: the first file, then the rest later."""
    df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(tiny, f"{name}.parquet"))
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    folders = []
    for p in range(parts):
        out = os.path.join(scratch, f"batch{p}")
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        folders.append(out)
    return df, folders


def _land(spark, src_folder, table_dir):
    for f in os.listdir(src_folder):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src_folder, f), os.path.join(table_dir, f"{os.path.basename(src_folder)}-{f}"))


def test_lines_may_arrive_before_their_orders(spark, tiny, scratch):
    landing = os.path.join(scratch, "landing")
    for name in ("order_items", "customer_orders", "order_reviews"):
        os.makedirs(os.path.join(landing, f"{name}.parquet"))
    target, checkpoint = os.path.join(scratch, "totals"), os.path.join(scratch, "totals_ck")
    assert jobs.review_monitor(spark, landing, os.path.join(scratch, "r"), os.path.join(scratch, "r_ck")).count() == 0
    assert jobs.account_totals(spark, landing, target, checkpoint).count() == 0
    _, (early, late) = _split_into_files(spark, tiny, scratch, "customer_orders", 2)
    _land(spark, early, os.path.join(landing, "customer_orders.parquet"))
    shutil.copy(os.path.join(tiny, "order_items.parquet"), os.path.join(landing, "order_items.parquet", "all.parquet"))
    some = jobs.account_totals(spark, landing, target, checkpoint).agg(F.sum("line_rows")).first()[0]
    _land(spark, late, os.path.join(landing, "customer_orders.parquet"))
    final = jobs.account_totals(spark, landing, target, checkpoint)
    assert some < final.agg(F.sum("line_rows")).first()[0]
    assert_same(final, duck(tiny), jobs.STREAMING_CUSTOMER_RUNNING_TOTALS_SQL)


def test_restart_from_checkpoint_neither_loses_nor_doubles(spark, tiny, scratch):
    landing = os.path.join(scratch, "landing")
    table_dir = os.path.join(landing, "customer_orders.parquet")
    os.makedirs(table_dir)
    source, batches = _split_into_files(spark, tiny, scratch, "customer_orders", 3)
    target, checkpoint = os.path.join(scratch, "orders_out"), os.path.join(scratch, "ck")
    _land(spark, batches[0], table_dir)
    first = jobs.ingest_orders(spark, landing, target, checkpoint, max_files=1).count()
    for b in batches[1:]:
        _land(spark, b, table_dir)
    final = jobs.ingest_orders(spark, landing, target, checkpoint, max_files=1)
    again = jobs.ingest_orders(spark, landing, target, checkpoint, max_files=1)
    assert 0 < first <= final.count()
    assert final.count() == again.count() == source.select("order_id").distinct().count()
    assert final.groupBy("order_id").count().where("count > 1").count() == 0

    totals_target, totals_ck = os.path.join(scratch, "acct"), os.path.join(scratch, "acct_ck")
    shutil.copy(os.path.join(tiny, "order_items.parquet"), os.path.join(landing, "order_items.parquet"))
    shutil.copy(os.path.join(tiny, "customer_orders.parquet"), os.path.join(landing, "customer_orders_static.parquet"))
    rerun = jobs.account_totals(spark, landing, totals_target, totals_ck)
    rerun2 = jobs.account_totals(spark, landing, totals_target, totals_ck)
    assert sorted(rerun.collect()) == sorted(rerun2.collect())
    from_ingested = jobs.account_totals(
        spark, landing, os.path.join(scratch, "acct2"), os.path.join(scratch, "acct2_ck"), orders_table=target
    )
    assert sorted(from_ingested.collect()) == sorted(rerun.collect())


def test_order_changes_in_any_order_and_twice(spark, scratch):
    """Made-up changes of three orders; the newest files arrive first, and one arrives again after a restart."""
    at = [datetime.datetime(2023, month, 1) for month in range(1, 5)]
    files = [
        [("o1", "c1", "delivered", at[3]), ("o2", "c2", "shipped", at[2])],
        [("o1", "c1", "shipped", at[1]), ("o3", "c3", "approved", at[0]), ("o3", "c3", "created", at[0])],
        [("o1", "c1", "created", at[0]), ("o2", "c2", "created", at[0])],
    ]
    log, paths = os.path.join(scratch, "log"), [os.path.join(scratch, name) for name in ("table", "checkpoint")]
    for number, rows in enumerate([*files, files[0]]):
        spark.createDataFrame(rows, jobs.CHANGE_FIELDS).coalesce(1).write.parquet(f"{log}/{number}")
        found = jobs.current_orders(spark, f"{log}/*", *paths, max_files=1)
    assert sorted(map(tuple, found.collect())) == [
        ("o1", "c1", "delivered", at[3], 3), ("o2", "c2", "shipped", at[2], 2), ("o3", "c3", "approved", at[0], 2),
    ]
