"""Incremental jobs with Structured Streaming: order ingest, account running totals, daily monitors.

Sources are folders of Parquet files that grow as the export lands (a single
exported file is streamed through a file-name filter on its folder).  Every
job keeps its progress and operator state in a checkpoint folder; stopping
it at any point and starting it again with the same checkpoint resumes
where it left off, without losing or doubling rows:

* the order ingest deduplicates on ``order_id`` in the state store and writes
  through the file sink, whose commit log makes each batch land exactly once;
* the aggregating jobs run in update mode and append each batch's changed
  groups to a change log (one folder per batch id, rewritten whole when a
  batch is replayed, so exactly-once); the current table is the latest row
  per key.  A batch costs only its changed groups, not a rewrite of the
  whole result.

Deduplication state grows with the number of distinct orders, so the jobs
use the RocksDB state store (state on local disk, snapshots in the
checkpoint) unless the session already names a provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import line_value, safe_ratio
from shoplens.session import scratch_path, shared_dir
from shoplens.sources.keyed import add_changes, merge_by_key, newest, read_changes, read_keyed
from shoplens.sources.tables import SCHEMAS, table_path

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep large streaming state on disk (RocksDB) unless a provider was chosen explicitly."""
    if not spark.conf.get(STATE_PROVIDER_KEY, ""):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB)


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a marketplace table: its folder of Parquet files, or the single exported file.

    ``max_files`` caps the files per micro-batch so a backlog is processed in
    several committed steps.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _kept_current(totals: DataFrame, target: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Take in what has arrived and return the current row of each key; no rows if nothing ever arrived."""
    spark = totals.sparkSession
    log = totals.writeStream.outputMode("update").foreachBatch(lambda batch, _: add_changes(batch, target, newest(keys)))
    _run(log, checkpoint)
    current = read_changes(spark, target, newest(keys))
    return spark.createDataFrame([], totals.schema) if current is None else current


# ---------------------------------------------------------------- order ingest


def ingest_orders(spark: SparkSession, folder: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append orders not written before to the Parquet table at ``target``; returns the table."""
    use_disk_state(spark)
    orders = table_stream(spark, folder, "customer_orders", max_files).dropDuplicates(["order_id"])
    _run(orders.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- per-account running totals


def account_totals(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    max_files: int | None = None,
    orders_table: str | None = None,
) -> DataFrame:
    """Per account: line rows, distinct orders, spend and latest purchase, kept current as lines stream in.

    The stream keeps totals per order under ``<target>/orders``.  After each
    batch the accounts of its orders are brought up to date in the table under
    ``<target>/accounts``, where they can be read at any time.  Lines may
    arrive before their order and count from the next call on once it is
    there.  Pass ``orders_table``, the table that ``ingest_orders`` keeps (one
    row per order), to skip deduplicating the raw export each time.
    """
    use_disk_state(spark)
    if orders_table is not None:
        orders = spark.read.parquet(orders_table).select("order_id", "customer_id", "order_purchase_timestamp")
    else:
        orders = (
            spark.read.schema(SCHEMAS["customer_orders"])
            .parquet(table_path(folder, "customer_orders"))
            .select("order_id", "customer_id", "order_purchase_timestamp")
            .dropDuplicates(["order_id"])
        )
    lines = table_stream(spark, folder, "order_items", max_files).groupBy("order_id").agg(
        F.count("*").alias("line_rows"), F.sum(line_value().cast("decimal(28,2)")).alias("spend")
    )
    per_order, accounts, latest = f"{target}/orders", f"{target}/accounts", newest(["order_id"])

    def of_accounts(known: DataFrame) -> DataFrame:
        return read_changes(spark, per_order, latest).join(known, "order_id").groupBy("customer_id").agg(
            F.sum("line_rows").alias("line_rows"),
            F.count("*").alias("orders"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("spend"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )

    def take_in(batch: DataFrame, _: int) -> None:
        batch = batch.checkpoint()
        add_changes(batch, per_order, latest)
        changed = orders.join(batch.select("order_id"), "order_id", "left_semi").select("customer_id").distinct()
        if not batch.isEmpty():
            merge_by_key(spark, accounts, of_accounts(orders.join(changed, "customer_id", "left_semi")), ["customer_id"])

    shared_dir(spark)
    _run(lines.writeStream.outputMode("update").foreachBatch(take_in), checkpoint)
    current = read_keyed(spark, accounts)
    if current is None:
        return spark.createDataFrame([], "customer_id string, line_rows long, orders long, spend double, last_purchase timestamp_ntz")
    # Orders that came after their lines are in no batch of lines.
    late = of_accounts(orders).join(current, ["customer_id", "line_rows", "orders"], "left_anti")
    return merge_by_key(spark, accounts, late, ["customer_id"])


# ---------------------------------------------------------------- current state of orders from their changes

# What can happen to an order; of changes at the same time the later one in this list counts.
ORDER_CHANGES = ("created", "approved", "shipped", "delivered")
CHANGE_FIELDS = "order_id string, customer_id string, change string, changed_at timestamp_ntz"


def _order_state(rows: DataFrame) -> DataFrame:
    """One row per order with its distinct changes: a handful, however often each of them arrived."""
    return rows.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.array_distinct(F.flatten(F.collect_set("seen"))).alias("seen")
    )


def current_orders(spark: SparkSession, log: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Follow the order changes that land in the folder ``log`` and return the current row of each order.

    Changes may arrive in any order and more than once.  The latest one by its
    own time gives ``last_change`` and ``changed_at``.
    """
    reader = spark.readStream.schema(CHANGE_FIELDS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    place = F.array_position(F.lit(list(ORDER_CHANGES)), F.col("change")).alias("place")
    seen = F.array(F.struct("changed_at", place, "change")).alias("seen")
    changes = reader.parquet(log).select("order_id", "customer_id", seen)
    _run(changes.writeStream.foreachBatch(lambda batch, _: add_changes(batch, target, _order_state)), checkpoint)
    state = read_changes(spark, target, _order_state)
    if state is None:
        return spark.createDataFrame([], "order_id string, customer_id string, last_change string, changed_at timestamp_ntz, changes long")
    last = F.array_max("seen")
    return state.select(
        "order_id", "customer_id", last["change"].alias("last_change"), last["changed_at"].alias("changed_at"),
        F.size("seen").cast("bigint").alias("changes"),
    )


# ---------------------------------------------------------------- daily monitors


def daily_status_counts(
    spark: SparkSession, folder: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Distinct orders per purchase date and exact status, late rows included."""
    use_disk_state(spark)
    orders = table_stream(spark, folder, "customer_orders", max_files).dropDuplicates(["order_id"])
    counts = orders.groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    keys = ["purchase_date", "order_status"]
    return _kept_current(counts, target, checkpoint, keys).select("purchase_date", "order_status", "orders")


def review_monitor(
    spark: SparkSession, folder: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Per review date: reviews, scored reviews, mean score and share of 1-2 star scores."""
    reviews = table_stream(spark, folder, "order_reviews", max_files)
    score = F.col("review_score")
    daily = reviews.groupBy(F.to_date("review_creation_date").alias("review_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count(score).cast("bigint").alias("scored"),
        F.sum(score.cast("bigint")).alias("score_sum"),
        F.count_if(score.isin(1, 2)).cast("bigint").alias("low"),
    )
    r = _kept_current(daily, target, checkpoint, ["review_date"])
    return r.select(
        "review_date",
        "reviews",
        "scored",
        safe_ratio(F.col("score_sum"), F.col("scored")).alias("mean_score"),
        safe_ratio(F.col("low"), F.col("scored")).alias("low_share"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_orders(spark, folder, *_paths(spark, "stream-orders"))


def streaming_customer_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return account_totals(spark, folder, *_paths(spark, "stream-accounts"))


def streaming_daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_status_counts(spark, folder, *_paths(spark, "stream-status"))


def streaming_review_score_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return review_monitor(spark, folder, *_paths(spark, "stream-reviews"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

STREAMING_ORDER_INGEST_SQL = "SELECT DISTINCT * FROM customer_orders"

STREAMING_CUSTOMER_RUNNING_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM customer_orders)
SELECT o.customer_id, count(*) AS line_rows, count(DISTINCT o.order_id) AS orders,
       CAST(coalesce(sum(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS spend,
       max(o.order_purchase_timestamp) AS last_purchase
FROM order_items i JOIN o ON o.order_id = i.order_id GROUP BY o.customer_id
"""

STREAMING_DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status, count(DISTINCT order_id) AS orders
FROM customer_orders GROUP BY 1, 2
"""

STREAMING_REVIEW_SCORE_MONITOR_SQL = """
SELECT CAST(review_creation_date AS DATE) AS review_date, count(*) AS reviews, count(review_score) AS scored,
       avg(review_score) AS mean_score,
       count(*) FILTER (WHERE review_score IN (1, 2)) * 1.0 / nullif(count(review_score), 0) AS low_share
FROM order_reviews GROUP BY 1
"""
