"""Load jobs: catalog ingest of the eight tables, load totals, catalog verification, validated lines, order upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import scratch_path
from shoplens.sources.ingest import bulk_ingest, catalog_row_counts, ingest_summary, marketplace_sources, validated_load
from shoplens.sources.keyed import merge_by_key
from shoplens.sources.tables import Tables

NAMESPACE = "marketplace"


def marketplace_ingest(spark: SparkSession, folder: str, namespace: str = NAMESPACE) -> DataFrame:
    """Load the eight tables of ``folder`` into catalog tables; returns the per-table audit."""
    return bulk_ingest(spark, marketplace_sources(folder), namespace)


def ingest_load_summary(spark: SparkSession, folder: str, namespace: str = NAMESPACE) -> DataFrame:
    """Run the load and total it: tables succeeded and failed, rows written."""
    return ingest_summary(marketplace_ingest(spark, folder, namespace))


def catalog_table_counts(spark: SparkSession, folder: str, namespace: str = NAMESPACE) -> DataFrame:
    """Load the eight tables, then list the namespace from the catalog and count each table."""
    marketplace_ingest(spark, folder, namespace)
    return catalog_row_counts(spark, namespace)


def order_items_validated_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined order lines; returns line rows per outcome."""
    _, _, counts = validated_load(Tables(spark, folder).order_items, out_dir or scratch_path(spark, "lines"))
    return counts


def orders_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the order export into a table keyed by order_id (one row per order); returns the table."""
    target = target or scratch_path(spark, "orders")
    return merge_by_key(spark, target, Tables(spark, folder).customer_orders, ["order_id"])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_TABLES = ("customers", "customer_orders", "order_items", "order_payments", "order_reviews", "products", "sellers", "geolocation")

MARKETPLACE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", 'success' AS status, count(*) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns, CAST(NULL AS VARCHAR) AS error FROM {t}"
    for t in _TABLES
)

INGEST_LOAD_SUMMARY_SQL = (
    "SELECT CAST(8 AS INTEGER) AS succeeded, CAST(0 AS INTEGER) AS failed, ("
    + " + ".join(f"(SELECT count(*) FROM {t})" for t in _TABLES)
    + ") AS total_rows"
)

ORDER_ITEMS_VALIDATED_LOAD_SQL = """
SELECT CASE WHEN price IS NULL OR price <= 0 THEN 'price'
            WHEN freight_value IS NULL OR freight_value < 0 THEN 'freight' ELSE 'clean' END AS outcome,
       count(*) AS line_rows
FROM order_items GROUP BY 1
"""

ORDERS_UPSERT_SQL = "SELECT DISTINCT * FROM customer_orders"

CATALOG_TABLE_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _TABLES)
