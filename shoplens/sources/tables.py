"""Declared schemas of the eight marketplace tables and a loader for them.

Tables are read from a folder holding one Parquet file (or folder) per table,
named ``<table>.parquet``, or from the catalog namespace that they were loaded
into, written ``catalog:<namespace>``.  Readers select only the columns a job uses, so the
Parquet scan prunes the rest and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The marketplace export, column for column (the catalog spells "lenght" as delivered).
SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "customer_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", TS),
        ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
CATALOG = "catalog:"


def check_columns(found: T.StructType, declared: T.StructType) -> None:
    """Raise if a declared column is missing or has another type; further columns may be there."""
    kinds = {f.name: f.dataType for f in found}
    wrong = [
        f"{f.name} is {kinds[f.name].simpleString()} instead of {f.dataType.simpleString()}" if f.name in kinds else f"{f.name} is missing"
        for f in declared
        if kinds.get(f.name) != f.dataType
    ]
    if wrong:
        raise ValueError(f"the table does not have its declared columns: {', '.join(wrong)}")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One marketplace table with all columns it has, from a folder or a catalog namespace."""
    if folder.startswith(CATALOG):
        return spark.table(f"`{folder.removeprefix(CATALOG)}`.`{name}`")
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The declared columns of one marketplace table."""
    found = source_table(spark, folder, name)
    check_columns(found.schema, SCHEMAS[name])
    return found.select(SCHEMAS[name].names)


class Tables:
    """Lazy accessor for the marketplace tables of one folder or catalog namespace.

    ``Tables(spark, folder).order_items`` returns the DataFrame; nothing is
    read until a job runs an action.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def register_views(spark: SparkSession, folder: str, names: tuple[str, ...] = TABLE_NAMES, prefix: str = "") -> list[str]:
    """Register each table of ``folder`` as a temporary view, for ad-hoc ``spark.sql`` queries.

    Example: ``spark.sql("SELECT * FROM order_items ORDER BY price DESC LIMIT 10")``.
    """
    registered = []
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, folder, name).createOrReplaceTempView(view)
        registered.append(view)
    return registered
