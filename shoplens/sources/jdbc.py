"""Database tables over JDBC: partitioned reads, batched overwrites and the published predictions.

Reads split a numeric key range into ``num_partitions`` queries that run in
parallel; writes go out from every partition in batches of ``batch`` rows.
Connection details (URL, user, password, driver) are passed in by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole table, split over ``num_partitions`` range queries when a numeric column is given.

    A table without a key, such as an empty one, is read by one query.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        # The column as the database spells it, quoted its way.
        names = spark.read.jdbc(url, table, properties=props).columns
        name = next((c for c in names if c.lower() == partition_column.lower()), partition_column)
        name = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)
        ends = f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) b"
        lower, upper = spark.read.jdbc(url, ends, properties=props).first()
        if lower is None:
            return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(lower), upperBound=int(upper) + 1,
        numPartitions=num_partitions, properties=props,
    )


def table_overwrite(
    df: DataFrame, url: str, table: str, *, properties: dict[str, str] | None = None, batch: int = 5000
) -> None:
    """Replace a database table with ``df``, inserting in batches of ``batch`` rows from each partition."""
    df.write.mode("overwrite").option("batchsize", str(batch)).jdbc(url, table, properties=dict(properties or {}))


def publish_predictions_jdbc(
    predictions: DataFrame, url: str, table: str = "churn_predictions", *, properties: dict[str, str] | None = None
) -> tuple[DataFrame, int]:
    """Replace the serving table with the prediction rows and read back the table and its row count."""
    table_overwrite(predictions, url, table, properties=properties)
    served = jdbc_scan(predictions.sparkSession, url, table, properties=properties)
    return served, served.count()
