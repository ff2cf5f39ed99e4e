"""Run folders: every write goes to a new folder, readers take the newest complete one.

Outputs are never overwritten in place.  A job writes its table to
``<base>/run=<time>-<id>``; the folder becomes visible to Spark readers only
when the write job commits, and the newest run under ``base`` is the current
table.  Earlier runs are left untouched, so a failed run cannot damage the
previous output and nothing the caller pointed at is ever deleted; removing
old runs is left to the storage's own retention rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import shared_dir

RUN = "run"


def new_run_id() -> str:
    """A folder name that sorts by creation time (milliseconds) and is unique."""
    return f"t{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def run_path(base: str) -> str:
    return f"{base.rstrip('/')}/{RUN}={new_run_id()}"


def write_run(
    df: DataFrame,
    base: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new run under ``base`` and return the run's folder."""
    path = run_path(base)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create the catalog namespace (under the shared folder unless a location is given); return its location."""
    location = location or f"{shared_dir(spark).rstrip('/')}/catalog/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    return location


def register(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Let ``namespace.name`` show the Parquet run at ``path``.

    The name is a view, which the catalog replaces in one step: readers see
    the earlier run or this one, and keep the earlier one if this call fails.
    """
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT * FROM parquet.`{path}`")


def publish(df: DataFrame, base: str, namespace: str, name: str) -> DataFrame:
    """Write ``df`` as a new run under ``base``, show it as ``namespace.name`` and return the written rows."""
    spark, path = df.sparkSession, write_run(df, base)
    ensure_namespace(spark, namespace)
    register(spark, namespace, name, path)
    return spark.read.parquet(path)


def publish_together(results: dict[str, DataFrame], base: str, namespace: str) -> None:
    """Replace the tables ``namespace.<name>`` by ``results``, all at the same moment.

    Every result is written to a folder of this run, and the run's id is noted
    under ``<base>/finished`` last.  The names show the latest noted run, so
    until then, and for good if the run stops part way, all of them give the
    complete earlier results.  Give the same ``base`` each time.
    """
    run, base = new_run_id(), base.rstrip("/")
    for name, df in results.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}/{RUN}={run}")
    spark = next(iter(results.values())).sparkSession
    spark.createDataFrame([(run,)], f"{RUN} string").coalesce(1).write.mode("append").parquet(f"{base}/finished")
    ensure_namespace(spark, namespace)
    for name, df in results.items():
        columns = ", ".join(f"`{c}`" for c in df.columns)
        latest = f"SELECT max({RUN}) FROM parquet.`{base}/finished`"
        spark.sql(
            f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT {columns} FROM parquet.`{base}/{name}` WHERE {RUN} = ({latest})"
        )


def current_run(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest complete run under ``base``.

    Spark's writer leaves ``_SUCCESS`` when all of a run is in place, so a run
    that broke off is passed over, and no earlier run is opened.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{RUN}=*/_SUCCESS")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [str(status.getPath().getParent()) for status in files.globStatus(path) or []]
    return max(found, default=None)


def read_current(spark: SparkSession, base: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame | None:
    """The newest complete run under ``base``, which may be empty (None when there is none yet)."""
    path = current_run(spark, base)
    return None if path is None else spark.read.format(fmt).options(**(options or {})).load(path)
