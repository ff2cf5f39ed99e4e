"""Loading the marketplace export into catalog tables, with an audit, resume and validation.

Each source table is checked against its declared columns, keeps any others it
has, and is written as Parquet to a *load folder* named by a fingerprint of the
source (table name, schema, and each file's name, size, time of change and
rows), then registered in the catalog namespace.  The catalog entry is switched
only after the write has committed, so a reader never sees a half-written table
as loaded.  Running the load again finds the
folder already complete (same fingerprint, same row count) and only
re-registers it, which makes reruns idempotent and lets an interrupted load
resume: tables that finished are skipped, missing or partial ones are
written again.

A table that cannot be read or written is recorded as failed in the audit
and the other tables still load.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shoplens.sources.runs import ensure_namespace, read_current, register, write_run
from shoplens.sources.tables import SCHEMAS, TABLE_NAMES, check_columns, table_path

# Texts that stand for a missing value in CSV columns of other types than text.
MISSING = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
AUDIT_SCHEMA = "table STRING, status STRING, rows BIGINT, columns INT, error STRING"


@dataclass
class Source:
    """One table to load: its name, where it is, its format and reader options."""

    name: str
    path: str
    fmt: str = "parquet"
    schema: T.StructType | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """All columns of the source; raises if a declared one is missing or has another type."""
        found = spark.read.format(self.fmt).options(**self.options).load(self.path)
        declared = self.schema if self.schema is not None else SCHEMAS.get(self.name)
        if declared is None:
            return found
        if self.fmt == "csv":
            kinds = {f.name: f.dataType for f in declared}
            found = found.select([_typed(name, kinds.get(name, T.StringType())) for name in found.columns])
        check_columns(found.schema, declared)
        return found


def _typed(name: str, kind: T.DataType) -> Column:
    """A CSV text column in its declared type; a value that does not fit fails the read instead of vanishing."""
    text = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return text
    given = F.when(~F.trim(text).isin(*MISSING), text)
    value = given.try_cast(kind)
    unread = F.raise_error(F.concat(F.lit(f"{name} cannot hold the value "), given)).cast(kind)
    return F.when(given.isNull() | value.isNotNull(), value).otherwise(unread).alias(name)


def csv_options(multiline: bool = True) -> dict[str, str]:
    """Reader options for exported CSV: header row, quoted fields with doubled quotes, optional embedded newlines."""
    return {"header": "true", "multiLine": str(multiline).lower(), "escape": '"', "quote": '"', "mode": "FAILFAST"}


def marketplace_sources(folder: str, fmt: str = "parquet") -> list[Source]:
    """The eight marketplace tables of a folder (``<name>.parquet`` or ``<name>.csv``)."""
    if fmt == "csv":
        return [Source(n, os.path.join(folder, f"{n}.csv"), "csv", SCHEMAS[n], csv_options()) for n in TABLE_NAMES]
    return [Source(n, table_path(folder, n)) for n in TABLE_NAMES]


def load_folder(src: Source, df: DataFrame, location: str) -> tuple[str, int]:
    """Where this state of the source is loaded to, and its number of rows."""
    file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = df.select(*file).groupBy("file_path", "file_size", "file_modification_time").agg(F.count("*").alias("n"))
    state = files.agg(F.sum("n"), F.bit_xor(F.xxhash64(*files.columns))).first()
    text = f"{src.name}|{src.fmt}|{src.path}|{state[1]}|{df.schema.json()}"
    return f"{location.rstrip('/')}/{src.name}/load-{hashlib.sha256(text.encode()).hexdigest()[:16]}", state[0] or 0


def _completed_run(spark: SparkSession, target: str, rows: int) -> str | None:
    """The run folder of an earlier load of the same source that finished with all rows, if any."""
    marker = read_current(spark, f"{target}/done")
    if marker is None:
        return None
    done = marker.collect()[0]
    try:
        if done["rows"] == rows and spark.read.parquet(done["path"]).count() == rows:
            return done["path"]
    except AnalysisException:
        return None
    return None


def error_text(exc: Exception) -> str:
    """The error and what caused it; Spark's first message often names only the call that failed."""
    java, found = getattr(exc, "java_exception", None) or getattr(exc, "_origin", None), []
    while java is not None:
        found.append(java.toString())
        java = java.getCause()
    return "\ncaused by: ".join(dict.fromkeys(found)) or str(exc) or type(exc).__name__


def load_table(spark: SparkSession, src: Source, namespace: str, location: str) -> tuple:
    """Load one source into the namespace; returns its audit row."""
    try:
        df = src.read(spark)
        target, rows = load_folder(src, df, location)
        path = _completed_run(spark, target, rows)
        if path is None:
            path = write_run(df, target)
            written_rows = spark.read.parquet(path).count()
            if written_rows != rows:
                raise RuntimeError(f"wrote {written_rows} rows of {rows}")
            # The marker is written last: a run without one is never treated as loaded.
            write_run(spark.createDataFrame([(path, rows)], "path STRING, rows BIGINT"), f"{target}/done")
        written = spark.read.parquet(path)
        written_rows = written.count()
        register(spark, namespace, src.name, path)
        return (src.name, "success", written_rows, len(written.columns), None)
    except Exception as exc:
        return (src.name, "failed", 0, 0, error_text(exc))


def bulk_ingest(
    spark: SparkSession, sources: Iterable[Source], namespace: str, location: str | None = None, parallel: int = 4
) -> DataFrame:
    """Load every source into catalog tables of ``namespace``; returns the per-table audit.

    Each table is a distributed read and write; tables are submitted
    together (``parallel`` at a time) so small tables do not wait for large
    ones.  A failure is recorded and the rest continue.
    """
    location = ensure_namespace(spark, namespace, location)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        audit = list(pool.map(lambda src: load_table(spark, src, namespace, location), list(sources)))
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def ingest_summary(audit: DataFrame) -> DataFrame:
    """Tables loaded, tables failed and rows written by the successful loads."""
    return audit.agg(
        F.count_if(F.col("status") == F.lit("success")).cast("int").alias("succeeded"),
        F.count_if(F.col("status") != F.lit("success")).cast("int").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("status") == F.lit("success"), F.col("rows"))), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def catalog_row_counts(spark: SparkSession, namespace: str) -> DataFrame:
    """Every table of the namespace, listed from the catalog, with its row count."""
    names = sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)
    if not names:
        return spark.createDataFrame([], "table_name STRING, row_count BIGINT")
    parts = [
        spark.table(f"`{namespace}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def resume_ingest(spark: SparkSession, sources: Sequence[Source], namespace: str, location: str | None = None) -> DataFrame:
    """Bring an interrupted load to the state of one clean load; returns (table, rows) from the catalog.

    Completed tables are detected by their load folder and skipped; missing
    or partial ones are written again.  Running it twice changes nothing.
    """
    audit = bulk_ingest(spark, sources, namespace, location)
    failed = [r["table"] for r in audit.where(F.col("status") != "success").select("table").collect()]
    if failed:
        raise RuntimeError(f"tables still not loaded: {failed}")
    counts = catalog_row_counts(spark, namespace)
    wanted = spark.createDataFrame([(s.name,) for s in sources], "table STRING")
    return wanted.join(counts.withColumnRenamed("table_name", "table"), "table", "left").select(
        "table", F.col("row_count").alias("rows")
    )


# ---------------------------------------------------------------- validated load of order lines


def line_outcome() -> "F.Column":
    """'price' when the price is missing or not positive, else 'freight' when freight is missing or negative, else 'clean'."""
    price, freight = F.col("price"), F.col("freight_value")
    return (
        F.when(price.isNull() | (price <= 0), F.lit("price"))
        .when(freight.isNull() | (freight < 0), F.lit("freight"))
        .otherwise(F.lit("clean"))
    )


def validated_load(items: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write order lines to a clean table, and to a quarantine table with a ``reason``.

    Together they hold every input row exactly once.  Returns (clean, quarantine, counts).
    """
    spark = items.sparkSession
    base, outcome = out_dir.rstrip("/"), line_outcome()
    clean_path = write_run(items.where(outcome == "clean"), f"{base}/order_items")
    quarantine_path = write_run(items.withColumn("reason", outcome).where("reason <> 'clean'"), f"{base}/order_items_quarantine")
    clean, quarantine = spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)
    outcomes = clean.select(F.lit("clean").alias("outcome")).union(quarantine.select("reason"))
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("line_rows")).orderBy("outcome")
    return clean, quarantine, counts
