"""CSV exports: reading them under a schema and writing report tables.

Exported CSV can hold quoted fields with doubled quotes and line breaks, so
the reader parses multi-line records by default (such files cannot be split
between tasks; turn ``multiline`` off for clean single-line exports).  Text
tokens that mean "missing" can be mapped to NULL before typed columns are
cast, so a bad token never stops a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.ingest import csv_options


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    multiline: bool = True,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read CSV with a header.

    With a schema, every column is read as text first, ``null_tokens`` (for
    example ``"NA"``) become NULL, and each column is cast with ``try_cast``
    so unparsable values become NULL instead of failing the job.  Without a
    schema, types are inferred from the file.
    """
    options = dict(csv_options(multiline))
    options["mode"] = "PERMISSIVE"
    if schema is None:
        return spark.read.options(**options).option("inferSchema", "true").csv(path)
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.options(**options).schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if null_tokens:
            c = F.when(c.isin(*null_tokens), F.lit(None)).otherwise(c)
        cols.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def csv_scan_timestamps(
    spark: SparkSession, path: str, timestamp_columns: Sequence[str], schema: T.StructType | None = None, **kwargs
) -> DataFrame:
    """Read CSV and parse the named columns as timestamps without a time zone; other types are inferred if not given.

    Timestamps are parsed from the text of the file, so the session's time
    zone cannot move them.  Values that are none become NULL.
    """
    schema = schema or csv_scan(spark, path, **kwargs).schema
    kinds = [T.TimestampNTZType() if f.name in timestamp_columns else f.dataType for f in schema.fields]
    typed = T.StructType([T.StructField(f.name, kind) for f, kind in zip(schema.fields, kinds)])
    return csv_scan(spark, path, typed, **kwargs)


def csv_export(df: DataFrame, base: str, single_file: bool = False) -> str:
    """Write CSV with a header and quoted fields as the newest run under ``base``; returns its folder."""
    from shoplens.sources.sinks import csv_export as export

    return export(df, base, single_file)
