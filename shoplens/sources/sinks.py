"""CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.sources.runs import write_run

CSV_OPTIONS = {"header": "true", "escape": '"'}


def csv_export(df: DataFrame, base: str, single_file: bool = False) -> str:
    """Write CSV with a header and quoted fields as the newest run under ``base``; returns its folder."""
    return write_run(df.coalesce(1) if single_file else df, base, "csv", CSV_OPTIONS)
