"""Clean marketplace tables: one spelling per name, no repeated rows, and no rows that break the value rules."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import scratch_path
from shoplens.sources.ingest import line_outcome
from shoplens.sources.runs import publish_together
from shoplens.sources.tables import TABLE_NAMES, Tables

# Text columns whose spelling varies between rows.
SPELLED = {
    "customers": "customer_city",
    "sellers": "seller_city",
    "geolocation": "geolocation_city",
    "customer_orders": "order_status",
}


def _accents() -> tuple[str, str]:
    """Lower-case letters that carry accents, and the same letters without."""
    pairs = {}
    for code in (*range(0xC0, 0x530), *range(0x1E00, 0x2000)):
        plain = [c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(c)]
        if len(plain) == 1 and plain[0] != chr(code):
            pairs[chr(code)] = plain[0]
    return "".join(pairs), "".join(pairs.values())


ACCENTED, PLAIN = _accents()


def plain_text(column: str | Column) -> Column:
    """Lower case, letters without accents, single spaces inside and none around."""
    # Accents may also stand as marks of their own behind the letter.
    letters = F.regexp_replace(F.translate(F.lower(column), ACCENTED, PLAIN), r"\p{Mn}+", "")
    return F.regexp_replace(F.regexp_replace(letters, r"[\s\p{Z}\u0085]+", " "), "^ | $", "")


def broken_rule(name: str) -> Column | None:
    """For tables with value rules: which one a row breaks, or null."""
    if name == "order_items":
        return F.nullif(line_outcome(), F.lit("clean"))
    if name == "order_reviews":
        return F.when(F.coalesce(F.col("review_score").between(1, 5), F.lit(False)), None).otherwise("score")
    return None


def distinct_rows(name: str, rows: DataFrame) -> DataFrame:
    """The rows of one table in one spelling, each once, with ``copies``.  NULLs are equal to each other."""
    if name in SPELLED:
        rows = rows.withColumn(SPELLED[name], plain_text(SPELLED[name]))
    return rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))


def clean_tables(tables: dict[str, DataFrame], base: str, namespace: str = "clean") -> DataFrame:
    """Publish each table as ``<namespace>.<name>`` and rows that break a rule as ``<name>_quarantine``.

    All names switch to the new rows together.  Returns how many rows each
    table had, and how many were repeated, set aside and kept.
    """
    results, counts = {}, None
    for name, rows in tables.items():
        spark, path, reason = rows.sparkSession, scratch_path(rows.sparkSession, f"distinct-{name}"), broken_rule(name)
        marked = distinct_rows(name, rows).withColumn("reason", F.lit(None).cast("string") if reason is None else reason)
        marked.write.parquet(path)
        marked = spark.read.parquet(path)
        results[name] = marked.where("reason is null").select(rows.columns)
        if reason is not None:
            results[f"{name}_quarantine"] = marked.where("reason is not null").select(*rows.columns, "reason")
        count = marked.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("source_rows"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
            F.count("reason").alias("quarantined_rows"),
            F.count_if(F.col("reason").isNull()).alias("clean_rows"),
        )
        counts = count if counts is None else counts.union(count)
    publish_together(results, base, namespace)
    return counts


def clean_marketplace_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the eight tables of ``folder``; they can then be read as ``catalog:clean``."""
    t = Tables(spark, folder)
    return clean_tables({name: t.get(name) for name in TABLE_NAMES}, out_dir or scratch_path(spark, "clean"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_PLAIN_SQL = r"trim(regexp_replace(strip_accents(lower({c})), '\s+', ' ', 'g'))"
_RULES_SQL = {
    "order_items": "coalesce(price > 0 AND freight_value >= 0, false)",
    "order_reviews": "coalesce(review_score BETWEEN 1 AND 5, false)",
}


def _counts_sql(name: str) -> str:
    spelled = SPELLED.get(name)
    columns = f"* REPLACE ({_PLAIN_SQL.format(c=spelled)} AS {spelled})" if spelled else "*"
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS source_rows, (SELECT count(*) FROM {name}) - count(*) AS repeated_rows,
  count(*) FILTER (NOT {_RULES_SQL.get(name, "true")}) AS quarantined_rows, count(*) FILTER ({_RULES_SQL.get(name, "true")}) AS clean_rows
FROM (SELECT DISTINCT {columns} FROM {name})"""


CLEAN_MARKETPLACE_TABLES_SQL = " UNION ALL ".join(map(_counts_sql, TABLE_NAMES))
