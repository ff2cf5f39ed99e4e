"""The monthly run: load the export, analyse the loaded tables and publish the results for dashboards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import money
from shoplens.plans import churn, retention, rfm
from shoplens.plans.loads import NAMESPACE, marketplace_ingest
from shoplens.session import shared_dir
from shoplens.sources.runs import ensure_namespace, publish_together
from shoplens.sources.tables import CATALOG

# Published tables and the column that their control total adds up.
CONTROL = {
    "rfm_analysis_results": "monetary",
    "segment_summary": "Customer_Count",
    "customer_churn_features": "monetary_value",
    "customer_churn_analysis": "monetary_value",
}


def analyses(spark: SparkSession, folder: str, scoring: Callable[[DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """The four results over the tables of a folder or catalog namespace.

    ``scoring`` adds ``churn_probability`` to feature rows: a saved model's
    ``model.score``, for instance.
    """
    shared_dir(spark)
    scored, features = rfm.scored_customers(spark, folder).checkpoint(), churn.features_from(spark, folder).checkpoint()
    return {
        "rfm_analysis_results": rfm.published_rows(scored),
        "segment_summary": rfm.segment_summary(scored),
        "customer_churn_features": features,
        "customer_churn_analysis": retention.prediction_rows(scoring(features)),
    }


def control_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """(table_name, row_count, control_total) of the published tables, read by their names."""
    found = None
    for name, column in CONTROL.items():
        total = F.coalesce(F.sum(money(F.col(column).cast("double"))).cast("double"), F.lit(0.0))
        row = spark.table(f"`{namespace}`.`{name}`").agg(F.count("*").alias("row_count"), total.alias("control_total"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", "control_total")
        found = row if found is None else found.union(row)
    return found


def monthly_refresh(
    spark: SparkSession, folder: str, scoring: Callable[[DataFrame], DataFrame], namespace: str = "analytics", loaded: str = NAMESPACE
) -> DataFrame:
    """Load the eight tables of ``folder``, analyse the loaded copies and publish all results at once.

    Nothing is published unless every table loads and every result is written,
    so dashboards see the earlier month until then.  Returns the control totals.
    """
    failed = marketplace_ingest(spark, folder, loaded).where("status <> 'success'").collect()
    if failed:
        raise RuntimeError("tables not loaded: " + "; ".join(f"{r['table']}: {r['error']}" for r in failed))
    base = f"{ensure_namespace(spark, namespace)}/results"
    publish_together(analyses(spark, f"{CATALOG}{loaded}", scoring), base, namespace)
    return control_totals(spark, namespace)
