"""Retention economics over scored accounts.

Input is a *scored* table: the churn feature rows plus ``churn_probability``
(from the churn model, or any other score in [0, 1]).  From it these reports
size the revenue at risk per risk band, compare spend tiers, and work out what
retention and win-back campaigns could recover.

All reports are small aggregates over the account table; money is summed as
exact decimals.  ``scored_accounts`` adds the risk band and spend tier once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import SPEND_TIERS, cohort_slice, filter_above, pct, risk_band, round_half_even, safe_ratio, spend_tier
from shoplens.sources.keyed import merge_by_key, register_keyed
from shoplens.sources.runs import ensure_namespace, publish

PREDICTION_COLUMNS = (
    "customer_id",
    "recency_days",
    "frequency",
    "monetary_value",
    "avg_review_score",
    "churn_probability",
    "churn_risk",
)


def _money(c: str = "monetary_value") -> Column:
    return F.col(c).cast("decimal(38,2)")


def _mean_probability(c: str = "churn_probability") -> Column:
    """Mean probability from an exact decimal sum, so it does not depend on row order."""
    return F.sum(F.col(c).cast("decimal(38,10)")).cast("double") / F.count(c).cast("double")


def scored_accounts(scored: DataFrame) -> DataFrame:
    """Add ``churn_risk`` (from the probability) and ``spending_segment`` (from past spend)."""
    cols = scored.columns
    out = scored
    if "churn_risk" not in cols:
        out = out.withColumn("churn_risk", risk_band("churn_probability"))
    if "spending_segment" not in cols:
        out = out.withColumn("spending_segment", spend_tier("monetary_value"))
    return out


def prediction_rows(scored: DataFrame, digits: int = 4) -> DataFrame:
    """The serving-table rows: key features, probability rounded half to even, and the band of the unrounded value."""
    s = scored_accounts(scored)
    return s.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary_value",
        "avg_review_score",
        round_half_even("churn_probability", digits).alias("churn_probability"),
        "churn_risk",
    )


def with_predictions(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Feature rows of the accounts that a published table scores, with its ``churn_probability`` and ``churn_risk``.

    Older scores on the feature rows are replaced.  Rows of the published
    table that repeat an account must agree; they count once.
    """
    added = ("churn_probability", "churn_risk")
    return features.drop(*added).join(predictions.select("customer_id", *added).distinct(), "customer_id")


def risk_distribution(predictions: DataFrame) -> DataFrame:
    """Accounts per risk band (the no-band group kept as NULL) with each band's share."""
    total = predictions.agg(F.count(F.lit(1)).alias("_n"))
    per = predictions.groupBy("churn_risk").agg(F.count(F.lit(1)).alias("customers"))
    return (
        per.crossJoin(F.broadcast(total))
        .select("churn_risk", F.col("customers").cast("bigint"), pct(F.col("customers"), F.col("_n")).alias("pct"))
        .orderBy(F.col("churn_risk").asc_nulls_last())
    )


def churn_by_spend(scored: DataFrame) -> DataFrame:
    """Per spend tier (always all three): accounts, mean probability, revenue, mean rating and churn rate.

    Figures are rounded to 2 places, and the churn rate is taken from the
    already rounded mean probability, as the retention report shows it.
    """
    s = scored_accounts(scored).where(F.col("spending_segment").isNotNull())
    per = s.groupBy("spending_segment").agg(
        F.count(F.lit(1)).alias("n"),
        _mean_probability().alias("p_mean"),
        F.sum(_money()).alias("revenue"),
        F.avg("avg_review_score").alias("rating"),
    )
    tiers = scored.sparkSession.createDataFrame(
        [(label, i) for i, (label, _, _) in enumerate(SPEND_TIERS)], "spending_segment STRING, _order INT"
    )
    joined = F.broadcast(tiers).join(per, "spending_segment", "left")
    avg_p = round_half_even(F.col("p_mean"), 2)
    return joined.select(
        "spending_segment",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("Customer_Count"),
        avg_p.alias("Avg_Churn_Probability"),
        round_half_even(F.coalesce(F.col("revenue"), F.lit(0)).cast("double"), 2).alias("Total_Revenue"),
        round_half_even(F.col("rating"), 2).alias("Avg_Rating"),
        round_half_even(avg_p * F.lit(100.0), 2).alias("Churn_Rate_pct"),
        "_order",
    ).orderBy("_order").drop("_order")


def spend_churn_rates(scored: DataFrame) -> DataFrame:
    """Churn rate per non-empty spend tier from the unrounded mean probability."""
    s = scored_accounts(scored).where(F.col("spending_segment").isNotNull())
    return (
        s.groupBy("spending_segment")
        .agg(F.count(F.lit(1)).alias("customers"), _mean_probability().alias("_p"))
        .select("spending_segment", F.col("customers").cast("bigint"), (F.col("_p") * F.lit(100.0)).alias("churn_pct"))
        .orderBy("spending_segment")
    )


def risk_profile(scored: DataFrame) -> DataFrame:
    """Per non-empty risk band: accounts, total and mean spend, mean rating, frequency and recency (2 places)."""
    s = scored_accounts(scored).where(F.col("churn_risk").isNotNull())
    per = s.groupBy("churn_risk").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_money()).alias("revenue"),
        F.avg("avg_review_score").alias("rating"),
        F.sum("frequency").alias("freq"),
        F.sum("recency_days").alias("rec"),
    )
    n = F.col("n").cast("double")
    return per.select(
        "churn_risk",
        F.col("n").cast("bigint").alias("Customer_Count"),
        round_half_even(F.col("revenue").cast("double"), 2).alias("Total_Revenue"),
        round_half_even(F.col("revenue").cast("double") / n, 2).alias("Avg_Customer_Value"),
        round_half_even(F.col("rating"), 2).alias("Avg_Rating"),
        round_half_even(F.col("freq").cast("double") / n, 2).alias("Avg_Frequency"),
        round_half_even(F.col("rec").cast("double") / n, 2).alias("Avg_Recency"),
    ).orderBy("churn_risk")


def rating_gap(scored: DataFrame) -> DataFrame:
    """Mean rating of Low-risk minus, and divided by, that of High-risk accounts."""
    s = scored_accounts(scored)
    band = F.col("churn_risk")
    row = s.agg(
        F.avg(F.when(band == F.lit("Low"), F.col("avg_review_score"))).alias("low_rating"),
        F.avg(F.when(band == F.lit("High"), F.col("avg_review_score"))).alias("high_rating"),
    )
    return row.select(
        "low_rating",
        "high_rating",
        (F.col("low_rating") - F.col("high_rating")).alias("rating_diff"),
        safe_ratio(F.col("low_rating"), F.col("high_rating")).alias("rating_ratio"),
    )


def _risk_totals(scored: DataFrame) -> DataFrame:
    s = scored_accounts(scored)
    band = F.col("churn_risk")
    zero = F.lit(0).cast("decimal(38,2)")
    return s.agg(
        F.coalesce(F.sum(_money()), zero).alias("_total"),
        F.coalesce(F.sum(F.when(band == F.lit("High"), _money())), zero).alias("_high"),
        F.coalesce(F.sum(F.when(band == F.lit("Medium"), _money())), zero).alias("_medium"),
        F.count(F.when(band == F.lit("High"), F.lit(1))).alias("_high_n"),
        F.count(F.when(F.col("spending_segment") == F.lit("Medium Value"), F.lit(1))).alias("_medium_tier_n"),
    )


def revenue_at_risk(scored: DataFrame) -> DataFrame:
    """Total past spend and the spend held by High- and Medium-risk accounts (not weighted by probability)."""
    return _risk_totals(scored).select(
        F.col("_total").cast("double").alias("total_revenue"),
        F.col("_high").cast("double").alias("high_risk_revenue"),
        F.col("_medium").cast("double").alias("medium_risk_revenue"),
    )


def retention_scenarios(scored: DataFrame, rates: Sequence[int] = (10, 20, 30)) -> DataFrame:
    """Revenue recovered and growth if each rate (percent) of High-risk spend is retained."""
    totals = revenue_at_risk(scored)
    rate_df = scored.sparkSession.createDataFrame([(int(r),) for r in rates], "retention_rate INT")
    recovered = F.col("high_risk_revenue") * F.col("retention_rate") / F.lit(100.0)
    return (
        F.broadcast(rate_df)
        .crossJoin(totals)
        .select(
            "retention_rate",
            recovered.alias("recovered_revenue"),
            (F.col("total_revenue") + recovered).alias("new_total"),
            pct(recovered, F.col("total_revenue")).alias("growth_pct"),
        )
        .orderBy("retention_rate")
    )


def rating_uplift_roi(scored: DataFrame, lift: float = 0.15, cost: float = 100000.0) -> DataFrame:
    """Recovery if better service retains ``lift`` of High-risk spend, and its return on a fixed ``cost``."""
    recovery = F.col("high_risk_revenue") * F.lit(lift)
    return revenue_at_risk(scored).select(
        recovery.alias("recovery"),
        (F.col("total_revenue") + recovery).alias("new_total"),
        pct(recovery, F.lit(cost)).alias("roi_pct"),
    )


def winback_accounts(scored: DataFrame, days: int = 200) -> DataFrame:
    """High-risk accounts inactive for more than ``days`` days."""
    return filter_above(cohort_slice(scored_accounts(scored), "churn_risk", "High"), "recency_days", days)


def winback_audience(scored: DataFrame, days: int = 200) -> DataFrame:
    """The win-back accounts: how many there are and what they have spent."""
    return winback_accounts(scored, days).agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(_money()), F.lit(0).cast("decimal(38,2)")).cast("double").alias("revenue"),
    )


def campaign_sizing(scored: DataFrame, days: int = 200) -> DataFrame:
    """Audience and low/high revenue potential of the service-quality, loyalty and win-back campaigns.

    Service quality targets High-risk accounts (15-20% of their spend);
    loyalty targets Medium Value spenders but is sized on Medium-risk spend
    (10-15%); win-back takes the win-back audience (5-10% of its spend).
    """
    totals = _risk_totals(scored)
    wb = winback_audience(scored, days)
    row = totals.crossJoin(wb)
    high, medium = F.col("_high").cast("double"), F.col("_medium").cast("double")
    parts = [
        row.select(F.lit("service_quality").alias("campaign"), F.col("_high_n").alias("audience"),
                   (high * F.lit(0.15)).alias("low_potential"), (high * F.lit(0.20)).alias("high_potential")),
        row.select(F.lit("loyalty"), F.col("_medium_tier_n"),
                   medium * F.lit(0.10), medium * F.lit(0.15)),
        row.select(F.lit("win_back"), F.col("customers"),
                   F.col("revenue") * F.lit(0.05), F.col("revenue") * F.lit(0.10)),
    ]
    out = parts[0].unionAll(parts[1]).unionAll(parts[2])
    return out.select("campaign", F.col("audience").cast("bigint").alias("audience"), "low_potential", "high_potential")


def retention_report(scored: DataFrame) -> DataFrame:
    """The whole retention run as one long table (section, item, metric, value).

    Sections: spend tiers, risk bands, revenue at risk, scenarios, rating
    uplift and campaigns.  Each section is one of the reports above, unpivoted.
    """
    scored = scored_accounts(scored)

    def long(df: DataFrame, section: str, item: Column | None) -> DataFrame:
        metrics = [c for c, t in df.dtypes if t in ("double", "bigint", "int") and c not in ("retention_rate",)]
        base = df.select(
            F.lit(section).alias("section"),
            (item if item is not None else F.lit(section)).cast("string").alias("item"),
            *[F.col(c).cast("double").alias(c) for c in metrics],
        )
        return base.unpivot(["section", "item"], metrics, "metric", "value")

    parts = [
        long(churn_by_spend(scored), "spend_tier", F.col("spending_segment")),
        long(risk_profile(scored), "risk_band", F.col("churn_risk")),
        long(revenue_at_risk(scored), "revenue_at_risk", None),
        long(retention_scenarios(scored), "retention_scenario", F.col("retention_rate")),
        long(rating_uplift_roi(scored), "rating_uplift", None),
        long(rating_gap(scored), "rating_gap", None),
        long(campaign_sizing(scored), "campaign", F.col("campaign")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_predictions(predictions: DataFrame, base: str, namespace: str = "published") -> tuple[DataFrame, int]:
    """Make the prediction rows the serving table; return the table read back and its row count.

    Dashboards read ``<namespace>.churn_predictions``, and the risk mix of its
    rows from ``<namespace>.churn_risk_mix``.  Both switch to the new rows once
    these are completely written to a new run under ``base``.
    """
    served = publish(predictions.select(*PREDICTION_COLUMNS), base, namespace, "churn_predictions")
    publish(risk_distribution(served), f"{base.rstrip('/')}_risk_mix", namespace, "churn_risk_mix")
    return served, served.count()


def upsert_predictions(target_path: str, fresh: DataFrame, spark: SparkSession, namespace: str = "published") -> DataFrame:
    """Merge fresh scores into the serving table by customer_id: replace matches, insert new, keep the rest.

    Dashboards find the merged rows, and their risk mix, under the names that
    ``publish_predictions`` uses.  A rerun with the same scores gives the same
    table, and a failed run leaves the old one intact.
    """
    merged = merge_by_key(spark, target_path, fresh.select(*PREDICTION_COLUMNS), ["customer_id"])
    ensure_namespace(spark, namespace)
    register_keyed(spark, target_path, namespace, "churn_predictions")
    publish(risk_distribution(merged), f"{target_path.rstrip('/')}_risk_mix", namespace, "churn_risk_mix")
    return merged
