"""Evaluation of binary churn scores: confusion counts, per-class report and exact ROC AUC.

These take any table with a 0/1 label and a score or prediction column, so
they serve the trained model's hold-out rows as well as any other scorer.
Every figure is an aggregate; the AUC uses the score histogram and running
counts, never pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import number_rows

THRESHOLD = 0.5


def with_prediction(df: DataFrame, score: str = "churn_probability", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``prediction``: 1 when the score is strictly above the threshold, else 0."""
    return df.withColumn("prediction", F.when(F.col(score) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int"))


def _cell(label: str, pred: str, y: int, yhat: int) -> Column:
    return F.count_if((F.col(label) == F.lit(y)) & (F.col(pred) == F.lit(yhat)))


def confusion_counts(df: DataFrame, label: str = "churn", pred: str = "prediction") -> DataFrame:
    """One row with n00, n01, n10, n11 (label, prediction) in a single pass."""
    return df.agg(*[_cell(label, pred, y, p).alias(f"n{y}{p}") for y in (0, 1) for p in (0, 1)])


def confusion_matrix(df: DataFrame, label: str = "churn", pred: str = "prediction") -> DataFrame:
    """Accounts by (true label, predicted label); always four rows."""
    counts = confusion_counts(df, label, pred)
    long = counts.unpivot([], ["n00", "n01", "n10", "n11"], "cell", "customers")
    return long.select(
        F.substring("cell", 2, 1).cast("int").alias(label),
        F.substring("cell", 3, 1).cast("int").alias("prediction"),
        F.col("customers").cast("bigint"),
    ).orderBy(label, "prediction")


def _ratio0(a: Column, b: Column) -> Column:
    """a / b, and 0 where b is 0 (undefined ratios count as 0)."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio0(F.lit(2.0) * p * r, p + r)


def classification_report(df: DataFrame, label: str = "churn", pred: str = "prediction") -> DataFrame:
    """Precision, recall, f1 and support per class, plus accuracy, macro and weighted averages."""
    c = confusion_counts(df, label, pred)
    n00, n01, n10, n11 = (F.col(x) for x in ("n00", "n01", "n10", "n11"))
    s0, s1 = n00 + n01, n10 + n11
    p0, r0 = _ratio0(n00, n00 + n10), _ratio0(n00, s0)
    p1, r1 = _ratio0(n11, n01 + n11), _ratio0(n11, s1)
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), _f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), _f1(p1, r1).alias("f1"), s1.alias("s1"),
        _ratio0(n00 + n11, s0 + s1).alias("acc"),
    )
    n = F.col("s0") + F.col("s1")

    def wavg(a: str, b: str) -> Column:
        return _ratio0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    rows = [
        m.select(F.lit("0"), "p0", "r0", "f0", "s0"),
        m.select(F.lit("1"), "p1", "r1", "f1", "s1"),
        m.select(F.lit("accuracy"), "acc", "acc", "acc", n),
        m.select(F.lit("macro avg"), (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                 (F.col("f0") + F.col("f1")) / 2, n),
        m.select(F.lit("weighted avg"), wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), n),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionAll(r)
    return out.toDF("class_label", "precision", "recall", "f1", "support").withColumn(
        "support", F.col("support").cast("bigint")
    )


def roc_auc(df: DataFrame, label: str = "churn", score: str = "churn_probability") -> DataFrame:
    """Exact area under the ROC curve; tied scores count half.  One row: positives, negatives, auc.

    Per distinct score the positives and negatives are counted (a partial
    aggregate), the negatives are summed in score order with the distributed
    running sum, and each positive gets credit for the negatives below it
    plus half of those tied with it.  Counts are exact integers throughout.
    """
    hist = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(score)
        .agg(
            F.count_if(F.col(label) == F.lit(1)).alias("pos"),
            F.count_if(F.col(label) == F.lit(0)).alias("neg"),
        )
    )
    ordered = number_rows(hist, [F.col(score).asc()], rn="_pos", running=[("neg", "_neg_upto")])
    credit = ordered.df.select(
        "pos",
        "neg",
        (F.col("pos").cast("decimal(38,0)") * (F.lit(2) * (F.col("_neg_upto") - F.col("neg")) + F.col("neg")).cast("decimal(38,0)")).alias("_twice"),
    )
    row = credit.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum("_twice").alias("_twice"),
    )
    denominator = F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")
    return row.select(
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_twice").cast("double") / denominator).alias("auc"),
    )
