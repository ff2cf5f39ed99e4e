"""Column expressions shared by the jobs.

Everything here builds native Spark expressions, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
MONEY = "decimal(18,2)"

# The seven RFM segments, in the order their rules are tried.
SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalist",
    "New Customers",
    "At Risk",
    "Lost",
    "Need Attention",
)

# Churn risk bands over the model probability: (0, .33], (.33, .67], (.67, 1].
RISK_BANDS = (("Low", 0.0, 0.33), ("Medium", 0.33, 0.67), ("High", 0.67, 1.0))

# Spend tiers over past spend: (0, 100], (100, 300], (300, 10000].
SPEND_TIERS = (("Low Value", 0.0, 100.0), ("Medium Value", 100.0, 300.0), ("High Value", 300.0, 10000.0))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column | int) -> Column:
    """Exact floor division of two integers (no trip through floating point)."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored.

    Two hours across midnight is 0 days and one hour early is -1, unlike
    ``datediff`` (calendar dates) or ``timestampdiff(DAY)`` (truncation).
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return floor_div(micros, DAY_MICROS)


def money(c: str | Column) -> Column:
    """A currency amount as an exact two-decimal number; NaN counts as missing.

    Sums of decimals do not depend on the order rows are added in, so results
    are the same however the data is partitioned.
    """
    c = col(c)
    return F.when(~F.isnan(c), c).cast(MONEY)


def line_value(price: str = "price", freight: str = "freight_value") -> Column:
    """Price plus freight of an order line; NULL when either is missing."""
    return money(price) + money(freight)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` places the way NumPy does: scale, round half to even, unscale."""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(a: Column, b: Column, scale: float = 1.0) -> Column:
    """a / b * scale as a double, NULL when b is zero or either side is NULL."""
    ratio = F.try_divide(a.cast("double"), b.cast("double"))
    return ratio * F.lit(scale) if scale != 1.0 else ratio


def pct(a: Column, b: Column) -> Column:
    return safe_ratio(a, b, 100.0)


def quintile_bucket(rank: Column, n: Column) -> Column:
    """Quintile (1..5) of a 1-based rank among n rows, matching quantile cuts at interpolated edges.

    bucket(r, n) = max(1, (5 (r - 1) + n - 2) div (n - 1)), and 1 when n = 1.
    Unlike ``ntile(5)`` this agrees with cutting at the 20/40/60/80th
    percentiles for every n.
    """
    numerator = F.lit(5) * (rank - F.lit(1)) + n - F.lit(2)
    return (
        F.when(n <= F.lit(1), F.lit(1))
        .otherwise(F.greatest(F.lit(1).cast("bigint"), floor_div(numerator, n - F.lit(1))))
        .cast("int")
    )


def segment_label(r: str | Column = "R_score", f: str | Column = "F_score", m: str | Column = "M_score") -> Column:
    """The first matching RFM segment rule; see SEGMENTS for the order."""
    r, f, m = col(r), col(f), col(m)
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 4) & (f >= 3) & (m >= 3), "Loyal Customers")
        .when((r >= 3) & (f >= 1) & (m >= 3), "Potential Loyalist")
        .when((r >= 4) & (f <= 2) & (m <= 2), "New Customers")
        .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
        .when((r <= 1) & (f <= 2) & (m <= 2), "Lost")
        .otherwise("Need Attention")
    )


def right_closed_band(c: str | Column, bands: Sequence[tuple[str, float, float]]) -> Column:
    """Label of the (low, high] interval holding the value; NULL outside every interval."""
    c = col(c)
    expr = None
    for label, low, high in bands:
        cond = (c > F.lit(low)) & (c <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def risk_band(p: str | Column = "churn_probability") -> Column:
    return right_closed_band(p, RISK_BANDS)


def spend_tier(m: str | Column = "monetary_value") -> Column:
    return right_closed_band(m, SPEND_TIERS)


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")


def coerce_numeric(df, columns):
    """Cast text columns to numbers; text that is no number, ``NaN`` included, becomes NULL."""
    cols = set(columns)
    numbers = {c: F.nanvl(F.col(c).try_cast("double"), F.lit(None).cast("double")).alias(c) for c in cols}
    return df.select(*[numbers.get(c, F.col(c)) for c in df.columns])


def parse_timestamps(df, columns):
    """Parse text columns as timestamps without a time zone; bad text is an error under ANSI mode."""
    cols = set(columns)
    return df.select(*[F.col(c).cast("timestamp_ntz").alias(c) if c in cols else F.col(c) for c in df.columns])


def date_parts(df, column: str = "order_purchase_timestamp"):
    """Add the calendar year, month and date of a timestamp column."""
    ts = F.col(column)
    return df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts)).withColumn("date", F.to_date(ts))


def filter_above(df, column: str, bound: float):
    """Rows whose column is strictly above ``bound`` (NULL never passes)."""
    return df.where(F.col(column) > F.lit(bound))


def cohort_slice(df, column: str, label: str):
    """Rows of one segment, risk band or spend tier."""
    return df.where(F.col(column) == F.lit(label))
