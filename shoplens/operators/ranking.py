"""Exact global ranks, running sums and quantiles without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  These operators instead range-partition the rows on the full sort
order (Spark samples the boundaries), number the rows inside each range, and
add per-range offsets taken from a table with one row per range.  The ranged
rows are checkpointed to the shared folder first, so the row numbers and the
range totals always come from the same materialised partitioning, and a lost
executor cannot make them disagree.

The per-range table has as many rows as there are ranges (set by the caller
or the session's shuffle partition count), so collecting and broadcasting it
is bounded no matter how large the input grows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir

_PID, _MID, _LOCAL = "_range_id", "_range_mid", "_range_pos"

# A lookup table above this many rows is joined with a shuffle instead of broadcast.
BROADCAST_ROWS = 2_000_000


@dataclass
class Ordered:
    """Rows numbered in a total order; ``rows`` is the table's row count."""

    df: DataFrame
    rows: int


def range_count(spark, partitions: int | None = None) -> int:
    if partitions:
        return partitions
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def _sum_type(dtype: str) -> str:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype)
    if m:
        return f"decimal(38,{m.group(2)})"
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return "bigint"
    return "double"


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    *,
    rn: str = "rn",
    running: Sequence[tuple[str, str]] = (),
    partitions: int | None = None,
) -> Ordered:
    """Add a 1-based global row number ``rn`` in the given order.

    ``order`` must be a total order (end it with a unique key), otherwise row
    numbers among tied rows are arbitrary.  ``running`` lists (column, output)
    pairs; each output is the inclusive running sum of the column in that
    order.  Returns the numbered rows and the total row count.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranges = range_count(spark, partitions)
    ranged = (
        df.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID))
    )
    dtypes = dict(df.dtypes)
    ranged = ranged.checkpoint(eager=True)
    totals = [F.count(F.lit(1)).alias("_range_rows")]
    totals += [F.sum(c).alias(f"_range_sum_{i}") for i, (c, _) in enumerate(running)]
    # One row per range: bounded by the range count, never by the data.
    per_range = [
        (r[_PID], r["_range_rows"], [r[f"_range_sum_{i}"] for i in range(len(running))])
        for r in ranged.groupBy(_PID).agg(*totals).orderBy(_PID).collect()
    ]
    ranged = ranged.withColumn(_LOCAL, F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33))

    offset_rows, seen, sums = [], 0, [None] * len(running)
    for pid, rows, range_sums in per_range:
        offset_rows.append((pid, seen, *sums))
        seen += rows
        for i, v in enumerate(range_sums):
            if v is not None:
                sums[i] = v if sums[i] is None else sums[i] + v

    fields = [f"{_PID} INT", "_range_off BIGINT"]
    fields += [f"_range_off_{i} {_sum_type(dtypes[c])}" for i, (c, _) in enumerate(running)]
    offsets = spark.createDataFrame(offset_rows, ", ".join(fields))

    out = ranged.join(F.broadcast(offsets), _PID).withColumn(rn, F.col("_range_off") + F.col(_LOCAL) + F.lit(1))
    if running:
        within = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for i, (c, name) in enumerate(running):
            out = out.withColumn(name, F.coalesce(F.col(f"_range_off_{i}"), F.lit(0)) + F.sum(c).over(within))
    keep = list(df.columns) + [rn] + [name for _, name in running]
    return Ordered(out.select(*keep), seen)


def value_ranks(
    df: DataFrame,
    value: str,
    *,
    descending: bool = False,
    weight: str | None = None,
    partitions: int | None = None,
) -> Ordered:
    """Per distinct value: ``rows`` with that value and ``min_rank``, the lowest 1-based rank it gets.

    Equal values share the rank of their first row (SQL ``RANK``).  With
    ``weight`` each row stands for that many rows.  The histogram is built
    with a partial aggregate, so a value held by a third of all rows costs no
    more than any other.
    """
    count = F.sum(F.col(weight).cast("bigint")) if weight else F.count(F.lit(1))
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(count.alias("rows")).where(F.col("rows") > 0)
    key = F.col(value).desc() if descending else F.col(value).asc()
    ordered = number_rows(hist, [key], rn="_value_pos", running=[("rows", "_cum_rows")], partitions=partitions)
    ranks = ordered.df.select(value, "rows", (F.col("_cum_rows") - F.col("rows") + F.lit(1)).alias("min_rank"))
    return Ordered(ranks, ordered.rows)


def attach_min_rank(df: DataFrame, value: str, out: str, *, descending: bool = False) -> DataFrame:
    """Add ``out``: the SQL ``RANK`` of each row's value over the whole table."""
    ranks = value_ranks(df, value, descending=descending)
    lookup = ranks.df.select(value, F.col("min_rank").alias(out))
    if ranks.rows <= BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    return df.join(lookup, value, "left")


def exact_median(df: DataFrame, value: str, weight: str | None = None) -> DataFrame:
    """One row with ``median``: the middle non-NULL value, or the mean of the two middle ones.

    Works from the value histogram and running counts, so no task ever holds
    all values; money stays exact as decimals until the final division.
    ``weight`` makes each row count that many times.
    """
    ranks = value_ranks(df, value, weight=weight)
    hist = ranks.df
    n = hist.agg(F.sum("rows").alias("n"))
    covered = hist.crossJoin(F.broadcast(n)).select(
        value,
        (F.col("min_rank")).alias("first_pos"),
        (F.col("min_rank") + F.col("rows") - F.lit(1)).alias("last_pos"),
        ((F.col("n") + F.lit(1)) / F.lit(2)).cast("bigint").alias("lo"),
        ((F.col("n") + F.lit(2)) / F.lit(2)).cast("bigint").alias("hi"),
    )

    def at(pos: str) -> Column:
        return F.max(F.when((F.col("first_pos") <= F.col(pos)) & (F.col(pos) <= F.col("last_pos")), F.col(value)))

    picked = covered.agg(at("lo").alias("_lo"), at("hi").alias("_hi"))
    return picked.select(((F.col("_lo") + F.col("_hi")).cast("double") / F.lit(2.0)).alias("median"))


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], weight: str | None = None) -> DataFrame:
    """Rows (q, value): the value at 1-based position max(1, ceil(q x n)) of the ascending order.

    Read off the (weighted) value histogram and its running counts, so it is
    exact without holding the values of a group in one task.
    """
    spark = df.sparkSession
    ranks = value_ranks(df, value, weight=weight).df
    n = ranks.agg(F.sum("rows").alias("_n"))
    wanted = spark.createDataFrame([(float(q),) for q in qs], "q DOUBLE")
    target = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("q") * F.col("_n")).cast("bigint"))
    covered = (
        ranks.crossJoin(F.broadcast(n))
        .crossJoin(F.broadcast(wanted))
        .where((F.col("min_rank") <= target) & (target <= F.col("min_rank") + F.col("rows") - F.lit(1)))
    )
    return covered.select("q", F.col(value).alias("value"))
