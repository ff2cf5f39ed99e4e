"""Exact duplicates among texts, whatever number of copies one text has.

Texts are compared by their SHA-256 digest.  A frequent-items sketch (a
Misra-Gries summary) names the few digests that may be common.  Their copies
are counted and their winners found by partial sums, and these winners, never
more than the sketch has counters, are broadcast: rows of common texts are
settled where they are read.  Only the other rows are shuffled by digest, and
there no digest has more than a small share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir

# Digests that the sketch counts at once.  One held by more than about a thousandth of all rows is always found.
COUNTERS = 4096


def text_digest(text: str) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8; null is like an empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def common_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of ``digest``, every very common one among them."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketches = rows.groupBy(F.spark_partition_id() % parts).agg(
        F.expr(f"approx_top_k_accumulate(digest, {counters})").alias("sketch")
    )
    # Grouped by a constant, so that an empty table has no sketch instead of a broken one.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {counters})").alias("top")
    )
    return merged.select(F.explode("top").alias("top")).select(F.col("top.item").alias("digest"))


def winners(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """(digest, winner, copies) of the common digests among rows of (digest, place), by exact counting.

    The winner is the largest ``place``.
    """
    candidates = F.broadcast(common_digests(rows, counters))
    return rows.join(candidates, "digest").groupBy("digest").agg(F.max("place").alias("winner"), F.count("*").alias("copies"))


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal texts the row with the largest key stays, and of rows that repeat
    this key any one.  A null key is the smallest, a null text is an empty one.
    An empty table has no groups, and other columns of ``docs`` don't matter.
    """
    shared_dir(docs.sparkSession)
    place = F.struct(F.col(key).alias("id"), F.monotonically_increasing_id().alias("row")).alias("place")
    # Written once, so that row numbers hold and texts are read a single time.
    rows = docs.select(place, text_digest(text).alias("digest")).checkpoint()
    marked = rows.join(F.broadcast(winners(rows, counters).checkpoint()), "digest", "left")
    same = Window.partitionBy("digest")
    rare = marked.where("copies is null").select(
        "digest", "place", F.max("place").over(same).alias("winner"), F.count("*").over(same).alias("copies")
    )
    return marked.where("copies is not null").select(rare.columns).union(rare).select(
        F.col("place.id").alias(key),
        F.col("winner.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place") == F.col("winner")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with all their columns.

    The same rows stay as in ``duplicate_groups``.  Copies of common texts go
    before the shuffle.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.struct(F.col(key).alias("id")).alias("place"), text_digest(text).alias("digest")).checkpoint()
    common = winners(rows, counters).select("digest", F.col("winner.id").alias("winner"), F.lit(True).alias("common"))
    row, digest = F.struct(*[F.col(f"`{c}`") for c in docs.columns]), text_digest(text)
    left = docs.select(row.alias("row"), F.struct(F.col(key).alias("id")).alias("place"), digest.alias("digest"))
    left = left.join(F.broadcast(common), "digest", "left").where(F.col("common").isNull() | F.col("place.id").eqNullSafe(F.col("winner")))
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc_nulls_last("place.id")))
    return left.withColumn("turn", first).where("turn = 1").select("row.*")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of all with its text, the number of copies and the text's digest."""
    return duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
