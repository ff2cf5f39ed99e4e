"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order at a speed in proportion
to its target.  A document's virtual finish time is the number of words that
its source has sent by then, divided by the source's target.  The mix is what
has arrived, in order of finish time, when the total budget is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ranking import number_rows


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, ...).

    Sources take the weights in turn, by code point and the null source last,
    and share the sum of all sizes.  No target is above ``most_repeats`` times
    the source's size; what others give up is shared again by weight.
    """
    ranked = number_rows(sources, [F.col("source").isNull(), F.col("source")], rn="place").df
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights)).cast("int"))
    ranked = ranked.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most_repeats))})
    # Shares rise together until they meet a source's limit; the lowest limit for its weight is met first.
    ranked = ranked.withColumn("level", F.col("limit") / F.col("weight"))
    running = [("limit", "limits_met"), ("weight", "weights_met")]
    ordered = number_rows(ranked, ["level", "place"], rn="met", running=running).df
    whole = ranked.agg(F.sum("source_size").alias("budget"), F.sum("weight").alias("weights"))
    at_level = F.col("limits_met") + F.col("level") * (F.col("weights") - F.col("weights_met"))
    met = ordered.crossJoin(F.broadcast(whole)).withColumn("limited", at_level <= F.col("budget"))
    free = met.agg(
        (F.max("budget") - F.sum(F.when(F.col("limited"), F.col("limit")).otherwise(0.0))).alias("free"),
        F.sum(F.when(~F.col("limited"), F.col("weight"))).alias("free_weights"),
    )
    share = F.least("limit", F.col("free") * F.col("weight") / F.col("free_weights"))
    target = F.when(F.col("limited"), F.col("limit")).otherwise(share)
    return met.crossJoin(F.broadcast(free)).select(*sources.columns, target.alias("target"))


def mix_sources(
    docs: DataFrame, size: Column, *, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """How much of each document the mix takes: doc_id, source, size, source_size, target, taken.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is a whole number, and
    null counts as 0.  The budget is the sum of all sizes.  The document that a
    source is sending when the budget is used up is cut there, so every source
    meets its target to the word; ``taken`` above ``size`` means repeats.  A
    null source is a source.  Repeated rows are documents of their own, equal
    finish times are ordered by source and place, and an empty table gives an
    empty mix.  The order depends on ids and ``seed`` alone, so a second run
    takes the same documents.
    """
    sized = docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn("shuffled", F.xxhash64("doc_id", F.lit(seed)))
    order = [F.col("source").isNull(), F.col("source"), F.col("shuffled"), F.col("doc_id"), F.col("size")]
    placed = number_rows(sized, order, rn="place", running=[("size", "sent")]).df
    sources = placed.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min(F.col("sent") - F.col("size")).alias("sent_before")
    )
    targets = source_targets(sources, weights, most_repeats).withColumnRenamed("source", "_source")
    queued = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "shuffled")
    # A source that has sent all its documents begins again.
    sent = F.col("sent") - F.col("sent_before") + F.col("round") * F.col("source_size")
    in_time = F.floor("target") - (sent - F.col("size"))
    queued = (
        queued.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
        .withColumn("finish", F.coalesce(F.try_divide(sent, "target"), F.lit(0.0)))
        .withColumn("words", F.greatest(F.lit(0), F.least("size", in_time)).cast("long"))
        .where("round = 0 or words > 0")
        .select("place", "round", "doc_id", "source", "size", "source_size", "target", "finish", "words")
    )
    arrived = number_rows(queued, ["finish", "place", "round"], rn="arrival", running=[("words", "total")]).df
    budget = placed.agg(F.sum("size").alias("budget"))
    within = F.greatest(F.lit(0), F.least("words", F.col("budget") - F.col("total") + F.col("words")))
    return (
        arrived.crossJoin(F.broadcast(budget))
        .groupBy("place", "doc_id", "source", "size", "source_size", "target")
        .agg(F.sum(within).alias("taken"))
        .drop("place")
    )


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def mixed(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as the mix takes them, the last time perhaps cut.

    Needs ``doc_id``, ``source`` and ``text``.  Rows that share an id are taken equally often.
    """
    amounts = mix_sources(docs, word_count(), **options).where("taken > 0")
    copies = F.concat(
        F.array_repeat(F.lit(None).cast("long"), F.expr("taken div size").cast("int")),
        F.when(F.expr("taken % size > 0"), F.array(F.expr("taken % size"))).otherwise(F.array().cast("array<long>")),
    )
    amounts = amounts.groupBy(F.col("doc_id").alias("_id")).agg(F.max_by(copies, "taken").alias("_copies"))
    taken = docs.join(amounts, F.col("doc_id").eqNullSafe(F.col("_id")))
    taken = taken.select(*docs.columns, F.explode("_copies").alias("_words"))
    # Words with the white space before them, so that the part that is kept reads as before.
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), "")
    return taken.withColumn("text", F.when(F.col("_words").isNull(), F.col("text")).otherwise(cut)).drop("_words")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, word_count()).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
