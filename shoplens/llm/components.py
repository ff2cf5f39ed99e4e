"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every end of ``edges``, which has columns ``a`` and ``b`` of one type.

    ``component`` is the component's smallest node.  In each round every node
    joins the neighbour that comes first in a random order, and edges between
    joined nodes go, so the graph shrinks by a constant factor whatever its
    shape.  Repeated edges, loops and nulls do no harm.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a is not null and b is not null").checkpoint()
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("group", F.col("node"))
    left, turn = edges.where("a <> b"), 0
    while not left.isEmpty():
        turn += 1
        both = left.union(left.select("b", "a"))
        own, near = [F.struct(F.xxhash64(c, F.lit(turn)).alias("order"), F.col(c).alias("node")) for c in ("a", "b")]
        first = both.groupBy("a").agg(F.min(near).alias("near")).withColumn("first", F.least(own, "near"))
        joins = first.select(F.col("a").alias("old"), F.col("first.node").alias("new")).checkpoint()
        labels = (
            labels.join(joins, F.col("group") == F.col("old"), "left")
            .select("node", F.coalesce("new", "group").alias("group"))
            .checkpoint()
        )
        left = (
            left.join(joins.toDF("a", "new_a"), "a")
            .join(joins.toDF("b", "new_b"), "b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    names = labels.groupBy("group").agg(F.min("node").alias("component"))
    return labels.join(names, "group").select("node", "component")
