"""Keyed tables: merges keep the files of other buckets, and reading stays cheap after many small batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplens.sources import keyed
from shoplens.sources.runs import current_run


def rows_of(spark, keys, value):
    return spark.createDataFrame([(f"k{k}", value) for k in keys], "k string, v int")


def test_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    keyed.merge_by_key(spark, scratch, rows_of(spark, range(200), 1), ["k"], buckets=16)
    _, before = keyed.bucket_runs(spark, scratch)
    merged = keyed.merge_by_key(spark, scratch, rows_of(spark, [3, 500], 2), ["k"])
    _, after = keyed.bucket_runs(spark, scratch)
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(before) == 16 and 1 <= len(changed) <= 2
    want = {f"k{k}": 2 if k in (3, 500) else 1 for k in [*range(200), 500]}
    assert dict(map(tuple, merged.collect())) == want
    spark.sql("CREATE DATABASE IF NOT EXISTS keyed_test")
    keyed.register_keyed(spark, scratch, "keyed_test", "shown")
    assert dict(map(tuple, spark.table("keyed_test.shown").collect())) == want


def test_merge_of_nothing(spark, scratch):
    none = rows_of(spark, [], 0)
    assert keyed.read_keyed(spark, scratch) is None
    assert keyed.merge_by_key(spark, scratch, none, ["k"]).count() == 0
    assert keyed.merge_by_key(spark, scratch, rows_of(spark, [1], 1), ["k"]).count() == 1
    assert keyed.merge_by_key(spark, scratch, none, ["k"]).count() == 1


def test_pieces_do_not_add_up(spark, scratch):
    draw, want, latest = random.Random(1), {}, keyed.newest(["k"])
    for turn in range(25):
        keys = draw.sample(range(60), 5)
        want |= {f"k{k}": turn for k in keys}
        keyed.add_changes(rows_of(spark, keys, turn), scratch, latest)
        assert len(keyed._pieces(spark, scratch)) <= 6
    assert dict(map(tuple, keyed.read_changes(spark, scratch, latest).collect())) == want
    keyed.add_changes(rows_of(spark, keys, turn), scratch, latest)  # the last batch once more
    assert dict(map(tuple, keyed.read_changes(spark, scratch, latest).collect())) == want


def test_broken_batch_changes_nothing(spark, scratch):
    latest = keyed.newest(["k"])
    keyed.add_changes(rows_of(spark, [1, 2], 1), scratch, latest)
    noted = current_run(spark, f"{scratch}/pieces")
    with pytest.raises(Exception, match="stopped"):
        keyed.add_changes(rows_of(spark, [3], 2).withColumn("v", F.raise_error(F.lit("stopped")).cast("int")), scratch, latest)
    assert current_run(spark, f"{scratch}/pieces") == noted
    assert keyed.read_changes(spark, scratch, latest).count() == 2
