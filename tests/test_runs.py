"""Run folders: each write is a new folder, the newest one is current, earlier ones stay untouched."""

from __future__ import annotations

import os
import time

from shoplens.sources.runs import publish, read_current, write_run


def test_newest_run_is_current_and_old_runs_remain(spark, scratch):
    base = os.path.join(scratch, "table")
    assert read_current(spark, base) is None
    first = write_run(spark.createDataFrame([(1,)], "v int"), base)
    time.sleep(0.01)
    second = write_run(spark.createDataFrame([(2,), (3,)], "v int"), base)
    assert first != second
    assert sorted(r["v"] for r in read_current(spark, base).collect()) == [2, 3]
    assert [r["v"] for r in spark.read.parquet(first).collect()] == [1]
    assert len([d for d in os.listdir(base) if d.startswith("run=")]) == 2


def test_empty_table_replaces_and_broken_run_is_ignored(spark, scratch):
    base = os.path.join(scratch, "table")
    write_run(spark.range(5), base)
    write_run(spark.range(0), base)
    assert read_current(spark, base).count() == 0
    broken = write_run(spark.range(9), base)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert read_current(spark, base).count() == 0


def test_published_name_shows_the_newest_complete_run(spark, scratch):
    base = os.path.join(scratch, "table")
    for rows in (5, 3, 0, 4):
        publish(spark.range(rows), base, "published_runs", "numbers")
        assert spark.table("published_runs.numbers").count() == rows
    write_run(spark.range(9), base)  # never published
    assert spark.table("published_runs.numbers").count() == 4
