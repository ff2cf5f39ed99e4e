"""Tables with one current row per key, kept up to date in place of being rewritten.

Two forms for two uses:

* ``merge_by_key`` deals rows to hash buckets, each with its own files.  A
  merge writes new files for the buckets that it touches and keeps the others.
  It suits tables that many read and few change.
* ``add_changes`` keeps changes in pieces.  A new piece takes in earlier ones
  that are not much larger, so there are only as many pieces as the table has
  doublings in size, and reading costs the same after any number of batches.
  It suits streams of small batches.

Both note the files in use last, as a run of their own (see ``sources.runs``).
A write that breaks off changes nothing, and no earlier file is touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import shared_dir
from shoplens.sources.runs import RUN, new_run_id, read_current, run_path, write_run

BUCKET = "bucket"


# ---------------------------------------------------------------- hash buckets


def bucket_runs(spark: SparkSession, target: str) -> tuple[int, dict[int, str]] | None:
    """The table's number of buckets, and for each one with rows the run that holds them; None if there is no table."""
    used = read_current(spark, f"{target}/buckets")
    # One row per bucket.
    rows = used.collect() if used is not None else []
    return (rows[0]["buckets"], {r[BUCKET]: r[RUN] for r in rows if r[RUN]}) if rows else None


def _bucket_rows(spark: SparkSession, target: str, runs: dict[int, str]) -> DataFrame | None:
    paths = [f"{target}/rows/{RUN}={run}/{BUCKET}={bucket}" for bucket, run in runs.items()]
    return spark.read.parquet(*paths) if paths else None


def read_keyed(spark: SparkSession, target: str) -> DataFrame | None:
    """The current rows of a table that ``merge_by_key`` keeps; None if nothing was ever merged into it."""
    found = bucket_runs(spark, target)
    return None if found is None else _bucket_rows(spark, target, found[1])


def merge_by_key(spark: SparkSession, target: str, fresh: DataFrame, keys: Sequence[str], buckets: int = 32) -> DataFrame:
    """Upsert ``fresh`` into the table at ``target`` by ``keys``; returns the new current table.

    Rows of ``fresh`` replace current rows with the same key, new keys are
    inserted and the others kept.  Of rows that share a key within ``fresh``,
    one is taken.  ``buckets`` counts for a new table only; choose as many as
    let a task write one.
    """
    shared_dir(spark)
    keys, columns = list(keys), fresh.columns
    buckets, runs = bucket_runs(spark, target) or (buckets, {})
    incoming = fresh.dropDuplicates(keys).withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).checkpoint()
    touched = {r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()}
    before = _bucket_rows(spark, target, {b: r for b, r in runs.items() if b in touched})
    if before is not None:
        kept = before.join(incoming.select(*keys), keys, "left_anti").select(columns)
        incoming = incoming.unionByName(kept.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")))
    run = new_run_id()
    if touched or not runs:
        incoming.repartition(buckets, BUCKET).write.partitionBy(BUCKET).parquet(f"{target}/rows/{RUN}={run}")
    runs = runs | dict.fromkeys(touched, run)
    noted = [(buckets, b, r) for b, r in runs.items()] or [(buckets, 0, None)]
    write_run(spark.createDataFrame(noted, f"buckets int, {BUCKET} int, {RUN} string").coalesce(1), f"{target}/buckets")
    current = _bucket_rows(spark, target, runs)
    return spark.createDataFrame([], fresh.schema) if current is None else current.select(columns)


def register_keyed(spark: SparkSession, target: str, namespace: str, name: str) -> None:
    """Let ``namespace.name`` show the current rows of a table that ``merge_by_key`` keeps."""
    _, runs = bucket_runs(spark, target)
    columns = ", ".join(f"`{c}`" for c in _bucket_rows(spark, target, runs).columns)
    parts = [f"({RUN} = '{run}' AND {BUCKET} = {bucket})" for bucket, run in runs.items()]
    spark.sql(
        f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT {columns} FROM parquet.`{target}/rows` WHERE {' OR '.join(parts)}"
    )


# ---------------------------------------------------------------- changes in pieces

TURN = "turn"
Combine = Callable[[DataFrame], DataFrame]


def newest(keys: Sequence[str]) -> Combine:
    """Of rows with the same ``keys``, the one that came last."""

    def combine(rows: DataFrame) -> DataFrame:
        row = F.struct(*[c for c in rows.columns if c != TURN])
        return rows.groupBy(*keys).agg(F.max_by(row, TURN).alias("row")).select("row.*")

    return combine


def _pieces(spark: SparkSession, target: str) -> list[tuple[str, int]]:
    noted = read_current(spark, f"{target}/pieces")
    # One row per piece, a few dozens at most.
    return [] if noted is None else [(r["path"], r["rows"]) for r in noted.orderBy(TURN).collect()]


def _together(spark: SparkSession, pieces: list[tuple[str, int]], last: DataFrame | None = None) -> DataFrame:
    """The rows of some pieces and of a batch after them, with their ``turn``."""
    parts = [spark.read.parquet(path) for path, _ in pieces] + ([last] if last is not None else [])
    rows = parts[0].withColumn(TURN, F.lit(0))
    for turn, part in enumerate(parts[1:], 1):
        rows = rows.unionByName(part.withColumn(TURN, F.lit(turn)))
    return rows


def add_changes(batch: DataFrame, target: str, combine: Combine) -> None:
    """Take changed rows into the table at ``target``.

    ``combine`` gets rows of several batches with their ``turn`` and returns
    one row per key.  Taking in the same batch twice must make no difference
    to it, because a stream repeats a batch after a failure.
    """
    spark = batch.sparkSession
    shared_dir(spark)
    batch = combine(batch.withColumn(TURN, F.lit(0))).checkpoint()
    pieces, rows = _pieces(spark, target), batch.count()
    if not rows:
        return
    small = len(pieces)
    while small and pieces[small - 1][1] <= 2 * rows:
        small -= 1
        rows += pieces[small][1]
    merged = combine(_together(spark, pieces[small:], batch)) if small < len(pieces) else batch
    path = run_path(f"{target}/rows")
    merged.write.parquet(path)
    pieces = [*pieces[:small], (path, spark.read.parquet(path).count())]
    noted = [(turn, path, rows) for turn, (path, rows) in enumerate(pieces)]
    write_run(spark.createDataFrame(noted, f"{TURN} int, path string, rows long").coalesce(1), f"{target}/pieces")


def read_changes(spark: SparkSession, target: str, combine: Combine) -> DataFrame | None:
    """The current row of each key; None if nothing ever arrived."""
    pieces = _pieces(spark, target)
    return combine(_together(spark, pieces)) if pieces else None
