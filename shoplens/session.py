"""Spark session settings and the shared working folder.

Jobs that cut lineage (checkpoints) or write intermediate tables need a folder
that every executor can reach.  On a cluster that folder is named by the
``spark.checkpoint.dir`` setting; this module reads it from the session and
only creates a local folder when none is set and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_SETUP = threading.Lock()


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "shoplens") -> SparkSession:
    """A session configured for these jobs: UTC, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: the session's checkpoint folder.

    When the session names none and runs locally, a fresh folder under the
    system temp area is created and registered as the checkpoint folder.  On a
    cluster without the setting this raises, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    with _SETUP:
        return sc.getCheckpointDir() or _choose_shared_dir(spark)


def _choose_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's outputs."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}") if "://" not in base else f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
