"""Shared working folders.

Jobs that persist tables, models or streaming checkpoints put them under the
folder the cluster names in `spark.checkpoint.dir`, which must be visible to
every executor.  On a local master with no such setting a fresh local folder is
used instead, since there every task runs on the same machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinerank-"))
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(f"{_CONF} must name a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() and ALS checkpoints have a reliable
    folder, and return the shared root."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd")
    return root


def stable_dir(spark: SparkSession, name: str) -> str:
    """A folder that keeps its name across runs (tables that are replaced)."""
    return f"{shared_root(spark)}/cinerank/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used."""
    return f"{shared_root(spark)}/cinerank/{name}-{uuid.uuid4().hex[:12]}"
