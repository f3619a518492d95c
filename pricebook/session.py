"""Session helpers: storage locations read from the running Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  When the session has no
    checkpoint folder at all, one is placed under the warehouse folder, which is
    shared storage on a cluster as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = warehouse_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, without a trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the warehouse for one run's outputs."""
    return f"{warehouse_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
