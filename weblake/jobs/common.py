"""Shared helpers for table-level jobs: table loading, run parameters, work folders.

A job takes a ``SparkSession`` and the folder holding the lake's tables (one
Parquet dataset per table, ``<root>/<name>.parquet``) and returns a lazy
``DataFrame``; only jobs whose purpose is to write (silver, gold, streams)
run actions.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Processing time stamped on silver rows when a job is not given one.
DEFAULT_AT = dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the lake, read from ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write keep their output and stream checkpoints below it, so
    every executor sees them and they survive the loss of any one machine.
    Only a local-mode session without the setting gets a fresh temporary
    folder of its own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="weblake-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
