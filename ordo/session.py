"""Session-level helpers: where jobs keep the tables and checkpoints they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and sinks all live below it, so any
    executor can read them back after a task or an executor is lost. When the
    setting is missing on a local session (tests, notebooks) a private folder
    is created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ordo-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/ordo/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base_dir: str, name: str):
    """Read the Parquet table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
