"""Versioned tables: every overwrite keeps the earlier versions readable.

Versions count from 0. With ``format="delta"`` the Delta Lake connector does
the work (``versionAsOf``) and must be on the classpath. With the default
``format="parquet"`` each version is a complete Parquet copy written once to
its own attempt folder, ``{path}/data/version=N/attempt=aXXXX``; the version
becomes visible only when its commit record, ``{path}/commits/version=N``,
names that attempt. Nothing is ever overwritten: a writer that fails before
committing leaves an invisible attempt behind, and of two writers racing for
the same version only the first commit record can be written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of the Parquet-versioned table at ``path``."""
    commits = _commits(spark, path)
    if commits is None:
        return []
    return sorted(r["version"] for r in commits.select("version").distinct().collect())


def write_snapshot(df: DataFrame, path: str, format: str = "parquet") -> int:
    """Overwrite the table at ``path`` with ``df`` and return the new version number."""
    spark = df.sparkSession
    if format == "delta":
        df.write.format("delta").mode("overwrite").save(path)
        return int(spark.sql(f"DESCRIBE HISTORY delta.`{path}`").agg(F.max("version")).first()[0])
    if format != "parquet":
        raise ValueError(f"unsupported snapshot format {format!r}")
    done = versions(spark, path)
    version = (done[-1] + 1) if done else 0
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{path}/data/version={version}/attempt={attempt}")
    commit = spark.range(1).select(F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
    commit.write.mode("errorifexists").parquet(f"{path}/commits/version={version}")
    return version


def read_snapshot(spark: SparkSession, path: str, version: int | None = None, format: str = "parquet") -> DataFrame:
    """Read the table at ``path`` as of ``version`` (the latest when None)."""
    if format == "delta":
        reader = spark.read.format("delta")
        if version is not None:
            reader = reader.option("versionAsOf", version)
        return reader.load(path)
    if format != "parquet":
        raise ValueError(f"unsupported snapshot format {format!r}")
    done = versions(spark, path)
    if not done:
        raise FileNotFoundError(f"no committed version at {path}")
    chosen = done[-1] if version is None else version
    if chosen not in done:
        raise ValueError(f"version {chosen} is not committed at {path}; committed: {done}")
    attempt = spark.read.parquet(f"{path}/commits/version={chosen}").first()["attempt"]
    return spark.read.parquet(f"{path}/data/version={chosen}/attempt={attempt}")


def history(spark: SparkSession, path: str) -> DataFrame:
    """One row per committed version of the Parquet-versioned table at ``path``.

    Columns: ``version``, ``committed_at`` and ``rows`` (the row count of that
    version's committed copy, counted for all versions in one job).
    """
    commits = spark.read.parquet(f"{path}/commits").select("version", "attempt", "committed_at")
    data = spark.read.parquet(f"{path}/data").select("version", "attempt")
    counts = data.join(commits.select("version", "attempt"), ["version", "attempt"], "left_semi")
    counts = counts.groupBy("version").agg(F.count(F.lit(1)).alias("rows"))
    return commits.join(counts, "version", "left").select(
        F.col("version").cast("int"), "committed_at", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
