"""Keyed tables fed by streams: a change log per micro-batch, resolved on read.

Each micro-batch writes only its changed rows, once, to its own attempt
folder ``{target}/changes/batch_id=N/attempt=M`` and then records the
attempt as complete under ``{target}/done``. A batch replayed after a failure
writes a new attempt with the same rows; readers take one completed attempt
per batch, so every batch counts exactly once and nothing is overwritten.
A reader resolves the log to one row per key: the row with the greatest
``order`` values (latest-message-wins upserts) or, without ``order``, the row
of the latest batch (running totals that a streaming aggregation re-emits). With
``sums``, the log holds what each batch adds, and the named columns are added up.
The work per batch is proportional to the batch, not to the table.

:func:`compact` folds the log up to its newest batch into a base under
``{target}/base/batch_id=N``, written and recorded as complete (under
``{target}/based``) like a batch; reads then combine the newest base with the
later batches only, which bounds their cost. Compaction writes a new folder and
never changes the ones a running reader may be using, so a stream may compact
its table between two batches (:func:`keep_changes`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _write_attempt(rows: DataFrame, target: str, data: str, record: str, batch_id: int) -> None:
    """Write rows below ``data`` and then their record; attempt ids are random positive 63-bit numbers."""
    attempt = uuid.uuid4().int >> 65
    rows.write.mode("errorifexists").parquet(f"{target}/{data}/batch_id={batch_id}/attempt={attempt}")
    done = rows.sparkSession.range(1).select(F.current_timestamp().alias("written_at"))
    done.write.mode("errorifexists").parquet(f"{target}/{record}/batch_id={batch_id}/attempt={attempt}")


def write_changes(rows: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows; a replay writes a new attempt that readers ignore."""
    _write_attempt(rows, target, "changes", "done", batch_id)


def _unless_missing(error: AnalysisException) -> None:
    """Pass over a path that does not exist yet; anything else is a fault of the table."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def _newest_base(spark: SparkSession, target: str) -> tuple[int, int | None]:
    """The last batch that a complete base covers, and the attempt that wrote it; (-1, None) without a base."""
    try:
        newest = F.struct("batch_id", -F.col("attempt"))
        found = spark.read.parquet(f"{target}/based").agg(F.max(newest).alias("b")).select("b.*").first()
    except AnalysisException as error:
        _unless_missing(error)
        return -1, None
    return found[0], -found[1]


def _resolved(
    rows: DataFrame, keys: Sequence[str], schema: T.StructType, order: Sequence[str] | None, sums: Sequence[str] | None
) -> DataFrame:
    if sums:
        added = rows.groupBy(*keys).agg(*[F.sum(c).cast(schema[c].dataType).alias(c) for c in sums])
        return added.select(*schema.names)
    rank = [F.col(c) for c in order] if order else []
    rank.append(F.col("batch_id"))
    payload = F.struct(*[F.col(c) for c in schema.names])
    return rows.groupBy(*keys).agg(F.max_by(payload, F.struct(*rank)).alias("__row")).select("__row.*")


def _log(spark: SparkSession, target: str, schema: T.StructType) -> tuple[DataFrame | None, int]:
    upto, attempt = _newest_base(spark, target)
    parts = []
    if attempt is not None:
        base = spark.read.parquet(f"{target}/base/batch_id={upto}/attempt={attempt}").select(*schema.names)
        parts.append(base.withColumn("batch_id", F.lit(upto)))
    try:
        changes = _chosen_changes(spark, target, upto)
        parts.append(changes.select(*schema.names, F.col("batch_id").cast("int")))
    except AnalysisException as error:
        _unless_missing(error)
    if not parts:
        return None, upto
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    return log, upto


def _chosen_changes(spark: SparkSession, target: str, after: int = -1) -> DataFrame:
    done = spark.read.parquet(f"{target}/done").where(F.col("batch_id") > after)
    chosen = done.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    changes = spark.read.parquet(f"{target}/changes").where(F.col("batch_id") > after)
    return changes.join(chosen, ["batch_id", "attempt"], "left_semi")


def read_changes(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Every row of every completed batch at ``target``, each batch once, as ``schema``."""
    try:
        return _chosen_changes(spark, target).select(*schema.names)
    except AnalysisException as error:
        _unless_missing(error)
        return spark.createDataFrame([], schema)


def read_keyed(
    spark: SparkSession,
    target: str,
    keys: Sequence[str],
    schema: T.StructType,
    order: Sequence[str] | None = None,
    sums: Sequence[str] | None = None,
) -> DataFrame:
    """The table at ``target``: one row per key, resolved from the base and the later batches."""
    log, _ = _log(spark, target, schema)
    if log is None:
        return spark.createDataFrame([], schema)
    return _resolved(log, keys, schema, order, sums).select(*schema.names)


def compact(
    spark: SparkSession,
    target: str,
    keys: Sequence[str],
    schema: T.StructType,
    order: Sequence[str] | None = None,
    sums: Sequence[str] | None = None,
) -> int:
    """Fold the change log into a new base; return the last batch id it covers (-1 if none)."""
    log, upto = _log(spark, target, schema)
    if log is None:
        return upto
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None or newest <= upto:
        return upto
    _write_attempt(_resolved(log, keys, schema, order, sums), target, "base", "based", newest)
    return newest


def pending_batches(spark: SparkSession, target: str) -> int:
    """Completed batches not yet folded into a base."""
    upto, _ = _newest_base(spark, target)
    try:
        done = spark.read.parquet(f"{target}/done").where(F.col("batch_id") > upto)
    except AnalysisException as error:
        _unless_missing(error)
        return 0
    return done.select("batch_id").distinct().count()


def compact_if_needed(
    spark: SparkSession,
    target: str,
    keys: Sequence[str],
    schema: T.StructType,
    order: Sequence[str] | None = None,
    max_pending: int = 100,
) -> int | None:
    """Compact when more than ``max_pending`` batches wait outside the base; return the new base."""
    if pending_batches(spark, target) <= max_pending:
        return None
    return compact(spark, target, keys, schema, order)


def keep_changes(
    rows: DataFrame,
    target: str,
    batch_id: int,
    keys: Sequence[str],
    schema: T.StructType,
    order: Sequence[str] | None = None,
    every: int = 100,
    sums: Sequence[str] | None = None,
) -> None:
    """Write one micro-batch's changed rows and fold the log into a new base after every ``every`` batches.

    A stream that never ends keeps its table bounded in this way: at most
    ``every`` batches lie outside the base.
    """
    write_changes(rows, target, batch_id)
    if (batch_id + 1) % every == 0:
        compact(rows.sparkSession, target, keys, schema, order, sums)
