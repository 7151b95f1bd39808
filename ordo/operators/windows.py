"""Window metrics over a keyed series: running, trailing, centred and offset frames.

Each function adds one column. ``bucket=None`` uses a plain Spark window;
passing a bucket switches to the two-level plan of
:mod:`ordo.operators.ordered`, which splits large keys over many tasks. Frames
count rows, not time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordo.operators.ordered import UNBOUNDED_PRECEDING, frame_aggregates


def running_sum(df: DataFrame, value: str, by: Sequence[str], order_by: Sequence[str],
                name: str = "running_sum", bucket: Column | None = None) -> DataFrame:
    """Sum from the first row of the key to the current row."""
    return frame_aggregates(df, value, order_by, by, {name: (UNBOUNDED_PRECEDING, 0, "sum")}, bucket=bucket)


def frame_sum(df: DataFrame, value: str, by: Sequence[str], order_by: Sequence[str],
              start: int = -3, end: int = 0, name: str = "frame_sum",
              bucket: Column | None = None) -> DataFrame:
    """Sum over rows ``start``..``end`` around the current row, clipped at the edges."""
    return frame_aggregates(df, value, order_by, by, {name: (start, end, "sum")}, bucket=bucket)


def moving_average(df: DataFrame, value: str, by: Sequence[str], order_by: Sequence[str],
                   start: int = -1, end: int = 1, name: str = "moving_avg",
                   bucket: Column | None = None) -> DataFrame:
    """Mean of the non-null values in rows ``start``..``end`` around the current row."""
    return frame_aggregates(df, value, order_by, by, {name: (start, end, "avg")}, bucket=bucket)


def previous_value(df: DataFrame, value: str, by: Sequence[str], order_by: Sequence[str],
                   offset: int = 1, name: str = "previous", bucket: Column | None = None) -> DataFrame:
    """The value ``offset`` rows back; null on the first ``offset`` rows."""
    return frame_aggregates(df, value, order_by, by, lags={name: offset}, bucket=bucket)


def rank_in_group(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank within a key: ties share a rank and leave a gap after it."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(*order_by)))


def rank_by_counts(df: DataFrame, by: Sequence[str], order: str, name: str = "rank") -> DataFrame:
    """``rank()`` within ``by`` by ``order`` (ascending, nulls first), without a window per key.

    The rank of a value is one plus the number of rows of the key with a
    smaller value. It is computed on the row counts per key and value, then
    joined back, so a key holding many rows is never ordered in one task.
    """
    counts = df.groupBy(*by, order).agg(F.count(F.lit(1)).alias("__rows"))
    w = Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_first()).rowsBetween(UNBOUNDED_PRECEDING, -1)
    ranks = counts.select(
        *by, order, (F.coalesce(F.sum("__rows").over(w), F.lit(0)) + 1).cast("int").alias(name)
    )
    keys = [*by, order]
    left, right = df.alias("l"), ranks.alias("r")
    cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in keys]
    return left.join(right, cond, "inner").select(F.col("l.*"), F.col(f"r.{name}"))
