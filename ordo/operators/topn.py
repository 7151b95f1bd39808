"""Top-N rows per group and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int = 2,
    name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_by`` order, numbered 1..n.

    The number is a row number: ties get distinct numbers. Spark plans the
    filter as a partial group limit before the shuffle and a final one after
    it, so even a group holding most rows ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 20, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their 1-based position.

    Spark runs this as a per-task top-n followed by a merge of at most ``n``
    rows per task; only those ``n`` rows are then numbered.
    """
    head = df.orderBy(*order_by).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order_by)).cast("long"))
