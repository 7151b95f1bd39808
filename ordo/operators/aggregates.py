"""Period totals, totals to date and period-over-period comparisons.

All of these aggregate first (partial aggregation happens before the
shuffle, so a hot key only ships one partial row per task) and then work on
the per-period totals, whose size per key is the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordo.operators.ordered import UNBOUNDED_PRECEDING


def period_totals(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    value: str,
    total: str = "amount",
    period_name: str = "period",
) -> DataFrame:
    """Sum ``value`` per ``by`` and ``period``; null keys form their own groups."""
    return df.groupBy(*by, F.col(period).alias(period_name)).agg(F.sum(value).alias(total))


def cumulative_by_period(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    value: str,
    total: str = "amount",
    cumulative: str = "cumulative_amount",
    period_name: str = "period",
) -> DataFrame:
    """Each period's total and the total to date, per ``by``, in period order.

    Rows with a null key or period are dropped. Periods without rows are not
    filled in. The running total skips null period totals and is null while
    none has been seen.
    """
    kept = df.where(F.col(period).isNotNull())
    for key in by:
        kept = kept.where(F.col(key).isNotNull())
    totals = period_totals(kept, by, period, value, total, period_name)
    w = Window.partitionBy(*by).orderBy(period_name).rowsBetween(UNBOUNDED_PRECEDING, 0)
    return totals.withColumn(cumulative, F.sum(total).over(w))


def prior_period_pairs(
    totals: DataFrame,
    by: Sequence[str],
    period: str = "period",
    value: str = "amount",
    prior_period: str = "prior_period",
    prior_value: str = "prior_amount",
) -> DataFrame:
    """Pair each period total with itself and every earlier total of the same key.

    An equi-join on ``by`` with ``prior <= period`` as the residual condition;
    its output is quadratic in the periods of one key, which is what it lists.
    """
    left = totals.alias("cur")
    right = totals.select(
        *by, F.col(period).alias(prior_period), F.col(value).alias(prior_value)
    ).alias("pri")
    cond = [F.col(f"cur.{k}") == F.col(f"pri.{k}") for k in by]
    cond.append(F.col(f"pri.{prior_period}") <= F.col(f"cur.{period}"))
    return left.join(right, cond, "inner").select(
        *[F.col(f"cur.{k}") for k in by],
        F.col(f"cur.{period}"),
        F.col(f"pri.{prior_period}"),
        F.col(f"cur.{value}"),
        F.col(f"pri.{prior_value}"),
    )


def previous_period(
    totals: DataFrame,
    by: Sequence[str],
    period: str = "period",
    value: str = "amount",
) -> DataFrame:
    """Add the nearest earlier period of the same key, its total and the change."""
    w = Window.partitionBy(*by).orderBy(period)
    return (
        totals.withColumn(f"previous_{period}", F.lag(period).over(w))
        .withColumn(f"previous_{value}", F.lag(value).over(w))
        .withColumn("change", F.col(value) - F.col(f"previous_{value}"))
    )
