"""Overlapping validity spans resolved to one winner a day, without comparing spans with each other.

Time is cut in halves again and again, down to single days. A span is covered by
the few largest pieces that fit in it, about two per halving, and each piece
keeps only its best span. On a given day the winner is then the best among the
pieces that hold the day, one per halving. Work therefore grows with the number
of spans times the logarithm of the days they cover, also where thousands of
spans of one key overlap, and a busy key spreads over many tasks by its pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pieces(start: str, end: str, levels: int) -> Column:
    """Numbers of the largest pieces that make up days ``start`` to ``end`` (exclusive); days count from 0."""
    return F.expr(f"""flatten(transform(sequence(0, {levels}), k -> CASE
        WHEN shiftright({start} + shiftleft(1L, k) - 1, k) < shiftright({end}, k) THEN filter(array(
            CASE WHEN shiftright({start} + shiftleft(1L, k) - 1, k) % 2 = 1 THEN shiftright({start} + shiftleft(1L, k) - 1, k) * 64 + k END,
            CASE WHEN shiftright({end}, k) % 2 = 1 THEN (shiftright({end}, k) - 1) * 64 + k END
        ), piece -> piece IS NOT NULL) ELSE array() END))""")


def resolve_spans(df: DataFrame, keys: Sequence[str], start: str, end: str, value: Sequence[str]) -> DataFrame:
    """Spans of each key that never overlap: every day has the ``value`` columns of its winner.

    A row holds the days from ``start`` (null: always before) up to ``end``
    (exclusive; null: for ever). Of the rows that hold a day, the one that
    started last wins, then the one that ends first, then the smallest values,
    nulls first. Adjacent days with equal values form one span; a null start or
    end means that it has none. Repeated rows and empty or inverted spans change
    nothing; rows with a null key are left out. The table's first and last day are looked up first.
    """
    held = df.where(F.coalesce(F.col(start) < F.col(end), F.lit(True))).dropna(subset=list(keys))
    first, last = (F.unix_date(F.least(F.min(start), F.min(end))), F.unix_date(F.greatest(F.max(start), F.max(end))))
    first, last = held.agg(first, last).first()
    first, last = (first - 1, last + 1) if first is not None else (0, 1)
    # Day 0 stands for all time before the first date, and the last one for all time after.
    levels = (last - first).bit_length()
    spans = held.select(
        *keys,
        F.coalesce(F.unix_date(start) - first, F.lit(0)).cast("long").alias("__s"),
        F.coalesce(F.unix_date(end) - first, F.lit(last - first)).cast("long").alias("__e"),
        F.struct(*value).alias("__value"),
    ).groupBy(*keys, "__s", "__e").agg(F.min("__value").alias("__value"))
    best = F.min(F.struct((-F.col("__s")).alias("s"), F.col("__e").alias("e"), F.col("__value").alias("value"))).alias("__best")
    covers = spans.withColumn("__piece", F.explode(_pieces("__s", "__e", levels))).groupBy(*keys, "__piece").agg(best)
    # Winners can change only where a span starts or ends.
    marks = spans.select(*keys, F.explode(F.array("__s", "__e")).alias("__day")).distinct()
    holding = F.explode(F.expr(f"transform(sequence(0, {levels}), k -> shiftright(__day, k) * 64 + k)"))
    days = (
        marks.withColumn("__piece", holding).join(covers, [*keys, "__piece"], "left")
        .groupBy(*keys, "__day").agg(F.min("__best").getField("value").alias("__value"))
    )
    by_day = Window.partitionBy(*keys).orderBy("__day")
    changes = days.withColumn("__same", F.col("__value").eqNullSafe(F.lag("__value").over(by_day))).where("NOT __same")
    runs = changes.withColumn("__until", F.lead("__day").over(by_day)).where(F.col("__value").isNotNull())
    date = lambda day, open_: F.when(F.col(day) != open_, F.date_from_unix_date((F.col(day) + first).cast("int")))
    return runs.select(*keys, "__value.*", date("__day", 0).alias(start), date("__until", last - first).alias(end))
