"""Sums of floating-point numbers that don't depend on the order of additions.

Adding doubles rounds every time, so two plans that add in another order may
differ in the last digits, or lose small numbers beside large ones. Here each
number is first written in whole digits of base 2**32 on one fixed scale for the
column. Digits are added as longs, which is exact in any order and can be taken
back by subtraction; only the finished sum is turned into a double again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_BITS = 32
BASE = 2**BASE_BITS


@dataclass(frozen=True)
class Digits:
    """How a column's numbers are written: ``count`` digits, of which the last one counts ``2**lowest``.

    ``special`` adds three counters, for NaN, infinity and minus infinity.
    """

    lowest: int
    count: int
    special: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Digits:
        """The digits that ``column`` needs, from its smallest and largest sizes, which are looked up."""
        size = F.abs(F.col(column).cast("double"))
        finite = size < float("inf")
        found = df.agg(
            F.min(F.when(finite & (size > 0), size)).alias("least"), F.max(F.when(finite, size)).alias("most"),
            F.coalesce(F.max(~finite), F.lit(False)).alias("special"),
        ).first()
        if found["least"] is None:
            return cls(0, 1, found["special"])
        # frexp gives the place above the leading bit; 52 bits may follow that one.
        lowest = max(-1074, math.frexp(found["least"])[1] - 53)
        return cls(lowest, -(-(math.frexp(found["most"])[1] - lowest) // BASE_BITS), found["special"])

    def split(self, value: Column) -> list[Column]:
        """The digits of ``value``, lowest first, all with its sign; null for null."""
        number = value.cast("double")
        finite = F.abs(number) < float("inf")
        parts = []
        for i in range(self.count):
            place = self.lowest + BASE_BITS * i
            # A remainder by a power of two is exact, and so is a division by one.
            rest = number % F.lit(2.0 ** (place + BASE_BITS)) if i < self.count - 1 else number
            parts.append(F.when(finite, (rest / F.lit(2.0**place)).cast("long")).when(number.isNotNull(), 0))
        if self.special:
            kinds = (F.isnan(number), number == float("inf"), number == float("-inf"))
            parts += [F.when(number.isNotNull(), kind.cast("long")) for kind in kinds]
        return parts

    def value(self, sums: Column) -> Column:
        """The double next to the number whose summed digits ``sums`` holds, up to one unit in the last place."""
        start = F.struct(F.lit(0).cast("long").alias("carry"), F.lit(0.0).alias("total"), F.lit(2.0**self.lowest).alias("unit"))

        def take(held: Column, digit: Column) -> Column:
            # Digits are brought between -BASE/2 and BASE/2, so that lower ones can't outweigh a higher one.
            whole = digit + held["carry"]
            carry = F.shiftright(whole + BASE // 2, BASE_BITS)
            total = held["total"] + (whole - carry * BASE) * held["unit"]
            return F.struct(carry.alias("carry"), total.alias("total"), (held["unit"] * float(BASE)).alias("unit"))

        top = self.count - 1
        last = lambda held: held["total"] + (F.get(sums, top) + held["carry"]) * F.lit(2.0 ** (self.lowest + BASE_BITS * top))
        number = F.aggregate(F.slice(sums, 1, top), start, take, last)
        if not self.special:
            return number
        nan, up, down = (F.get(sums, self.count + i) for i in range(3))
        return (
            F.when((nan > 0) | ((up > 0) & (down > 0)), float("nan")).when(up > 0, float("inf"))
            .when(down > 0, float("-inf")).otherwise(number)
        )


def each(values: Sequence[Column]) -> Column:
    """Sums per digit as one array; a sum over no rows counts as 0."""
    return F.array(*[F.coalesce(v, F.lit(0)).cast("long") for v in values])
