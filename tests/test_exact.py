"""Sums of doubles equal exact fractions, whatever the plan, and all plans give the same bits."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ordo.operators.exact import Digits, each
from ordo.operators.ordered import UNBOUNDED_FOLLOWING, UNBOUNDED_PRECEDING, frame_aggregates

FRAMES = {
    "running": (UNBOUNDED_PRECEDING, 0, "sum"), "rest": (0, UNBOUNDED_FOLLOWING, "sum"), "near": (-3, 2, "sum"),
    "ahead": (3, 3, "sum"), "mean": (-2, 2, "avg"), "whole": (UNBOUNDED_PRECEDING, UNBOUNDED_FOLLOWING, "sum"),
}
RANDOM = random.Random(13)
COLUMNS = {
    "small beside large": [1e16, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, -1e16, 0.1, None, 3.5],
    "cancelling": [1e30, 1.0, -1e30, 2.0**-40, -1.0, 3e-12, 0.0, None, None, None, None, None, None, None, -0.25],
    "amounts": [round(RANDOM.uniform(-500, 5000), 2) for _ in range(200)],
    "any size": [RANDOM.uniform(-1, 1) * 10.0 ** RANDOM.randint(-12, 12) for _ in range(60)],
    "zeros": [0.0, -0.0, None, 0.0],
    "nothing": [None, None],
}


def windows(values, start, end):
    for i in range(len(values)):
        low = 0 if start == UNBOUNDED_PRECEDING else max(0, i + start)
        high = len(values) if end == UNBOUNDED_FOLLOWING else min(len(values), i + end + 1)
        yield [v for v in values[low:max(low, high)] if v is not None]


def both_plans(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double").withColumn("k", F.lit(1))
    plain = frame_aggregates(df, "v", ["id"], ["k"], FRAMES).orderBy("id").collect()
    split = frame_aggregates(df, "v", ["id"], ["k"], FRAMES, bucket=F.floor(F.col("id") / 4)).orderBy("id").collect()
    return plain, split


@pytest.mark.parametrize("name", COLUMNS)
def test_sums_are_exact_in_both_plans(spark, name):
    values = COLUMNS[name]
    plain, split = both_plans(spark, values)
    for frame, (start, end, how) in FRAMES.items():
        got = [r[frame] for r in plain]
        assert [g and g.hex() for g in got] == [r[frame] and r[frame].hex() for r in split]
        for value, held in zip(got, windows(values, start, end)):
            if not held:
                assert value is None
                continue
            exact = sum(map(Fraction, held)) / (len(held) if how == "avg" else 1)
            assert abs(Fraction(value) - exact) <= 2 * Fraction(math.ulp(float(exact)))


def test_digits_reach_from_the_smallest_to_the_largest_double(spark):
    for values in ([1e300, 1.0, -1e300, 5e-324, 5e-324], [1.7e308, -1.6e308, 1e-200], [1.7e308, 1.7e308], [-5e-324] * 3):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        digits = Digits.of(df, "v")
        value = df.agg(digits.value(each([F.sum(part) for part in digits.split(F.col("v"))]))).first()[0]
        exact = sum(map(Fraction, values))
        assert value == math.inf if exact >= 2**1024 else abs(Fraction(value) - exact) <= Fraction(math.ulp(float(exact)))


def test_infinities_leave_a_frame_with_their_row(spark):
    inf, nan = math.inf, math.nan
    values = [1.0, inf, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, -inf, nan, 1.5, 1.0, 1.0, 1.0]
    for rows in both_plans(spark, values):
        for row, held in zip(rows, windows(values, -3, 2)):
            want = sum(held)
            assert row["near"] == want or (math.isnan(want) and math.isnan(row["near"]))
