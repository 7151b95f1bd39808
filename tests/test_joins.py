"""The validity join splits busy keys and still returns every match once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordo.operators.joins import busy_keys, join_valid_at

FIRST = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    """20,000 sales of which listing 7 has half, some without a key or day, and overlapping catalogue spans."""
    sale = "id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 101 != 0, F.col("id") % 97).alias("goods_id")
    day = F.when(F.col("id") % 50 != 0, F.date_add(F.lit(FIRST), (F.col("id") % 300).cast("int"))).alias("day")
    facts = spark.range(20_000).select(*sale, day)
    spans = [(g, FIRST + dt.timedelta(days=s), None if s == 200 else FIRST + dt.timedelta(days=s + 150), f"{g}-{s}") for g in range(90) for s in (0, 100, 200)]
    return facts, spark.createDataFrame(spans, "goods_id long, start_time date, end_time date, model string")


def test_busy_keys_are_found_with_their_share(spark, tables):
    facts, _ = tables
    assert [(r.parts) for r in busy_keys(facts, ["goods_id"], 1_000).collect()] == [11]
    assert busy_keys(facts, ["goods_id"], 15_000) is None
    assert busy_keys(facts.limit(0), ["goods_id"], 1) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splitting_changes_no_row(tables, how):
    facts, dim = tables
    plain = join_valid_at(facts, dim, ["goods_id"], "day", how=how)
    split = join_valid_at(facts, dim, ["goods_id"], "day", how=how, busy_rows=1_000)
    assert split.columns == plain.columns
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_a_listing_with_half_of_all_sales_is_joined_by_many_tasks(spark, tables):
    facts, dim = tables
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    former = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = lambda **limit: {
            r["task"]: r["count"] for r in join_valid_at(facts, dim.hint("merge"), ["goods_id"], "day", **limit)
            .where("goods_id = 7").groupBy(F.spark_partition_id().alias("task")).count().collect()
        }
        assert len(tasks()) == 1
        shares = tasks(busy_rows=500)
        assert len(shares) >= 10 and max(shares.values()) < sum(shares.values()) / 3
    finally:
        for name, value in former.items():
            spark.conf.set(name, value)
