"""The two-level plans of the ordered operators give the rows of a plain window."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordo.functions.text import is_present
from ordo.operators.ordered import (
    UNBOUNDED_PRECEDING,
    chunk_bucket,
    forward_fill,
    frame_aggregates,
    number_rows,
    time_bucket,
)
from ordo.plans import events
from tests.compare import data_dir, spark_rows


@pytest.fixture(scope="module")
def actions(spark):
    return spark.read.parquet(f"{data_dir('odd')}/action_log.parquet")


def test_time_buckets_rise_with_time(spark, actions):
    bucket = time_bucket(actions, "time", target_rows=300)
    b = actions.select("time", bucket.alias("b"))
    assert b.select("b").distinct().count() > 20
    w = b.groupBy("b").agg(F.min("time").alias("lo"), F.max("time").alias("hi")).orderBy("b").collect()
    assert all(w[i].hi <= w[i + 1].lo for i in range(len(w) - 1))


@pytest.mark.parametrize("by", [[], ["uid"], ["event"]])
def test_numbering_matches_plain_window(spark, actions, by):
    order = ["time", "log_id"]
    plain = number_rows(actions, order, by, name="n").select("log_id", "n")
    split = number_rows(actions, order, by, bucket=time_bucket(actions, "time", 250), name="n").select("log_id", "n")
    assert spark_rows(plain) == spark_rows(split)


@pytest.mark.parametrize("by", [[], ["uid"]])
def test_fill_matches_plain_window(spark, actions, by):
    order = ["time", "log_id"]
    plain = forward_fill(actions, "event", is_present("event"), order, by, name="f").select("log_id", "f")
    split = forward_fill(
        actions, "event", is_present("event"), order, by, bucket=time_bucket(actions, "time", 250), name="f"
    ).select("log_id", "f")
    assert spark_rows(plain) == spark_rows(split)


def test_event_jobs_with_small_buckets(spark, actions):
    assert spark_rows(events.gap_runs(actions)) == spark_rows(events.gap_runs(actions, bucket_rows=200))
    assert spark_rows(events.previous_match(actions)) == spark_rows(events.previous_match(actions, bucket_rows=200))
    assert spark_rows(events.fill_events(actions, True)) == spark_rows(events.fill_events(actions, True, 200))


FRAMES = {
    "running": (UNBOUNDED_PRECEDING, 0, "sum"),
    "trailing": (-3, 0, "sum"),
    "centered": (-3, 3, "sum"),
    "offset": (3, 3, "sum"),
    "avg": (-1, 1, "avg"),
}


def test_frames_match_plain_window(spark):
    spend = spark.read.parquet(f"{data_dir('odd')}/spend_log.parquet")
    order = ["month", "seq"]
    plain = frame_aggregates(spend, "amount", order, ["name"], FRAMES, {"prev": 1, "prev2": 2})
    split = frame_aggregates(
        spend, "amount", order, ["name"], FRAMES, {"prev": 1, "prev2": 2},
        bucket=chunk_bucket(spend, ["month"], "seq", 40),
    )
    cols = ["seq", *FRAMES, "prev", "prev2"]
    assert spark_rows(plain.select(*cols)) == spark_rows(split.select(*cols))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 6), st.one_of(st.none(), st.integers(-5, 5))),
        min_size=1, max_size=40,
    )
)
def test_frames_property(spark, rows):
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], "id long, k string, t long, v int")
    plain = frame_aggregates(df, "v", ["t", "id"], ["k"], FRAMES, {"prev": 1})
    split = frame_aggregates(df, "v", ["t", "id"], ["k"], FRAMES, {"prev": 1}, bucket=F.col("t"))
    cols = ["id", *FRAMES, "prev"]
    assert spark_rows(plain.select(*cols)) == spark_rows(split.select(*cols))
    numbered = number_rows(df, ["t", "id"], ["k"], bucket=F.col("t"), name="n")
    sizes = {r["k"]: r["c"] for r in df.groupBy("k").agg(F.count("*").alias("c")).collect()}
    for r in numbered.groupBy("k").agg(F.max("n").alias("m"), F.countDistinct("n").alias("d")).collect():
        assert r["m"] == r["d"] == sizes[r["k"]]


def test_large_key_plans_match_plain_plans(spark):
    from ordo.plans import site, spend

    base = data_dir("odd")
    log = spark.read.parquet(f"{base}/spend_log.parquet")
    assert spark_rows(spend.frame_sums(log)) == spark_rows(spend.frame_sums(log, bucket_rows=60))
    traffic = spark.read.parquet(f"{base}/site_traffic.parquet")
    assert spark_rows(site.window_metrics(traffic)) == spark_rows(site.window_metrics(traffic, max_site_rows=20))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.sampled_from(["a", " ", "", None, "b"])),
                min_size=1, max_size=30))
def test_fill_is_idempotent_and_keeps_rows(spark, rows):
    df = spark.createDataFrame([(i, u, t, e) for i, (u, t, e) in enumerate(rows)],
                               "log_id long, uid long, time long, event string")
    once = forward_fill(df, "event", is_present("event"), ["time", "log_id"], bucket=F.col("time"), name="event")
    twice = forward_fill(once, "event", is_present("event"), ["time", "log_id"], bucket=F.col("time"), name="event")
    assert once.count() == len(rows)
    assert spark_rows(once) == spark_rows(twice)


def test_last_cumulative_value_is_the_group_total(spark):
    from ordo.operators.aggregates import cumulative_by_period

    spend = spark.read.parquet(f"{data_dir('odd')}/spend_log.parquet")
    cumulative = cumulative_by_period(spend, ["name"], "month", "amount")
    last = cumulative.groupBy("name").agg(F.max_by("cumulative_amount", "period").alias("last"))
    totals = spend.where("name IS NOT NULL AND month IS NOT NULL").groupBy("name").agg(F.sum("amount").alias("t"))
    assert last.join(totals, "name").where("last IS DISTINCT FROM t").count() == 0


def test_repartitioning_changes_nothing(spark):
    from ordo.plans import sales

    base = data_dir("odd")
    products = sales.catalog(spark, base)
    daily = sales.sales(spark, base)
    plain = sales.sku_sales(products, daily)
    shuffled = sales.sku_sales(products.repartition(5), daily.repartition(7, "ds"))
    assert spark_rows(plain) == spark_rows(shuffled)
    actions = spark.read.parquet(f"{base}/action_log.parquet")
    assert spark_rows(events.gap_runs(actions)) == spark_rows(events.gap_runs(actions.repartition(6)))


def test_summary_too_large_to_broadcast_is_shuffle_joined(spark):
    spend = spark.read.parquet(f"{data_dir('odd')}/spend_log.parquet")
    order = ["name", "month", "seq"]
    bucket = chunk_bucket(spend, ["name", "month"], "seq", 50)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = number_rows(spend, order, name="n").select("seq", "n")
        joined = number_rows(spend, order, bucket=bucket, name="n", broadcast_rows=0)
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert spark_rows(plain) == spark_rows(joined.select("seq", "n"))
        fill = forward_fill(spend, "name", F.col("name").isNotNull(), ["month", "seq"], ["amount"],
                            bucket=F.col("month"), name="f", broadcast_rows=0)
        reference = forward_fill(spend, "name", F.col("name").isNotNull(), ["month", "seq"], ["amount"], name="f")
        assert spark_rows(fill.select("seq", "f")) == spark_rows(reference.select("seq", "f"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_sorted_numbering_matches_plain_window(spark, parts):
    from ordo.operators.ordered import number_rows_sorted

    spend = spark.read.parquet(f"{data_dir('odd')}/spend_log.parquet")
    order = ["name", "month", "seq"]
    plain = number_rows(spend, order, name="n").select("seq", "n")
    ranged = number_rows_sorted(spend, order, name="n", partitions=parts).select("seq", "n")
    assert spark_rows(plain) == spark_rows(ranged)


def test_sorted_numbering_needs_no_partition_setting(spark):
    from ordo.operators.ordered import number_rows_sorted

    rows = spark.createDataFrame([("b",), (None,), ("a",)], "name string")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    try:
        assert {r["name"]: r["position"] for r in number_rows_sorted(rows, ["name"]).collect()} == {None: 1, "a": 2, "b": 3}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_spend_order_needs_no_partition_setting(spark, tmp_path):
    from ordo.plans.spend import spend_global_order

    rows = [(1, "b", "2020-01", 5), (2, "a", "2020-02", 6), (3, "a", None, 7)]
    spark.createDataFrame(rows, "seq long, name string, month string, amount int").write.parquet(f"{tmp_path}/spend_log.parquet")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    try:
        assert {r["seq"]: r["position"] for r in spend_global_order(spark, str(tmp_path)).collect()} == {3: 1, 2: 2, 1: 3}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _bursty(spark):
    import datetime as dt

    # made-up log: a third of the rows share one instant, the rest spread over a day
    start = dt.datetime(2021, 3, 1)
    rows = []
    for i in range(900):
        t = start + dt.timedelta(hours=6) if i % 3 == 0 else start + dt.timedelta(seconds=97 * i)
        event = None if i % 4 == 0 else ("  " if i % 11 == 0 else f"e{i % 5}")
        rows.append((i, i % 7 if i % 3 else 99, t, event))
    return spark.createDataFrame(rows, "log_id long, uid long, time timestamp, event string")


def test_burst_gets_range_buckets(spark):
    from ordo.operators.ordered import order_buckets

    actions = _bursty(spark)
    ranged, bucket = order_buckets(actions, "time", ["time", "log_id"], target_rows=50)
    assert "__range" in ranged.columns
    sizes = ranged.groupBy(bucket.alias("b")).count().agg(F.max("count")).first()[0]
    assert sizes <= 150


@pytest.mark.parametrize("by_user", [False, True])
def test_event_jobs_on_a_burst(spark, by_user):
    actions = _bursty(spark)
    whole = events.fill_events(actions, by_user, bucket_rows=10**9)
    split = events.fill_events(actions, by_user, bucket_rows=50)
    assert spark_rows(whole) == spark_rows(split)
    assert spark_rows(events.gap_runs(actions, 10**9, by_user)) == spark_rows(events.gap_runs(actions, 50, by_user))
    if not by_user:
        assert spark_rows(events.previous_match(actions, 10**9)) == spark_rows(events.previous_match(actions, 50))


def test_site_metrics_split_a_crowded_date(spark):
    from ordo.plans import site

    # made-up traffic: one site repeats one date many times, with identical rows
    rows = [("s1", "2018-01-05", 7)] * 60 + [("s1", f"2018-01-{d:02d}", d) for d in range(1, 28)]
    rows += [("s2", "2018-01-01", None), ("s2", "2018-01-01", 3), ("s2", "2018-1-2", 4)]
    traffic = spark.createDataFrame(rows, "site string, date string, user_cnt int")
    assert spark_rows(site.window_metrics(traffic)) == spark_rows(site.window_metrics(traffic, max_site_rows=10))
