"""Small hand-checked inputs with their expected results.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordo.functions.text import is_present
from ordo.operators.aggregates import cumulative_by_period, period_totals, prior_period_pairs
from ordo.operators.joins import flag_pair_prefix
from ordo.operators.ordered import UNBOUNDED_FOLLOWING, forward_fill, frame_aggregates, time_bucket
from ordo.operators.windows import frame_sum, moving_average, previous_value, rank_in_group, running_sum
from ordo.plans.sales import sku_sales

SPEND = [
    ("north", "2021-03", 7), ("north", "2021-03", 2), ("south", "2021-03", 40), ("north", "2021-04", 11),
    ("south", "2021-05", 6), ("north", "2021-06", 3), ("north", "2021-06", 1), ("south", "2021-05", 9),
    ("north", "2021-07", 20), ("south", "2021-08", -4),
]


@pytest.fixture(scope="module")
def spend(spark):
    rows = [(i, n, m, a) for i, (n, m, a) in enumerate(SPEND)]
    return spark.createDataFrame(rows, "seq long, name string, month string, amount int")


def test_period_totals_and_cumulative(spend):
    got = {(r["name"], r["period"]): (r["amount"], r["cumulative_amount"])
           for r in cumulative_by_period(spend, ["name"], "month", "amount").collect()}
    assert got == {
        ("north", "2021-03"): (9, 9), ("north", "2021-04"): (11, 20), ("north", "2021-06"): (4, 24),
        ("north", "2021-07"): (20, 44), ("south", "2021-03"): (40, 40), ("south", "2021-05"): (15, 55),
        ("south", "2021-08"): (-4, 51),
    }


def test_prior_period_pairs(spend):
    totals = period_totals(spend, ["name"], "month", "amount")
    pairs = prior_period_pairs(totals, ["name"])
    counts = {r["name"]: r["count"] for r in pairs.groupBy("name").count().collect()}
    assert counts == {"north": 10, "south": 6}
    last = pairs.where("name = 'north' AND period = '2021-07'").agg(F.sum("prior_amount")).first()[0]
    assert last == 44


@pytest.mark.parametrize("bucketed", [False, True])
def test_row_frames(spend, bucketed):
    bucket = F.col("month") if bucketed else None
    order = ["month", "seq"]
    df = running_sum(spend, "amount", ["name"], order, "w1", bucket=bucket)
    df = frame_sum(df, "amount", ["name"], order, -3, 0, "w2", bucket=bucket)
    df = frame_sum(df, "amount", ["name"], order, -3, 3, "w3", bucket=bucket)
    df = frame_sum(df, "amount", ["name"], order, 3, 3, "w4", bucket=bucket)
    a = [r for r in df.where("name = 'north'").orderBy("month", "seq").collect()]
    assert [r.w1 for r in a] == [7, 9, 20, 23, 24, 44]
    assert [r.w2 for r in a] == [7, 9, 20, 23, 17, 35]
    assert [r.w3 for r in a] == [23, 24, 44, 44, 37, 35]
    assert [r.w4 for r in a] == [3, 1, 20, None, None, None]


@pytest.mark.parametrize("how", ["sum", "avg"])
def test_frames_over_doubles_do_not_depend_on_the_plan(spark, how):
    values = [1e17, 1.0, None, 3.0, float("nan"), 4.0, 5.0, 0.1, 0.2]
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "k string, i long, v double")
    frames = {"trailing": (-1, 0, how), "centred": (-1, 1, how), "later": (2, 3, how), "rest": (0, UNBOUNDED_FOLLOWING, how)}
    plain, bucketed = (
        [tuple(map(str, r)) for r in frame_aggregates(df, "v", ["i"], ["k"], frames, bucket=b).orderBy("i").collect()]
        for b in (None, F.floor(F.col("i") / 2))
    )
    assert plain == bucketed
    assert bucketed[-1][3] == str(0.1 + 0.2 if how == "sum" else (0.1 + 0.2) / 2)


def test_site_windows(spark):
    rows = [("港口", "2020-05-01", 12), ("港口", "2020-05-02", 30), ("港口", "2020-05-04", 9),
            ("山口", "2020-05-01", 80), ("山口", "2020-05-03", 70), ("山口", "2020-05-09", 75)]
    df = spark.createDataFrame(rows, "site string, date string, user_cnt int")
    df = moving_average(df, "user_cnt", ["site"], ["date"], name="w5")
    df = previous_value(df, "user_cnt", ["site"], ["date"], name="w6")
    df = rank_in_group(df, ["site"], [F.col("date")], name="w7")
    got = {s: [(r.w5, r.w6, r.w7) for r in df.where(F.col("site") == s).orderBy("date").collect()]
           for s in ("港口", "山口")}
    assert got["港口"] == [(21.0, None, 1), (17.0, 12, 2), (19.5, 30, 3)]
    assert got["山口"] == [(75.0, None, 1), (75.0, 80, 2), (72.5, 70, 3)]


def test_rank_with_repeated_day(spark):
    rows = [("港口", f"2020-06-{day:02}", count) for day, count in [(8, 5), (3, 1), (8, 6), (20, 2), (8, 7)]]
    df = spark.createDataFrame(rows, "site string, date string, user_cnt int")
    ranks = sorted(r.rank for r in rank_in_group(df, ["site"], [F.col("date")]).collect())
    assert ranks == [1, 2, 2, 2, 5]


GAPS = [  # uid, time, event
    (4, "09:15:02", "open"), (4, "09:15:05", None), (9, "09:15:05", "save"), (9, "09:15:06", None), (9, "09:15:01", None),
    (4, "09:15:09", None), (9, "09:15:08", "  "), (4, "09:15:07", "close"), (6, "09:15:10", None),
]


@pytest.mark.parametrize("bucketed", [False, True])
def test_forward_fill(spark, bucketed):
    rows = [(i, u, dt.datetime.fromisoformat(f"2022-07-19T{t}"), e) for i, (u, t, e) in enumerate(GAPS)]
    df = spark.createDataFrame(rows, "log_id long, uid long, time timestamp, event string")
    bucket = time_bucket(df, "time", target_rows=3) if bucketed else None
    order = ["time", "log_id"]
    filled = forward_fill(df, "event", is_present("event"), order, bucket=bucket, name="f")
    got = {r.log_id: r.f for r in filled.collect()}
    assert [got[i] for i in range(9)] == ["open", "open", "save", "save", None, "close", "  ", "close", "close"]
    by_user = forward_fill(df, "event", is_present("event"), order, ["uid"], bucket=bucket, name="f")
    assert {r.log_id: r.f for r in by_user.collect()}[8] is None


def test_sku_rollup_golden(spark):
    always = (None, None)
    products = [
        (1, 1, "+H+S+", "烟灶", "web", *always), (2, 1, "+H+S+", "烟灶", "web", *always),
        (3, 1, "+H+S+D+", "烟灶消", "web", dt.date(2019, 3, 1), dt.date(2019, 4, 1)),
        (4, 1, "+H+T+D+O+", "大套系", "web", *always), (5, 1, "+H+T+", "烟灶", "shop", *always),
        (6, 1, "+Z+", None, "web", *always),
    ]
    sales_rows = [(1, 1, 20190305, 1, "100"), (2, 1, 20190305, 2, "200"), (3, 1, 20190301, 1, "300"),
                  (3, 1, 20190401, 1, "300"), (4, 1, 20190305, 1, "400"), (5, 1, 20190305, 1, "50"),
                  (6, 1, 20190305, 1, "10")]
    p = spark.createDataFrame(products, "goods_id long, store_id long, product_model string, category_second string, "
                                        "platform_ditch string, start_time date, end_time date")
    s = spark.createDataFrame(sales_rows, "goods_id long, store_id long, ds int, sale_num long, income string")
    s = s.withColumn("income", F.col("income").cast("decimal(18,2)"))
    got = {(r.product_model, r.ds, r.flag): (r.sale_num, r.income) for r in sku_sales(p, s, "web").collect()}
    assert got == {
        ("H+S", dt.date(2019, 3, 5), "0"): (3, Decimal("300.00")),
        ("H+S+D", dt.date(2019, 3, 1), "1"): (1, Decimal("300.00")),
        ("H+T+D+O", dt.date(2019, 3, 5), "0"): (1, Decimal("400.00")),
    }
    fanned = {(r.product_model, r.ds): (r.sale_num, r.income) for r in sku_sales(p, s, "web", fan_out=True).collect()}
    assert fanned[("H+S+D", dt.date(2019, 3, 1))] == (2, Decimal("600.00"))
    flags = {r.goods_id: r.flag for r in flag_pair_prefix(p, "web").collect()}
    assert flags == {1: "0", 2: "0", 3: "1", 4: "0"}


def test_run_sql_over_views(spark, spend):
    from ordo.sources.sql import run_sql

    got = run_sql(spark, "SELECT name, sum(amount) AS total FROM spend_view GROUP BY name", {"spend_view": spend})
    assert {r.name: r.total for r in got.collect()} == {"north": 44, "south": 51}
    with pytest.raises(Exception):
        run_sql(spark, "SELECT 1", {"spend_view": spend}, replace=False)


@pytest.mark.parametrize("strategy", [None, "broadcast", "merge", "shuffle_hash"])
def test_goods_join_same_rows_under_each_strategy(spark, strategy):
    from ordo.plans import sales
    from tests.compare import data_dir, spark_rows

    base = data_dir("odd")
    baseline = sales.goods_sales(sales.catalog(spark, base), sales.sales(spark, base))
    hinted = sales.goods_sales(sales.catalog(spark, base), sales.sales(spark, base), strategy)
    assert spark_rows(hinted) == spark_rows(baseline)
    if strategy == "merge":
        assert "SortMergeJoin" in hinted._jdf.queryExecution().executedPlan().toString()


def test_join_previous_two_tables(spark):
    from ordo.operators.ordered import join_previous

    quotes = spark.createDataFrame([("x", 1, 10.0), ("x", 5, 11.0), ("y", 2, 20.0)], "k string, t long, price double")
    trades = spark.createDataFrame([("x", 0, 1), ("x", 1, 2), ("x", 7, 3), ("y", 1, 4), ("z", 3, 5)],
                                   "k string, t long, id long")
    for bucket in (None, F.col("t")):
        got = {r.id: r.price for r in join_previous(trades, quotes, ["t"], ["price"], ["k"], bucket).collect()}
        assert got == {1: None, 2: 10.0, 3: 11.0, 4: None, 5: None}


def test_validity_overlaps_against_pairs(spark):
    from ordo.plans.sales import validity_overlaps

    d = dt.date
    rows = [  # goods, store, start, end
        (1, 1, d(2019, 1, 1), d(2019, 2, 1)), (1, 1, d(2019, 1, 15), d(2019, 3, 1)), (1, 1, d(2019, 2, 1), None),
        (2, 1, None, None), (2, 1, None, None), (2, 1, d(2019, 5, 1), d(2019, 4, 1)),
        (3, 1, d(2019, 1, 1), d(2019, 2, 1)), (3, 1, d(2019, 2, 1), d(2019, 3, 1)),
        (4, 2, d(2019, 1, 1), d(2019, 1, 1)), (4, 2, d(2019, 1, 1), d(2019, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "goods_id long, store_id long, start_time date, end_time date")
    for limit in (1_000_000, 1):
        got = {(r.goods_id, r.store_id): (r.spans, r.overlapping_pairs)
               for r in validity_overlaps(df, max_listing_rows=limit).collect()}
        assert got == {(1, 1): (3, 2), (2, 1): (3, 1)}


def test_day_keys(spark):
    from ordo.functions.dates import parse_day_key

    keys = [20190305, 20190230, 20191301, 0, 2019011, 201903051, None, -2019030]
    df = spark.createDataFrame([(k,) for k in keys], "ds int").select("ds", parse_day_key("ds").alias("d"))
    got = {r.ds: r.d for r in df.collect()}
    assert got[20190305] == dt.date(2019, 3, 5)
    assert all(got[k] is None for k in keys if k != 20190305)


def test_flag_is_text(spark):
    products = spark.createDataFrame([(1, 1, "+H+S+", "烟灶", "web", None, None)],
                                     "goods_id long, store_id long, product_model string, category_second string, "
                                     "platform_ditch string, start_time date, end_time date")
    assert dict(flag_pair_prefix(products, "web").dtypes)["flag"] == "string"


def test_frames_match_spark_sql(spark):
    from ordo.plans.spend import frame_sums
    from tests.compare import data_dir, spark_rows

    log = spark.read.parquet(f"{data_dir('odd')}/spend_log.parquet")
    log.createOrReplaceTempView("spend_frames_view")
    frame = "PARTITION BY name ORDER BY month, seq"
    via_sql = spark.sql(f"""
        SELECT seq, name, month, amount,
          sum(amount) OVER ({frame} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum,
          sum(amount) OVER ({frame} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS trailing_sum,
          sum(amount) OVER ({frame} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS centered_sum,
          sum(amount) OVER ({frame} ROWS BETWEEN 3 FOLLOWING AND 3 FOLLOWING) AS offset_sum
        FROM spend_frames_view""")
    assert spark_rows(frame_sums(log)) == spark_rows(via_sql)
    assert spark_rows(frame_sums(log, bucket_rows=40)) == spark_rows(via_sql)


def test_same_results_without_ansi_and_in_another_time_zone(spark):
    from ordo.functions.dates import parse_day_key
    from ordo.operators.bundles import explode_bundles
    from ordo.plans import events
    from tests.compare import data_dir, spark_rows

    actions = spark.read.parquet(f"{data_dir('odd')}/action_log.parquet")
    before = spark_rows(events.gap_runs(actions))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        keys = spark.createDataFrame([(20190230,), (20190305,), (0,)], "ds int").select(parse_day_key("ds").alias("d"))
        assert sorted(str(r.d) for r in keys.collect()) == ["2019-03-05", "None", "None"]
        bad = spark.createDataFrame([("H", "烟灶", "0")], "product_model string, category_second string, flag string")
        with pytest.raises(Exception, match="two components"):
            explode_bundles(bad).collect()
        assert spark_rows(events.gap_runs(actions)) == before
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
