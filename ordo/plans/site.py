"""Site traffic jobs: per-site window metrics, totals and busiest days.

``site_traffic`` has one row per site and day (``date`` is ``yyyy-MM-dd`` text,
compared as text; a site may repeat a date). One site may hold a large share
of all rows: once a site is larger than one task should hold, its window
metrics switch to the two-level plan over sampled ranges of the site's rows,
where each range is processed on its own and only per-range summaries cross
the ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordo.operators.ordered import frame_aggregates, largest_key_rows, range_buckets
from ordo.operators.topn import top_n_per_group
from ordo.operators.windows import rank_by_counts, rank_in_group
from ordo.session import read_table

#: Rows of one site above which its window metrics are split into date buckets.
BUCKET_ROWS = 1_000_000


def _traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_traffic").select("site", "date", "user_cnt")


def window_metrics(traffic: DataFrame, max_site_rows: int = BUCKET_ROWS) -> DataFrame:
    """Per site in date order: 3-row moving average of users, previous row's users, date rank.

    Rows are ordered by date (text), then users ascending with nulls first;
    rows equal in both are identical, so their order does not matter. Sites up
    to ``max_site_rows`` rows use plain windows. A larger site is cut into
    sampled ranges of (site, date, users, row id), the row id letting even a
    date with very many rows be split, and its rank comes from per-date counts.
    """
    columns = ["site", "date", "user_cnt", "moving_avg", "prev_user_cnt", "date_rank"]
    frames = {"moving_avg": (-1, 1, "avg")}
    lags = {"prev_user_cnt": 1}
    if largest_key_rows(traffic, ["site"]) <= max_site_rows:
        framed = frame_aggregates(traffic, "user_cnt", ["date", "user_cnt"], by=["site"], frames=frames, lags=lags)
        return rank_in_group(framed, ["site"], [F.col("date")], "date_rank").select(*columns)
    tied = traffic.withColumn("__row", F.monotonically_increasing_id())
    order = ["date", "user_cnt", "__row"]
    ranges = math.ceil(tied.count() / max_site_rows)
    ranged, bucket = range_buckets(tied, ["site", *order], ranges)
    framed = frame_aggregates(ranged, "user_cnt", order, by=["site"], frames=frames, lags=lags, bucket=bucket)
    return rank_by_counts(framed, ["site"], "date", "date_rank").select(*columns)


def site_traffic_window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving average, previous value and date rank of daily users per site."""
    return window_metrics(_traffic(spark, base_dir))


def site_user_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total users per site over all its rows."""
    return _traffic(spark, base_dir).groupBy("site").agg(F.sum("user_cnt").alias("total_users"))


def site_top_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two busiest days of each site (most users first, then earlier date)."""
    top = top_n_per_group(
        _traffic(spark, base_dir), ["site"], [F.col("user_cnt").desc_nulls_last(), F.col("date").asc()], n=2
    )
    return top.select("site", "date", "user_cnt", F.col("rank").cast("int"))


_SITE = "PARTITION BY site ORDER BY date, user_cnt NULLS FIRST"


def daily_series(traffic: DataFrame) -> DataFrame:
    """One row per site and day from its first to its last known count, gaps filled on a straight line.

    A day's count is the greatest one stated for it. Dates may lack leading
    zeros; rows with any other text, a day that doesn't exist or no count are left out.
    """
    written = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.split("date", "-"))
    padded = F.concat_ws("-", written[0], F.lpad(written[1], 2, "0"), F.lpad(written[2], 2, "0"))
    day = F.try_to_date(F.when(written.isNotNull(), padded), "yyyy-MM-dd")
    known = traffic.select("site", day.alias("day"), "user_cnt").dropna().groupBy("site", "day").agg(F.max("user_cnt").alias("known"))
    by_day = Window.partitionBy("site").orderBy("day")
    spans = known.withColumns({"next_day": F.lead("day").over(by_day), "next_known": F.lead("known").over(by_day)})
    days = F.coalesce(F.datediff("next_day", "day"), F.lit(1))
    steps = spans.withColumn("days", days).withColumn("step", F.explode(F.sequence(F.lit(0), days - 1)))
    line = F.col("known") + (F.col("next_known") - F.col("known")).cast("double") * F.col("step") / F.col("days")
    return steps.select(
        "site", F.date_add("day", F.col("step")).alias("day"),
        F.when(F.col("step") == 0, F.col("known").cast("double")).otherwise(line).alias("users"), (F.col("step") == 0).alias("measured"),
    )


def site_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's daily users without gaps; see :func:`daily_series`."""
    return daily_series(_traffic(spark, base_dir))


SITE_TRAFFIC_WINDOW_METRICS_SQL = f"""
SELECT site, date, user_cnt,
       avg(user_cnt) OVER ({_SITE} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS moving_avg,
       lag(user_cnt) OVER ({_SITE}) AS prev_user_cnt,
       CAST(rank() OVER (PARTITION BY site ORDER BY date) AS INTEGER) AS date_rank
FROM site_traffic
"""

SITE_USER_TOTALS_SQL = "SELECT site, CAST(sum(user_cnt) AS BIGINT) AS total_users FROM site_traffic GROUP BY site"

SITE_TOP_DAYS_SQL = """
SELECT site, date, user_cnt, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY user_cnt DESC NULLS LAST, date) AS rank
  FROM site_traffic) WHERE rank <= 2
"""

SITE_DAILY_SERIES_SQL = r"""
WITH known AS (
  SELECT site, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, max(user_cnt) AS known FROM site_traffic
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND user_cnt IS NOT NULL AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
),
days AS (
  SELECT site, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM known GROUP BY site
),
around AS (
  SELECT d.site, d.day, max(k.day) FILTER (k.day <= d.day) AS before, min(k.day) FILTER (k.day >= d.day) AS after
  FROM days d JOIN known k ON k.site = d.site GROUP BY ALL
)
SELECT a.site, a.day,
       CASE WHEN before = after THEN CAST(b.known AS DOUBLE)
            ELSE b.known + (n.known - b.known) * CAST(a.day - before AS DOUBLE) / (after - before) END AS users,
       before = after AS measured
FROM around a JOIN known b ON b.site = a.site AND b.day = before JOIN known n ON n.site = a.site AND n.day = after
"""
