"""Jobs over the user action log: global and per-user order, gap filling, gap runs.

The action log arrives out of order, so every job orders rows by event time
and then ``log_id``. An action is *present* when its event holds a character
other than a space; null, empty and all-space events are missing. Gaps are
filled from the latest earlier present action.

Global order would normally force the whole log through one task. These jobs
use the two-level plans of :mod:`ordo.operators.ordered` instead: rows are
cut into buckets of about a million rows (equal time slices, or sampled
ranges of the whole order when a burst overloads a slice), windows run inside
each bucket (and user), and only a per-bucket summary is ordered as a whole.
Per-user jobs use a plain window per user while every user fits in one
task; once a user holds more than a bucket of rows they bucket by sampled
ranges of (uid, time, log_id), so such a user is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordo.functions.text import is_present
from ordo.operators.ordered import (
    forward_fill,
    join_previous,
    largest_key_rows,
    number_rows,
    order_buckets,
    ordered,
    range_buckets,
)
from ordo.session import read_table

ORDER = ["time", "log_id"]

#: Rows per time bucket in the two-level plans.
BUCKET_ROWS = 1_000_000


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "action_log").select("log_id", "uid", "time", "event")


def _buckets(actions: DataFrame, by: list[str], bucket_rows: int) -> tuple[DataFrame, Column | None]:
    """Rows and buckets for the two-level plans.

    Whole-log order: balanced buckets along (time, log_id). Per-user order: a
    plain window per user while the largest user fits ``bucket_rows`` rows,
    else sampled ranges of (uid, time, log_id), which split a large user.
    """
    if not by:
        return order_buckets(actions, "time", ORDER, bucket_rows)
    largest = largest_key_rows(actions, by)
    if largest <= bucket_rows:
        return actions, None
    count = actions.count()
    return range_buckets(actions, [*by, *ORDER], math.ceil(count / bucket_rows))


def fill_events(actions: DataFrame, by_user: bool = False, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``filled_event``: the event, or for a null event the latest earlier present one.

    With ``by_user`` the donor must be an action of the same ``uid``; otherwise
    any user's action may fill the gap. Blank events are kept and never donate.
    """
    by = ["uid"] if by_user else []
    actions, bucket = _buckets(actions, by, bucket_rows)
    return forward_fill(
        actions, "event", is_present("event"), ORDER,
        by=by, bucket=bucket, name="filled_event",
    ).select("log_id", "uid", "time", "event", "filled_event")


def event_forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill each null action from the latest earlier present action of any user."""
    return fill_events(_actions(spark, base_dir))


def event_forward_fill_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill each null action from the same user's latest earlier present action."""
    return fill_events(_actions(spark, base_dir), by_user=True)


def previous_match(actions: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """As-of match of every null-event action to the latest earlier present action.

    Returns ``log_id`` with the donor's ``donor_log_id``, ``donor_time`` and
    ``donor_event``; the donor columns are null when no earlier action is present.
    """
    actions, bucket = order_buckets(actions, "time", ORDER, bucket_rows)
    extra = [c for c in actions.columns if c == "__range"]
    gaps = actions.where(F.col("event").isNull()).select("time", "log_id", *extra)
    donors = actions.where(is_present("event")).select(
        "time", "log_id", *extra,
        F.col("log_id").alias("donor_log_id"), F.col("time").alias("donor_time"), F.col("event").alias("donor_event"),
    )
    matched = join_previous(
        gaps, donors, ORDER, ["donor_log_id", "donor_time", "donor_event"], bucket=bucket, bucket_columns=extra
    )
    return matched.select("log_id", "donor_log_id", "donor_time", "donor_event")


def event_previous_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair each null-event action with the latest earlier present action."""
    return previous_match(_actions(spark, base_dir))


def event_user_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number each user's actions from 1 in time order."""
    actions, bucket = _buckets(_actions(spark, base_dir), ["uid"], BUCKET_ROWS)
    return number_rows(actions, ORDER, by=["uid"], bucket=bucket, name="seq_in_user").select(
        "log_id", "uid", "time", "seq_in_user"
    )


def event_presence_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number actions separately among present and among missing events, in global order."""
    actions = _actions(spark, base_dir).withColumn("present", is_present("event"))
    actions, bucket = order_buckets(actions, "time", ORDER, BUCKET_ROWS)
    return number_rows(actions, ORDER, by=["present"], bucket=bucket, name="class_row_number").select(
        "log_id", "present", "class_row_number"
    )


def event_global_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number the whole action log 1..N in time order."""
    actions, bucket = order_buckets(_actions(spark, base_dir), "time", ORDER, BUCKET_ROWS)
    return number_rows(actions, ORDER, bucket=bucket, name="row_number").select("log_id", "time", "row_number")


def gap_runs(actions: DataFrame, bucket_rows: int = BUCKET_ROWS, by_user: bool = False) -> DataFrame:
    """One row per run of consecutive missing actions, in global order or per user.

    A run is labelled by the number of present actions before it, which is the
    position minus the position among missing actions; every row of a run
    shares that label and the same donor, the present action just before.
    With ``by_user`` the sequences are each user's own actions and the result
    starts with ``uid``.
    """
    by = ["uid"] if by_user else []
    actions, bucket = _buckets(actions, by, bucket_rows)
    present = is_present("event")
    marked = actions.withColumn("__present", present.cast("int"))
    walked = ordered(
        marked, ORDER, by, bucket, number="__pos",
        carries=[("donor_event", F.col("event"), present)], prefix="__present",
    )
    # The donor is the same for every row of a run, so it can be a grouping
    # key; first and last rows are picked by position, which keeps the
    # aggregate hash-based.
    position = F.col("__pos")
    return (
        walked.where(F.col("__present") == 0)
        .groupBy(*by, F.col("__S").alias("run"), "donor_event")
        .agg(
            F.min_by("log_id", position).alias("first_log_id"),
            F.max_by("log_id", position).alias("last_log_id"),
            F.min_by("time", position).alias("first_time"),
            F.max_by("time", position).alias("last_time"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(*by, "first_log_id", "last_log_id", "first_time", "last_time", "rows", "donor_event")
    )


def event_gap_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise each run of consecutive missing actions and the value that would fill it."""
    return gap_runs(_actions(spark, base_dir))


def event_user_gap_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise each run of consecutive missing actions within each user's own sequence."""
    return gap_runs(_actions(spark, base_dir), by_user=True)

def visits(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: actions that follow each other within ``gap_minutes``.

    Actions are first added up per user and slot of ``gap_minutes``, which always
    belong to one visit, so even a user with a large share of the log has few
    rows left to put in order.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("time")
    slots = actions.groupBy("uid", F.floor(at / gap).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("actions"),
        F.coalesce(F.bool_or(F.col("event") == "pay"), F.lit(False)).alias("paid"),
    )
    in_order = Window.partitionBy("uid").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True)).cast("int")
    numbered = slots.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(in_order))
    return numbered.groupBy("uid", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("actions").alias("actions"), F.bool_or("paid").alias("paid"),
    ).drop("visit")


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visit with its start, end, number of actions and whether it led to a payment."""
    return visits(_actions(spark, base_dir))


_PRESENT = "coalesce(regexp_matches(event, '[^ ]'), false)"
_GLOBAL = "OVER (ORDER BY time, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

EVENT_FORWARD_FILL_SQL = f"""
SELECT log_id, uid, time, event,
       coalesce(event, last_value(CASE WHEN {_PRESENT} THEN event END IGNORE NULLS) {_GLOBAL}) AS filled_event
FROM action_log
"""

EVENT_FORWARD_FILL_BY_USER_SQL = f"""
SELECT log_id, uid, time, event,
       coalesce(event, last_value(CASE WHEN {_PRESENT} THEN event END IGNORE NULLS)
           OVER (PARTITION BY uid ORDER BY time, log_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS filled_event
FROM action_log
"""

EVENT_PREVIOUS_MATCH_SQL = f"""
WITH walk AS (
  SELECT log_id, event,
         last_value(CASE WHEN {_PRESENT} THEN log_id END IGNORE NULLS) {_GLOBAL} AS donor_log_id
  FROM action_log
)
SELECT w.log_id, w.donor_log_id, d.time AS donor_time, d.event AS donor_event
FROM walk w LEFT JOIN action_log d ON d.log_id = w.donor_log_id
WHERE w.event IS NULL
"""
FUNNEL_STEPS = ("view", "cart", "order", "pay")


def user_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of a user's first view: users who came, and how many went on to cart, order and pay.

    Each step is the first action of its kind after the step before it. A step
    is found by one join and one minimum per user, so a very active user needs
    no task of their own.
    """
    place = F.struct("time", "log_id").alias("at")
    actions = read_table(spark, base_dir, "action_log").where(F.col("event").isin(*FUNNEL_STEPS)).select("uid", "event", place)
    reached = actions.where(F.col("event") == FUNNEL_STEPS[0]).groupBy("uid").agg(F.min("at").alias("view"))
    users, before = reached, "view"
    for step in FUNNEL_STEPS[1:]:
        later = actions.where(F.col("event") == step).join(reached, "uid").where(F.col("at") > F.col(before))
        reached = later.groupBy("uid").agg(F.min("at").alias(step))
        users, before = users.join(reached, "uid", "left"), step
    day = F.date_from_unix_date(F.floor(F.unix_seconds("view.time") / 86_400).cast("int"))
    names = dict(zip(FUNNEL_STEPS, ("viewed", "carted", "ordered", "paid")))
    return users.groupBy(day.alias("day")).agg(*[F.count(step).alias(name) for step, name in names.items()])



EVENT_USER_SEQUENCE_SQL = """
SELECT log_id, uid, time,
       CAST(row_number() OVER (PARTITION BY uid ORDER BY time, log_id) AS BIGINT) AS seq_in_user
FROM action_log
"""

EVENT_PRESENCE_NUMBERING_SQL = f"""
SELECT log_id, {_PRESENT} AS present,
       CAST(row_number() OVER (PARTITION BY {_PRESENT} ORDER BY time, log_id) AS BIGINT) AS class_row_number
FROM action_log
"""

EVENT_GLOBAL_NUMBERING_SQL = """
SELECT log_id, time, CAST(row_number() OVER (ORDER BY time, log_id) AS BIGINT) AS row_number
FROM action_log
"""

EVENT_GAP_RUNS_SQL = f"""
WITH seq AS (
  SELECT log_id, time, event, {_PRESENT} AS present,
         row_number() OVER (ORDER BY time, log_id) AS rn,
         row_number() OVER (PARTITION BY {_PRESENT} ORDER BY time, log_id) AS class_rn,
         last_value(CASE WHEN {_PRESENT} THEN event END IGNORE NULLS) {_GLOBAL} AS donor
  FROM action_log
)
SELECT arg_min(log_id, rn) AS first_log_id, arg_max(log_id, rn) AS last_log_id,
       arg_min(time, rn) AS first_time, arg_max(time, rn) AS last_time,
       CAST(count(*) AS BIGINT) AS rows, any_value(donor) AS donor_event
FROM seq WHERE NOT present
GROUP BY rn - class_rn
"""

EVENT_USER_GAP_RUNS_SQL = f"""
WITH seq AS (
  SELECT uid, log_id, time, event, {_PRESENT} AS present,
         row_number() OVER (PARTITION BY uid ORDER BY time, log_id) AS rn,
         row_number() OVER (PARTITION BY uid, {_PRESENT} ORDER BY time, log_id) AS class_rn,
         last_value(CASE WHEN {_PRESENT} THEN event END IGNORE NULLS)
             OVER (PARTITION BY uid ORDER BY time, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS donor
  FROM action_log
)
SELECT uid, arg_min(log_id, rn) AS first_log_id, arg_max(log_id, rn) AS last_log_id,
       arg_min(time, rn) AS first_time, arg_max(time, rn) AS last_time,
       CAST(count(*) AS BIGINT) AS rows, any_value(donor) AS donor_event
FROM seq WHERE NOT present
GROUP BY uid, rn - class_rn
"""

USER_PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT uid, event, time, (time, log_id) AS place FROM action_log),
v AS (SELECT uid, min(place) AS place, min(time) AS first_time FROM a WHERE event = 'view' GROUP BY uid),
c AS (SELECT a.uid, min(a.place) AS place FROM a JOIN v ON a.uid = v.uid AND a.event = 'cart' AND a.place > v.place GROUP BY a.uid),
o AS (SELECT a.uid, min(a.place) AS place FROM a JOIN c ON a.uid = c.uid AND a.event = 'order' AND a.place > c.place GROUP BY a.uid),
p AS (SELECT a.uid, min(a.place) AS place FROM a JOIN o ON a.uid = o.uid AND a.event = 'pay' AND a.place > o.place GROUP BY a.uid)
SELECT CAST(v.first_time AS DATE) AS day, count(*) AS viewed, count(c.uid) AS carted, count(o.uid) AS ordered,
       count(p.uid) AS paid
FROM v LEFT JOIN c ON v.uid = c.uid LEFT JOIN o ON v.uid = o.uid LEFT JOIN p ON v.uid = p.uid GROUP BY 1
"""

USER_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN "time" - lag("time") OVER (PARTITION BY uid ORDER BY "time", log_id) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM action_log
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY uid ORDER BY "time", log_id ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT uid, min("time") AS started_at, max("time") AS ended_at, count(*) AS actions, coalesce(bool_or(event = 'pay'), false) AS paid
FROM numbered GROUP BY uid, visit
"""
