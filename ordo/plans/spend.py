"""Jobs over the monthly spend log: period totals, totals to date, row frames,
top months, global order, versioned snapshots and CSV input.

The spend log has one row per spend entry: ``seq`` (unique, load order),
``name`` (account), ``month`` (``yyyy-MM`` text, compared as text) and
``amount``. Names and months are compared exactly: case, spaces and unpadded
months are distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.operators.aggregates import (
    cumulative_by_period,
    period_totals,
    previous_period,
    prior_period_pairs,
)
from ordo.operators.ordered import (
    UNBOUNDED_PRECEDING,
    bucket_if_large,
    chunk_bucket,
    frame_aggregates,
    number_rows_sorted,
)
from ordo.operators.topn import preview, top_n_per_group
from ordo.session import fresh_path, read_table
from ordo.sources.csv import read_csv
from ordo.sources.snapshots import history, read_snapshot, write_snapshot

SPEND_COLUMNS = ["name", "month", "amount"]

#: Rows per bucket in the two-level plans for keys that may be large.
BUCKET_ROWS = 1_000_000


def _spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "spend_log").select("seq", "name", "month", "amount")


def read_spend_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless spend CSV by position: names and months are text as written, amounts whole numbers."""
    return read_csv(spark, path, schema="name string, month string, amount int")


def monthly_totals(spend: DataFrame) -> DataFrame:
    """Total spend per account and month; null names and months are their own groups."""
    return period_totals(spend, ["name"], "month", "amount")


def monthly_spend_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spend per account and month."""
    return monthly_totals(_spend(spark, base_dir))


def _complete_totals(spend: DataFrame) -> DataFrame:
    return monthly_totals(spend.where(F.col("name").isNotNull() & F.col("month").isNotNull()))


def monthly_spend_cumulative(spark: SparkSession, spend_csv: str) -> DataFrame:
    """Per account and month, the month's spend and the spend to date, from headerless CSV text."""
    spend = read_spend_csv(spark, spend_csv)
    return cumulative_by_period(spend, ["name"], "month", "amount")


def frame_sums(spend: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Running, trailing four-row, centred seven-row and third-following-row sums per account.

    Rows are ordered by month (nulls first) and then ``seq``. When an account
    holds more than ``bucket_rows`` rows, the plan buckets each account by
    month and chunks of ``seq``, so that account still spreads over many
    tasks; otherwise it is a plain window per account.
    """
    bucket = bucket_if_large(spend, ["name"], lambda: chunk_bucket(spend, ["month"], "seq", bucket_rows), bucket_rows)
    return frame_aggregates(
        spend, "amount", ["month", "seq"], by=["name"],
        frames={
            "running_sum": (UNBOUNDED_PRECEDING, 0, "sum"),
            "trailing_sum": (-3, 0, "sum"),
            "centered_sum": (-3, 3, "sum"),
            "offset_sum": (3, 3, "sum"),
        },
        bucket=bucket,
    ).select("seq", "name", "month", "amount", "running_sum", "trailing_sum", "centered_sum", "offset_sum")


def spend_frame_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-frame spend sums per account in month order."""
    return frame_sums(_spend(spark, base_dir))


def spend_prior_period_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair each account's monthly total with itself and every earlier monthly total."""
    totals = _complete_totals(_spend(spark, base_dir))
    return prior_period_pairs(totals, ["name"])


def spend_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's monthly spend beside its previous recorded month and the change."""
    totals = _complete_totals(_spend(spark, base_dir))
    return previous_period(totals, ["name"]).select(
        "name", "period", "amount", "previous_period", "previous_amount", "change"
    )


def spend_top_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two highest-spend months of each account."""
    totals = _complete_totals(_spend(spark, base_dir))
    top = top_n_per_group(totals, ["name"], [F.col("amount").desc_nulls_last(), F.col("period").asc()], n=2)
    return top.select("name", "period", "amount", F.col("rank").cast("int"))


GLOBAL_ORDER = ["name", "month", "seq"]


def spend_global_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spend row with its 1-based position in (name, month, seq) order, nulls first.

    A global sort position normally needs one task; here the log is range
    partitioned on the whole order (so an account holding many rows is split
    by month and ``seq``), numbered within each partition and offset by the
    sizes of the earlier partitions.
    """
    spend = _spend(spark, base_dir)
    return number_rows_sorted(spend, GLOBAL_ORDER, name="position", rows=spend.count()).select(
        "seq", "name", "month", "amount", "position"
    )


def spend_preview_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` spend rows in (name, month, seq) order, with their position."""
    spend = _spend(spark, base_dir)
    order = [F.col(c).asc_nulls_first() for c in GLOBAL_ORDER]
    return preview(spend, order, n).select("seq", "name", "month", "amount", "position")


def spend_as_double(spend: DataFrame) -> DataFrame:
    """The log as name, month and amount cast to double."""
    return spend.selectExpr("name", "month", "CAST(amount AS DOUBLE) AS amount")


def spend_snapshot_versions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a versioned spend table with the log (amount as double); read version 0.

    Every run adds a version at ``target`` (a fresh location below the shared
    checkpoint folder by default); version 0 stays the first write.
    """
    target = target or fresh_path(spark, "spend_snapshot")
    write_snapshot(spend_as_double(_spend(spark, base_dir)), target)
    return read_snapshot(spark, target, version=0)


def spend_snapshot_latest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write version 0 (the whole log) and version 1 (rows with a month); read the latest.

    Version 0 remains readable with :func:`ordo.sources.snapshots.read_snapshot`.
    """
    target = target or fresh_path(spark, "spend_snapshot")
    spend = spend_as_double(_spend(spark, base_dir))
    first = write_snapshot(spend, target)
    second = write_snapshot(spend.where(F.col("month").isNotNull()), target)
    if second != first + 1:
        raise RuntimeError(f"another writer changed {target}: versions {first}, {second}")
    return read_snapshot(spark, target)


def spend_snapshot_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the two spend versions of :func:`spend_snapshot_latest` and list the table's history.

    One row per version with its commit time and row count, which is how an
    operator audits what each overwrite did.
    """
    target = target or fresh_path(spark, "spend_snapshot")
    spend_snapshot_latest(spark, base_dir, target)
    return history(spark, target)


MONTHLY_SPEND_TOTALS_SQL = """
SELECT name, month AS period, CAST(sum(amount) AS BIGINT) AS amount
FROM spend_log GROUP BY name, month
"""

_SPEND_FRAME = "PARTITION BY name ORDER BY month NULLS FIRST, seq"

SPEND_FRAME_SUMS_SQL = f"""
SELECT seq, name, month, amount,
  CAST(sum(amount) OVER ({_SPEND_FRAME} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sum,
  CAST(sum(amount) OVER ({_SPEND_FRAME} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_sum,
  CAST(sum(amount) OVER ({_SPEND_FRAME} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS BIGINT) AS centered_sum,
  CAST(sum(amount) OVER ({_SPEND_FRAME} ROWS BETWEEN 3 FOLLOWING AND 3 FOLLOWING) AS BIGINT) AS offset_sum
FROM spend_log
"""

_COMPLETE_TOTALS = """
WITH totals AS (
  SELECT name, month AS period, CAST(sum(amount) AS BIGINT) AS amount
  FROM spend_log WHERE name IS NOT NULL AND month IS NOT NULL GROUP BY name, month
)"""

SPEND_PRIOR_PERIOD_PAIRS_SQL = _COMPLETE_TOTALS + """
SELECT a.name, a.period, b.period AS prior_period, a.amount, b.amount AS prior_amount
FROM totals a JOIN totals b ON a.name = b.name AND b.period <= a.period
"""

SPEND_MONTH_OVER_MONTH_SQL = _COMPLETE_TOTALS + """
SELECT name, period, amount,
       lag(period) OVER (PARTITION BY name ORDER BY period) AS previous_period,
       lag(amount) OVER (PARTITION BY name ORDER BY period) AS previous_amount,
       amount - lag(amount) OVER (PARTITION BY name ORDER BY period) AS change
FROM totals
"""

SPEND_TOP_MONTHS_SQL = _COMPLETE_TOTALS + """
SELECT name, period, amount, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY amount DESC NULLS LAST, period) AS rank
  FROM totals) WHERE rank <= 2
"""

SPEND_GLOBAL_ORDER_SQL = """
SELECT seq, name, month, amount,
       CAST(row_number() OVER (ORDER BY name NULLS FIRST, month NULLS FIRST, seq) AS BIGINT) AS position
FROM spend_log
"""

SPEND_PREVIEW_ROWS_SQL = """
SELECT * FROM (
  SELECT seq, name, month, amount,
         CAST(row_number() OVER (ORDER BY name NULLS FIRST, month NULLS FIRST, seq) AS BIGINT) AS position
  FROM spend_log) WHERE position <= 20
"""

SPEND_AS_DOUBLE_SQL = "SELECT name, month, CAST(amount AS DOUBLE) AS amount FROM spend_log"

SPEND_SNAPSHOT_VERSIONS_SQL = SPEND_AS_DOUBLE_SQL

SPEND_SNAPSHOT_LATEST_SQL = SPEND_AS_DOUBLE_SQL + " WHERE month IS NOT NULL"
