"""Tables kept current from growing inputs, corrected when something arrives late or is restated.

Each job reads its input as a stream and keeps its tables and checkpoint in
``work`` (a fresh folder below the shared checkpoint folder by default). A run
takes what has arrived since the last one with the same ``work`` and returns the
table as it stands. Neither the cut into batches nor the order of arrival
changes that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.functions.text import is_present
from ordo.operators.aggregates import cumulative_by_period
from ordo.operators.ordered import forward_fill
from ordo.operators.topn import top_n_per_group
from ordo.plans.events import EVENT_FORWARD_FILL_BY_USER_SQL
from ordo.plans.streams import COMPACT_AFTER, STREAM_SALES_UPSERT_SQL, stream_sales_upsert
from ordo.session import fresh_path
from ordo.streaming.messages import FILES_PER_TRIGGER, run_until_drained, start_stream
from ordo.streaming.tables import keep_changes, read_changes, read_keyed, write_changes


def arriving(spark: SparkSession, base_dir: str, table: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The rows of ``{base_dir}/{table}.parquet``, a file or a folder that grows, as a stream."""
    # A file stream takes a single file only by a pattern, so the last letter stands in brackets.
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_TRIGGER)
    return reader.parquet(f"{base_dir.rstrip('/')}/{table}.parque[t]")


ENTRY_SCHEMA = T.StructType().add("name", "string").add("month", "string").add("amount", "integer")
MONTH_SCHEMA = T.StructType().add("name", "string").add("period", "string").add("amount", "long")


def stream_spend_cumulative(spark: SparkSession, base_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each account's monthly spend and spend to date, from spend entries as they arrive.

    A batch adds its entries to the totals of their own months only. The spend to
    date is summed over an account's few months when the table is read, so an
    entry for a past month corrects all months after it.
    """
    work = work or fresh_path(spark, "live_spend")
    target, keys = f"{work}/months", ["name", "period"]

    def add(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("name IS NOT NULL AND month IS NOT NULL")
        months = known.groupBy("name", F.col("month").alias("period")).agg(F.sum("amount").alias("amount"))
        keep_changes(months, target, batch_id, keys, MONTH_SCHEMA, every=COMPACT_AFTER, sums=["amount"])

    entries = arriving(spark, base_dir, "spend_log", ENTRY_SCHEMA, files_per_batch)
    run_until_drained(start_stream(entries, f"{work}/checkpoint", for_each_batch=add, drain=True))
    return cumulative_by_period(read_keyed(spark, target, keys, MONTH_SCHEMA, sums=["amount"]), ["name"], "period", "amount")


def stream_store_bestsellers(spark: SparkSession, base_dir: str, work: str | None = None, most: int = 10) -> DataFrame:
    """Each store's ``most`` listings with the greatest income, from the live sales feed.

    The feed keeps one figure per listing, store and day, the latest one stated;
    totals are taken from these, so a restated figure counts once and a listing
    that falls back makes room for the next. At most ``most`` listings per store
    and task reach the final ranking.
    """
    figures = stream_sales_upsert(spark, base_dir, work)
    totals = figures.groupBy("store_id", "goods_id").agg(
        F.sum("sale_num").alias("sale_num"), F.sum("income").cast("decimal(38,2)").alias("income")
    )
    best = top_n_per_group(totals, ["store_id"], [F.col("income").desc_nulls_last(), F.col("goods_id")], most, "position")
    return best.select("store_id", "position", "goods_id", "sale_num", "income")


ACTION_SCHEMA = T.StructType().add("log_id", "long").add("uid", "long").add("time", "timestamp").add("event", "string")
FILLED_SCHEMA = T.StructType(ACTION_SCHEMA.fields + [T.StructField("filled_event", T.StringType())])
DONOR_SCHEMA = T.StructType().add("uid", "long").add("day", "date").add("time", "timestamp").add("log_id", "long").add("event", "string")


def stream_action_fill(spark: SparkSession, base_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every action with its user's latest earlier present one where its own is missing, as actions arrive.

    A batch fills its users' actions anew from the first day on which it brings
    one; what held before that day comes from a table with each user's last
    present action per day. So an action in order costs its own day, and a late
    one also corrects what was filled after it.
    """
    work = work or fresh_path(spark, "live_actions")
    log, donors, filled = f"{work}/actions", f"{work}/donors", f"{work}/filled"
    order, day = ["time", "log_id"], F.to_date("time").alias("day")

    def fill(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, log, batch_id)
        new = batch.persist()
        latest = F.max_by(F.struct(*DONOR_SCHEMA.names[2:]), F.struct(*order)).alias("last")
        present = new.where(is_present("event")).groupBy("uid", day).agg(latest).select("uid", "day", "last.*")
        keep_changes(present, donors, batch_id, ["uid", "day"], DONOR_SCHEMA, order, COMPACT_AFTER)
        since = new.groupBy("uid").agg(F.to_date(F.min("time")).alias("since"))
        first = since.agg(F.min("since")).first()[0]
        if first is not None:
            # The bound on time lets Spark skip files of earlier days.
            again = read_changes(spark, log, ACTION_SCHEMA).where(F.col("time") >= F.lit(first)).join(since, "uid").where("time >= since")
            before = read_keyed(spark, donors, ["uid", "day"], DONOR_SCHEMA, order).join(since, "uid").where("day < since")
            held = before.groupBy("uid").agg(F.max_by("event", F.struct(*order)).alias("held"))
            carried = forward_fill(again, "event", is_present("event"), order, by=["uid"], name="filled_event").join(held, "uid", "left")
            rows = carried.withColumn("filled_event", F.coalesce("filled_event", "held")).select(*FILLED_SCHEMA.names)
            keep_changes(rows, filled, batch_id, ["log_id"], FILLED_SCHEMA, every=COMPACT_AFTER)
        new.unpersist()

    actions = arriving(spark, base_dir, "action_log", ACTION_SCHEMA, files_per_batch)
    run_until_drained(start_stream(actions, f"{work}/checkpoint", for_each_batch=fill, drain=True))
    return read_keyed(spark, filled, ["log_id"], FILLED_SCHEMA)


# DuckDB statements stating the final tables.

STREAM_SPEND_CUMULATIVE_SQL = """
WITH months AS (
  SELECT name, month AS period, CAST(sum(amount) AS BIGINT) AS amount
  FROM spend_log WHERE name IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY name ORDER BY period) AS BIGINT) AS cumulative_amount FROM months
"""

STREAM_STORE_BESTSELLERS_SQL = f"""
WITH totals AS (
  SELECT store_id, goods_id, CAST(sum(sale_num) AS BIGINT) AS sale_num, CAST(sum(income) AS DECIMAL(38,2)) AS income
  FROM ({STREAM_SALES_UPSERT_SQL}) GROUP BY ALL
)
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY income DESC, goods_id) AS INTEGER) AS position,
       goods_id, sale_num, income
FROM totals QUALIFY position <= 10
"""

STREAM_ACTION_FILL_SQL = EVENT_FORWARD_FILL_BY_USER_SQL
