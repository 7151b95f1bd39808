"""Live tables end as a batch over all rows would, also when rows arrive late and one file at a time."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ordo.plans import live
from tests.compare import assert_same, data_dir, duck

JOBS = ["stream_spend_cumulative", "stream_store_bestsellers", "stream_action_fill"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_final_tables_match_duckdb(spark, name, scale):
    base = data_dir(scale)
    assert_same(getattr(live, name)(spark, base), duck(base), getattr(live, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name,table,order", [("stream_spend_cumulative", "spend_log", "seq"), ("stream_action_fill", "action_log", "log_id")])
def test_late_rows_correct_earlier_results(spark, name, table, order):
    base, work, source = data_dir("sf0.001"), tempfile.mkdtemp(prefix="ordo-work-"), tempfile.mkdtemp(prefix="ordo-src-")
    rows = spark.read.parquet(f"{base}/{table}.parquet")
    # A third of the rows comes first, then every fifth one far too late, and the rest in two files.
    part = F.when(F.col(order) % 5 == 0, 2).when(F.col(order) % 3 == 0, 0).when(F.col(order) % 3 == 1, 1).otherwise(3)
    for i in range(4):
        rows.where(part == i).coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")
        if i != 1:  # so that one run takes two batches
            result = getattr(live, name)(spark, source, work, files_per_batch=1)
    assert_same(result, duck(base), getattr(live, f"{name.upper()}_SQL"))
