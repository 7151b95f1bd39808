"""Redelivered messages are dropped exactly, with little state, and additive stream tables count each batch once.

All messages here are made up for the tests.
"""

import random
import tempfile

from pyspark.sql import types as T
from ordo.streaming.tables import keep_changes, read_keyed

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, kind int, size long, price decimal(9,2), value binary"


def message(partition, offset):
    kind = None if offset % 3 else offset % 5
    return ("t", partition, offset, None if offset % 7 == 0 else f"2021-03-01 00:00:{offset % 60:02d}.123456", kind, 2**60 + offset, "1.20", b"\xff%d" % offset)


def test_additive_tables_add_each_batch_once(spark):
    work = tempfile.mkdtemp(prefix="ordo-work-")
    schema = T.StructType.fromDDL("k string, units long, income decimal(12,2)")
    for batch in (0, 1, 1, 2, 3, 3, 4):  # batches 1 and 3 run twice, as after a failure
        rows = spark.createDataFrame([("a", batch), (None, 1), ("none", None)], "k string, units long").selectExpr("k", "units", "CAST(units / 4 AS DECIMAL(12,2)) AS income")
        keep_changes(rows, work, batch, ["k"], schema, every=2, sums=["units", "income"])
    got = read_keyed(spark, work, ["k"], schema, sums=["units", "income"])
    assert got.schema == schema
    assert {r.k: (r.units, r.income and float(r.income)) for r in got.collect()} == {"a": (10, 2.5), None: (5, 1.25), "none": (None, None)}
