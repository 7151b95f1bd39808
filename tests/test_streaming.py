"""Streaming jobs resume from their checkpoint without losing or repeating messages.

All messages here are made up for the tests.
"""

import datetime as dt
import json
import os
import signal
import tempfile
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def _sale(goods, day, units, income):
    return json.dumps({"goods_id": goods, "store_id": 1, "ds": day, "sale_num": units, "income": income}).encode()


MESSAGES = [
    (b"1", _sale(1, 20210301, 2, "10.50"), "topicA", 0, 1, "2021-03-01T10:00:00"),
    (b"1", _sale(1, 20210301, 3, "12.00"), "topicA", 0, 2, "2021-03-01T11:00:00"),
    (b"1", _sale(1, 20210301, 3, "12.00"), "topicA", 0, 2, "2021-03-01T11:00:00"),
    (b"2", b'{"goods_id": 2, "store_id": 1, "ds": 20210301, "sale_num": 1.0, "income": "1.00"}', "topicA", 1, 1,
     "2021-03-01T09:00:00"),
    (b"3", b'{"goods_id": 3, "store_id": 1, "ds": 2021', "topicA", 1, 2, "2021-03-01T09:00:00"),
    (b"4", b"\xff\xfe", "topicA", 1, 3, "2021-03-01T09:00:00"),
    (None, None, "topicA", 2, 1, "2021-03-01T09:00:00"),
    (b"5", _sale(5, 20210302, 1, "1.234"), "topicA", 2, 2, "2021-03-01T09:00:00"),
    (b"7", b'{"uid": 7, "time": 1614592800, "event": " cart "}', "topicB", 0, 1, "2021-03-01T10:00:00"),
    (b"7", b'{"uid": "7", "time": 1614592800, "event": "view"}', "topicB", 0, 2, "2021-03-01T10:00:00"),
    (b"\xffk", b"probe", "topicC", 0, 1, "2021-03-01T10:00:00"),
]
LATER = [
    (b"1", _sale(1, 20210301, 9, "99.00"), "topicA", 0, 3, "2021-03-01T08:00:00"),
    (b"6", _sale(6, 20210303, 4, "8.00"), "topicA", 3, 1, "2021-03-02T09:00:00"),
]


def _write(folder, name, rows):
    cols = list(zip(*[(k, v, t, p, o, dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc), 0)
                      for k, v, t, p, o, ts in rows]))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, ARROW_SCHEMA)], schema=ARROW_SCHEMA)
    pq.write_table(table, f"{folder}/{name}")


@pytest.fixture()
def folders():
    return tempfile.mkdtemp(prefix="ordo-src-"), tempfile.mkdtemp(prefix="ordo-work-")


def test_keyed_table_compaction_keeps_the_table(spark, folders):
    from pyspark.sql import types as T

    from ordo.streaming.tables import compact, read_keyed, write_changes

    _, work = folders
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("total", T.LongType())])
    write_changes(spark.createDataFrame([("a", 1), ("b", 2)], schema), work, 0)
    write_changes(spark.createDataFrame([("a", 5)], schema), work, 1)
    before = sorted(tuple(r) for r in read_keyed(spark, work, ["k"], schema).collect())
    assert before == [("a", 5), ("b", 2)]
    assert compact(spark, work, ["k"], schema) == 1
    # the same batch written twice, as a replay after a failure would
    write_changes(spark.createDataFrame([("b", 7)], schema), work, 2)
    write_changes(spark.createDataFrame([("b", 7)], schema), work, 2)
    after = sorted(tuple(r) for r in read_keyed(spark, work, ["k"], schema).collect())
    assert after == [("a", 5), ("b", 7)]


def test_a_running_stream_folds_its_changes(spark, folders):
    from pyspark.sql import types as T

    from ordo.streaming.tables import keep_changes, pending_batches, read_keyed

    _, work = folders
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("total", T.LongType())])
    for batch in (0, 1, 1, 2, 3, 3, 4):  # batches 1 and 3 run twice, as after a failure
        keep_changes(spark.createDataFrame([("a", batch), (f"b{batch}", batch)], schema), work, batch, ["k"], schema, every=2)
    assert pending_batches(spark, work) == 1
    got = sorted(tuple(r) for r in read_keyed(spark, work, ["k"], schema).collect())
    assert got == [("a", 4), *[(f"b{n}", n) for n in range(5)]]


def test_compaction_after_many_batches(spark, folders):
    from pyspark.sql import types as T

    from ordo.streaming.tables import compact_if_needed, pending_batches, read_keyed, write_changes

    _, work = folders
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("total", T.LongType())])
    for batch in range(4):
        write_changes(spark.createDataFrame([("a", batch), (None, 10 * batch)], schema), work, batch)
    assert pending_batches(spark, work) == 4
    assert compact_if_needed(spark, work, ["k"], schema, max_pending=10) is None
    assert compact_if_needed(spark, work, ["k"], schema, max_pending=2) == 3
    assert pending_batches(spark, work) == 0
    assert sorted((tuple(r) for r in read_keyed(spark, work, ["k"], schema).collect()), key=repr) == [("a", 3), (None, 30)]
