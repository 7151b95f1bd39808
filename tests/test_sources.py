"""Round trips through CSV, versioned snapshots, catalog tables and document export.

All rows here are made up for the tests.
"""

import json
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from ordo.plans import flowers, spend
from ordo.sources.catalog import read_catalog_table, save_table
from ordo.sources.csv import read_csv, write_csv
from ordo.sources.records import as_records
from ordo.sources.search_export import export_documents
from ordo.sources.snapshots import read_snapshot, versions, write_snapshot
from tests.compare import data_dir, spark_rows

ODD = [(" a ", "2019-07", 1), ("", "2019-7", None), (None, None, 3), ('q"x,y', "2020-01", -5), ("\t", "2019-01", 2),
       ("名字", "2019-12", 500000), ("two\nlines", "2019-03", 7), ("a\r\nb\rc\n", "2019-04", 8), ("\n", "\"\n,", 9)]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ordo-test-")


def test_csv_positional_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD, "name string, month string, amount int")
    write_csv(df, f"{scratch}/spend")
    back = spend.read_spend_csv(spark, f"{scratch}/spend")
    assert back.schema.simpleString() == "struct<name:string,month:string,amount:int>"
    assert spark_rows(back) == spark_rows(df)


def test_csv_with_windows_line_ends(spark, scratch):
    with open(f"{scratch}/spend.csv", "w", newline="") as f:
        f.write("ann,2019-01,4\r\nbob,2019-02,5\r\n")
    back = read_csv(spark, f"{scratch}/spend.csv", names=["name", "month", "amount"], text_columns=["month"], line_breaks=False)
    assert [tuple(r) for r in back.collect()] == [("ann", "2019-01", 4), ("bob", "2019-02", 5)]


def test_csv_header_infers_types(spark, scratch):
    base = data_dir("sf0.01")
    catalog = spark.read.parquet(f"{base}/goods_catalog.parquet")
    write_csv(catalog, f"{scratch}/catalog", header=True)
    back = read_csv(spark, f"{scratch}/catalog", header=True)
    assert [f.dataType.simpleString() for f in back.schema.fields] == [
        "bigint", "int", "string", "string", "string", "date", "date"]
    assert spark_rows(back) == spark_rows(catalog)


def test_csv_declared_schema_skips_blank_line(spark, scratch):
    path = f"{scratch}/flowers.csv"
    with open(path, "w") as f:
        f.write("6.6,2.2,3.7,0.9,rose\n,3.0,,0.1,tulip\n\n")
    back = flowers.read_flower_csv(spark, path).collect()
    assert [tuple(r) for r in back] == [(6.6, 2.2, 3.7, 0.9, "rose"), (None, 3.0, None, 0.1, "tulip")]


def test_snapshots_keep_earlier_versions(spark, scratch):
    df = spark.createDataFrame(ODD, "name string, month string, amount int")
    target = f"{scratch}/table"
    assert write_snapshot(df, target) == 0
    assert write_snapshot(df.where("month IS NOT NULL"), target) == 1
    assert versions(spark, target) == [0, 1]
    assert read_snapshot(spark, target, 0).count() == len(ODD)
    assert read_snapshot(spark, target).count() == len(ODD) - 1
    with pytest.raises(ValueError):
        read_snapshot(spark, target, 5)


def test_snapshot_job_rerun_still_reads_first_version(spark, scratch):
    base = data_dir("sf0.01")
    first = spend.spend_snapshot_versions(spark, base, f"{scratch}/v")
    again = spend.spend_snapshot_versions(spark, base, f"{scratch}/v")
    assert versions(spark, f"{scratch}/v") == [0, 1]
    assert spark_rows(first) == spark_rows(again)


def test_catalog_table_round_trip(spark):
    df = spark.createDataFrame(ODD, "name string, month string, amount int")
    save_table(df, "ordo_test_db.spend", mode="overwrite")
    assert spark_rows(read_catalog_table(spark, "ordo_test_db.spend")) == spark_rows(df)


def test_export_documents(spark, scratch):
    people = spark.createDataFrame([("张三", "1 Road", 30), ("Bo", None, None), ("Bo", None, None)],
                                   "name string, addr string, age int")
    docs = [json.loads(r.doc) for r in export_documents(people, "people", scratch).collect()]
    assert sorted(docs, key=str) == sorted([{"name": "张三", "addr": "1 Road", "age": 30}, {"name": "Bo"},
                                            {"name": "Bo"}], key=str)
    lines = [r.value for r in spark.read.text(f"{scratch}/people").collect()]
    assert sum(json.loads(x) == {"index": {"_index": "people"}} for x in lines) == 3
    assert len(lines) == 6


def test_typed_records_fail_on_values_that_do_not_fit(spark):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    ok = as_records(spark.createDataFrame([("a", 1)], "_1 string, _2 int"), schema)
    assert ok.schema == schema
    with pytest.raises(PySparkException):
        as_records(spark.createDataFrame([("a", 1 << 40)], "_1 string, _2 long"), schema).collect()


def test_snapshot_history_counts_each_version(spark, scratch):
    from ordo.sources.snapshots import history

    base = data_dir("sf0.01")
    listed = spend.spend_snapshot_history(spark, base, f"{scratch}/h")
    rows = {r.version: r.rows for r in listed.collect()}
    log = spark.read.parquet(f"{base}/spend_log.parquet")
    assert rows == {0: log.count(), 1: log.where("month IS NOT NULL").count()}
    assert history(spark, f"{scratch}/h").where("committed_at IS NULL").count() == 0


def test_quarantine_passes_usable_rows_on(spark, scratch):
    from ordo.plans import sales

    base = data_dir("odd")
    rejected = sales.sales_unmatched_quarantine(spark, base, f"{scratch}/q")
    usable = sales.usable_sales(spark, f"{scratch}/q")
    total = spark.read.parquet(f"{base}/goods_day.parquet").count()
    assert rejected.count() + usable.count() == total
    assert usable.columns == sales.SALES_COLUMNS


def test_command_line_lists_and_runs_a_job(scratch):
    import subprocess
    import sys

    listed = subprocess.run([sys.executable, "-m", "ordo", "list"], capture_output=True, text=True, check=True)
    assert "sku_sales_rollup:" in listed.stdout and "event_forward_fill:" in listed.stdout
    out = f"{scratch}/totals"
    subprocess.run(
        [sys.executable, "-m", "ordo", "run", "site_user_totals", data_dir("sf0.01"), out],
        capture_output=True, text=True, check=True, timeout=600,
    )
    import pyarrow.parquet as pq

    assert pq.read_table(out).num_rows > 0


def test_command_line_rejects_an_unknown_job(scratch):
    import subprocess
    import sys

    result = subprocess.run([sys.executable, "-m", "ordo", "run", "no_such_job", scratch, f"{scratch}/out"],
                            capture_output=True, text=True)
    assert result.returncode != 0 and "unknown job" in result.stderr
