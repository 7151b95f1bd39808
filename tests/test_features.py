"""Splits, label indices, feature vectors and the classifier.

All rows here are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from ordo.operators.features import assign_split, index_labels, prepare_features, split_rows
from ordo.plans import flowers
from tests.compare import data_dir


def test_split_is_disjoint_complete_and_repeatable(spark):
    df = spark.range(2000).withColumn("v", F.lit(1))
    a = assign_split(df, (0.8, 0.2), 123)
    b = assign_split(df, (0.8, 0.2), 123)
    assert sorted(a.collect()) == sorted(b.collect())
    train, test = split_rows(df, (0.8, 0.2), 123)
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == 2000
    assert train.join(test, "id").count() == 0
    assert abs(n_train - 1600) <= 4 * math.sqrt(0.16 * 2000) + 1


def test_label_indices_by_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("a",), ("b",), ("c",)], "label string")
    got = {r.label: r.idx for r in index_labels(df, df, "label", "idx").distinct().collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_label_missing_from_training_fails(spark):
    df = spark.createDataFrame([(1.0, "x"), (2.0, "y")], "f double, label string")
    with pytest.raises(Exception, match="Unseen label"):
        index_labels(df.where("label = 'x'"), df, "label", "idx").collect()


def test_feature_vector_keeps_nulls_as_nan(spark):
    df = spark.createDataFrame([(1.0, None, 3.0, 4.0, "k")], "a double, b double, c double, d double, class string")
    prepared = prepare_features(df, "class", ["a", "b", "c", "d"], weights=(1.0, 0.0)).collect()[0]
    values = prepared.features.toArray()
    assert values[0] == 1.0 and math.isnan(values[1]) and list(values[2:]) == [3.0, 4.0]
    assert "class" not in prepared.asDict() and prepared.classIndex == 0.0


def test_classifier_scores_held_out_rows(spark):
    scored = flowers.flower_class_model(spark, data_dir("sf0.01"))
    complete = scored.dropna(subset=flowers.MEASURES)
    right = complete.where(F.col("prediction") == F.col("class")).count()
    assert complete.count() > 50 and right / complete.count() >= 0.9
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(3000).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in assign_split(df, key="k").collect()}
    b = {r.k: r.split for r in assign_split(df.repartition(7), key="k").collect()}
    assert a == b
    n_train = sum(v == "train" for v in a.values())
    assert abs(n_train - 2400) <= 4 * math.sqrt(0.16 * 3000) + 1


def test_keyed_split_matches_a_plain_md5_reading(spark):
    import hashlib

    df = spark.range(200).withColumnRenamed("id", "k")
    got = {r.k: r.split for r in assign_split(df, (0.8, 0.2), 123, key="k").collect()}
    for k, part in got.items():
        u = int(hashlib.md5(f"123:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert part == ("train" if u < 0.8 else "test")


def test_split_stays_when_files_are_packed_differently(spark):
    import tempfile

    from ordo.plans import flowers

    base = tempfile.mkdtemp(prefix="ordo-flowers-")
    rows = [(i / 10, 1.0, 2.0, 3.0, "abc"[i % 3]) for i in range(400)]
    spark.createDataFrame(rows, flowers.FLOWER_SCHEMA).repartition(20).write.parquet(f"{base}/flower_measures.parquet")
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    splits = []
    for size in ("1k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        splits.append({r.sepal_length: r.split for r in flowers.flower_split(spark, base).collect()})
    spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    assert splits[0] == splits[1] and 40 < sum(s == "test" for s in splits[0].values()) < 120


def test_tuning_chooses_one_good_setting(spark):
    from ordo.plans import flowers
    from tests.compare import data_dir

    rows = flowers.flower_model_tuning(spark, data_dir("sf0.01")).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) >= 4 and len(chosen) == 1 and chosen[0].cv_accuracy == max(r.cv_accuracy for r in rows)
    assert chosen[0].cv_accuracy >= 0.9 and chosen[0].test_accuracy >= 0.9
    assert all(r.test_accuracy is None for r in rows if not r.chosen)
