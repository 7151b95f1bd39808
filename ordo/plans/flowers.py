"""Flower measurement jobs: splits, label indices, feature vectors and a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.operators.features import assemble_features, assign_split, fit_classifier, predict, prepare_features
from ordo.operators.features import label_indexer
from ordo.session import fresh_path, read_table, shared_dir
from ordo.sources.csv import read_csv

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
LABEL = "class"
SEED = 123
WEIGHTS = (0.8, 0.2)

FLOWER_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType(), True) for c in MEASURES] + [T.StructField(LABEL, T.StringType(), True)]
)


def _flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flower_measures").select(*MEASURES, LABEL)


def _located(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flower rows with ``row_key``, their place in the stored files.

    The place tells repeated rows apart and stays the same however Spark packs
    the files into tasks, so a split drawn from it never moves.
    """
    place = F.concat_ws(":", "_metadata.file_name", "_metadata.row_index").alias("row_key")
    return read_table(spark, base_dir, "flower_measures").select(*MEASURES, LABEL, place)


def read_flower_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless flower CSV text against the declared schema; blank lines give no rows."""
    return read_csv(spark, path, schema=FLOWER_SCHEMA)


def flower_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flower row with ``split``: 'train' (about 80%) or 'test', seed 123."""
    return assign_split(_located(spark, base_dir), WEIGHTS, SEED, key="row_key").drop("row_key")


def flower_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each class with its row count and frequency index (most frequent 0.0)."""
    flowers = _flowers(spark, base_dir)
    model = label_indexer(LABEL, "classIndex").fit(flowers)
    counts = flowers.groupBy(LABEL).agg(F.count(F.lit(1)).alias("class_count"))
    return model.transform(counts).select(LABEL, "class_count", "classIndex")


def flower_feature_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flower row with its four measurements packed into ``features``."""
    return assemble_features(_flowers(spark, base_dir), MEASURES)


def flower_feature_prep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split, index the class on the training part, drop the class, add features."""
    prepared = prepare_features(_located(spark, base_dir), LABEL, MEASURES, WEIGHTS, SEED, key="row_key")
    return prepared.select("split", *MEASURES, "classIndex", "features")


def flower_class_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit a classifier on the training part, save it, and score the test part.

    The fitted model is saved to ``model_path`` (a fresh folder below the
    shared checkpoint folder by default) and loaded back for scoring.
    """
    from pyspark.ml import PipelineModel

    marked = assign_split(_located(spark, base_dir), WEIGHTS, SEED, key="row_key").drop("row_key")
    model = fit_classifier(marked.where(F.col("split") == "train"), LABEL, MEASURES)
    model_path = model_path or fresh_path(spark, "flower_model")
    model.write().save(model_path)
    saved = PipelineModel.load(model_path)
    return predict(saved, marked.where(F.col("split") == "test").drop("split"))


TREE_DEPTHS = (1, 2, 4, 6)
FOLDS = 5


def flower_model_tuning(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Compare decision trees of several depths by five-fold cross-validation, then test the best one.

    Folds are drawn from the rows' places, so reruns agree. Only training rows
    take part in the choice; of equally good depths the smallest wins. The
    chosen tree is fitted on all training rows and saved to ``model_path`` (a
    fresh folder below the shared checkpoint folder by default).
    """
    from pyspark.ml.classification import DecisionTreeClassifier

    shared_dir(spark)
    rows = assign_split(_located(spark, base_dir), WEIGHTS, SEED, key="row_key").dropna(subset=[*MEASURES, LABEL])
    fold = F.pmod(F.xxhash64(F.lit(SEED), "row_key"), F.lit(FOLDS)).alias("fold")
    indexer = label_indexer(LABEL, "label").fit(rows.where("split = 'train'"))
    ready = assemble_features(indexer.transform(rows), MEASURES).select("split", "label", "features", fold).checkpoint()
    train = ready.where("split = 'train'")
    tree = lambda depth: DecisionTreeClassifier(maxDepth=depth, seed=SEED)
    hits = lambda model, held: model.transform(held).agg(F.sum((F.col("prediction") == F.col("label")).cast("long")), F.count(F.lit(1))).first()

    shares = {}
    for depth in TREE_DEPTHS:
        scored = [hits(tree(depth).fit(train.where(F.col("fold") != k)), train.where(F.col("fold") == k)) for k in range(FOLDS)]
        shares[depth] = sum(right or 0 for right, _ in scored) / sum(n for _, n in scored)
    best = max(TREE_DEPTHS, key=lambda depth: (shares[depth], -depth))
    model = tree(best).fit(train)
    model.write().save(model_path or fresh_path(spark, "flower_tree"))
    right, n = hits(model, ready.where("split = 'test'"))
    result = [(f"maxDepth={d}", shares[d], d == best, right / n if d == best and n else None) for d in TREE_DEPTHS]
    return spark.createDataFrame(result, "setting string, cv_accuracy double, chosen boolean, test_accuracy double")


FLOWER_LABEL_INDEX_SQL = """
SELECT class, CAST(n AS BIGINT) AS class_count,
       CAST(row_number() OVER (ORDER BY n DESC, class) - 1 AS DOUBLE) AS classIndex
FROM (SELECT class, count(*) AS n FROM flower_measures GROUP BY class)
"""

FLOWER_FEATURE_VECTOR_SQL = """
SELECT *, [coalesce(sepal_length, 'NaN'::DOUBLE), coalesce(sepal_width, 'NaN'::DOUBLE),
           coalesce(petal_length, 'NaN'::DOUBLE), coalesce(petal_width, 'NaN'::DOUBLE)] AS features
FROM flower_measures
"""
