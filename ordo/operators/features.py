"""ML feature preparation: random splits, label indexing, feature vectors, a classifier.

All steps are Spark ML estimators and transformers: fitting aggregates in
parallel (label counts, column means, model statistics) and only the fitted
parameters, whose size does not grow with the rows, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 123,
    names: Sequence[str] = ("train", "test"),
    column: str = "split",
    key: str | None = None,
) -> DataFrame:
    """Add ``column`` naming the part each row falls in, at random by ``weights``.

    Without ``key`` the draw is ``rand(seed)`` per row: independent of the
    row's values, so repeated rows may land in different parts, but it changes
    with the partitioning, so it suits only a table that is split once. With ``key`` the draw is the
    first 32 bits of ``md5("seed:key")`` scaled to [0, 1): the same key always
    lands in the same part, whatever the partitioning.
    """
    total = float(sum(weights))
    if key is None:
        u = F.rand(seed)
    else:
        digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
        u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    label = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        label = F.when(u < F.lit(bound), F.lit(name)).otherwise(label)
    return df.withColumn(column, label)


def split_rows(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 123, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Two disjoint parts that together hold every row (about ``weights`` of them)."""
    marked = assign_split(df, weights, seed, ("train", "test"), "__split", key)
    return (
        marked.where(F.col("__split") == "train").drop("__split"),
        marked.where(F.col("__split") == "test").drop("__split"),
    )


def label_indexer(input_col: str, output_col: str) -> StringIndexer:
    """Indices by label frequency, most frequent 0.0, ties in alphabetical order; unseen labels fail."""
    return StringIndexer(
        inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc", handleInvalid="error"
    )


def index_labels(train: DataFrame, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Fit label indices on ``train`` and apply them to ``df``."""
    return label_indexer(input_col, output_col).fit(train).transform(df)


def feature_assembler(cols: Sequence[str], output_col: str = "features") -> VectorAssembler:
    """Pack ``cols`` into one dense vector in order; a null becomes NaN."""
    return VectorAssembler(inputCols=list(cols), outputCol=output_col, handleInvalid="keep")


def assemble_features(df: DataFrame, cols: Sequence[str], output_col: str = "features") -> DataFrame:
    """Add the feature vector of ``cols``."""
    return feature_assembler(cols, output_col).transform(df)


def prepare_features(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 123,
    index_col: str = "classIndex",
    vector_col: str = "features",
    key: str | None = None,
) -> DataFrame:
    """Split rows, index the label on the training part, drop the raw label, add features.

    Every row is kept with its ``split``; the label index is fitted on the
    training rows only and applied to all rows. ``key`` makes the split a hash
    of the key (see :func:`assign_split`).
    """
    marked = assign_split(df, weights, seed, key=key)
    pipeline = Pipeline(stages=[label_indexer(label, index_col), feature_assembler(features, vector_col)])
    model = pipeline.fit(marked.where(F.col("split") == "train"))
    return model.transform(marked).drop(label)


def fit_classifier(train: DataFrame, label: str, features: Sequence[str]) -> PipelineModel:
    """Fit a multinomial logistic regression predicting ``label`` from ``features``.

    Missing measurements are filled with the training means before the vector
    is assembled, so every row gets a prediction; the prediction is mapped
    back to the label text in ``prediction``.
    """
    filled = [f"__filled_{c}" for c in features]
    indexer = label_indexer(label, "__label")
    stages = [
        Imputer(inputCols=list(features), outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="__features"),
        indexer,
        LogisticRegression(featuresCol="__features", labelCol="__label", predictionCol="__predicted",
                           probabilityCol="__probability", rawPredictionCol="__raw", maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[2].labels
    to_text = IndexToString(inputCol="__predicted", outputCol="prediction", labels=labels)
    return PipelineModel(stages=[*model.stages, to_text])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted classifier; keeps ``df``'s columns and adds ``prediction``."""
    scored = model.transform(df)
    return scored.select(*df.columns, "prediction")
