"""SQL over named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    text: str,
    views: Mapping[str, DataFrame],
    replace: bool = True,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views and run ``text`` over them.

    ``args`` binds named parameters (``:name`` in the text). With
    ``replace=False`` registering a name that already exists fails, so one
    step cannot silently shadow another's view. Catalyst plans the SQL
    exactly as it would the same DataFrame calls.
    """
    for name, df in views.items():
        if replace:
            df.createOrReplaceTempView(name)
        else:
            df.createTempView(name)
    return spark.sql(text, args=dict(args)) if args else spark.sql(text)
