"""Typed records: give positional columns names and a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def as_records(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Name ``df``'s columns by position after ``schema`` and give them its types.

    Spark reconciles each column to the declared type and fails the job when a
    value cannot be held by it, rather than silently truncating.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a record of {len(schema.fields)} fields")
    return df.toDF(*schema.names).to(schema)
