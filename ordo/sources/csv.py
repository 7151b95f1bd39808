"""Comma-separated text in and out, without losing spaces, empty strings or nulls.

Spark's CSV defaults trim spaces when writing and read a quoted empty string
as null. The writer here keeps every space; the reader tells an unquoted empty
field (null) from a quoted one (the empty string), so a written table reads
back value for value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Token an unquoted empty field is mapped to before Spark turns it into null;
#: it never occurs in data, so a quoted empty field stays an empty string.
_NULL_TOKEN = "\u0000"


def write_csv(df: DataFrame, path: str, header: bool = False, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV text: nulls as empty fields, empty strings as ``""``, spaces kept."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _reader(spark: SparkSession, sep: str, header: bool, line_breaks: bool):
    # Left to itself, Spark would take the first line break in a file for its row end, even inside a value.
    rows = {"multiLine": "true", "lineSep": "\n"} if line_breaks else {}
    return (
        spark.read.options(**rows).option("sep", sep)
        .option("header", header)
        .option("nullValue", _NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    header: bool = False,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    text_columns: Sequence[str] = (),
    sampling_ratio: float = 1.0,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV text in one of three ways.

    * ``schema`` given: values are read against the declared schema.
    * ``header=True``: names come from the header line, types are inferred.
    * ``names`` given: a headerless file; types are inferred and the columns
      are named by position.

    ``text_columns`` stay strings even when their values look like dates or
    numbers (month labels such as ``2019-07`` would otherwise be inferred as
    timestamps); inference runs once and the file is read with the result.
    Inference reads the whole input unless ``sampling_ratio`` is below 1, which
    is faster on large inputs but may miss a rare wider value.

    Quoted values may hold line breaks, rows end with ``\\n``, and a file is read by
    one task. With ``line_breaks=False`` values hold none, rows may also end with
    ``\\r\\n``, and Spark splits large files.
    """
    if schema is not None:
        return _reader(spark, sep, header, line_breaks).schema(schema).csv(path)
    inferring = _reader(spark, sep, header, line_breaks).option("inferSchema", True).option("samplingRatio", sampling_ratio)
    inferred = inferring.csv(path).schema
    fields = list(inferred.fields)
    if names is not None:
        if len(names) != len(fields):
            raise ValueError(f"{len(names)} names for {len(fields)} columns in {path}")
        fields = [T.StructField(n, f.dataType, True) for n, f in zip(names, fields)]
    fields = [
        T.StructField(f.name, T.StringType(), True) if f.name in text_columns else f for f in fields
    ]
    return _reader(spark, sep, header, line_breaks).schema(T.StructType(fields)).csv(path)
