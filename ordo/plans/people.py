"""Person records: typed records and export as search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordo.session import fresh_path, read_table
from ordo.sources.records import as_records
from ordo.sources.search_export import export_documents

PERSON = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("addr", T.StringType(), True),
    T.StructField("age", T.IntegerType(), True),
])


def people_typed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows as records of the declared (name, addr, age) schema."""
    people = read_table(spark, base_dir, "people").select("name", "addr", "age")
    return as_records(people, PERSON)


def people_search_export(
    spark: SparkSession, base_dir: str, target: str | None = None, index: str = "people"
) -> DataFrame:
    """Export every person row as one document to ``index`` and return the documents.

    ``target`` is the export location (a fresh folder below the shared
    checkpoint folder by default); the index folder is created on first write.
    """
    target = target or fresh_path(spark, "search_export")
    people = people_typed_records(spark, base_dir)
    return export_documents(people, index, target)


PEOPLE_TYPED_RECORDS_SQL = "SELECT name, addr, CAST(age AS INTEGER) AS age FROM people"

PEOPLE_SEARCH_EXPORT_SQL = """
SELECT '{' || concat_ws(',',
         CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name) END,
         CASE WHEN addr IS NOT NULL THEN '"addr":' || to_json(addr) END,
         CASE WHEN age IS NOT NULL THEN '"age":' || CAST(age AS VARCHAR) END) || '}' AS doc
FROM people
"""
