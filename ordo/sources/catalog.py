"""Catalog tables: database-qualified tables saved to and read from the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordo.session import fresh_path


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it is absent, storing its tables below ``location``.

    The default location is a new folder below the shared checkpoint folder,
    so saved tables are readable from every executor and a database created
    afresh (a session with its own in-memory catalog) never meets the files
    of an earlier one. An existing database keeps its location.
    """
    location = location or fresh_path(spark, f"warehouse/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def save_table(df: DataFrame, qualified_name: str, mode: str = "errorifexists") -> None:
    """Save ``df`` as the catalog table ``database.table``, creating the database if needed.

    By default an existing table is an error; pass ``mode="overwrite"`` to
    replace it.
    """
    database, _, _ = qualified_name.rpartition(".")
    if database:
        ensure_database(df.sparkSession, database)
    df.write.mode(mode).saveAsTable(qualified_name)


def read_catalog_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a catalog table by its database-qualified name."""
    return spark.table(qualified_name)
