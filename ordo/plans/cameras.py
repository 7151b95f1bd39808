"""Camera link jobs: the Parquet scan, the first two links of each monitor, and the networks that links form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.operators.networks import networks
from ordo.operators.topn import top_n_per_group
from ordo.session import read_table

LINK_COLUMNS = ["info_monitor_id", "info_camera_id", "action_monitor_id", "action_camera_id"]


def camera_links_parquet_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every camera link as stored; the ids stay text with their leading zeros."""
    return read_table(spark, base_dir, "camera_links").select(*LINK_COLUMNS)


def first_links(links: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` links of each monitor, lowest camera id first, numbered in ``rank``.

    Ids compare as text with nulls first; a null monitor id is one group.
    """
    order = [F.col(c).asc_nulls_first() for c in LINK_COLUMNS[1:]]
    top = top_n_per_group(links, ["info_monitor_id"], order, n=n)
    return top.select(*LINK_COLUMNS, F.col("rank").cast("int"))


def camera_link_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first two camera links of each monitor with their row number."""
    return first_links(camera_links_parquet_scan(spark, base_dir))


def camera_networks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every camera with its network, named by the smallest id in it, and the number of cameras there."""
    found = networks(camera_links_parquet_scan(spark, base_dir), "info_camera_id", "action_camera_id", "camera_id")
    return found.withColumnRenamed("size", "cameras")


CAMERA_LINKS_PARQUET_SCAN_SQL = (
    "SELECT info_monitor_id, info_camera_id, action_monitor_id, action_camera_id FROM camera_links"
)

CAMERA_LINK_TOP2_SQL = """
SELECT info_monitor_id, info_camera_id, action_monitor_id, action_camera_id, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY info_monitor_id
        ORDER BY info_camera_id NULLS FIRST, action_monitor_id NULLS FIRST, action_camera_id NULLS FIRST) AS rank
      FROM camera_links) WHERE rank <= 2
"""
