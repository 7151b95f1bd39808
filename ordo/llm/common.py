"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordo.session import shared_dir

BROADCAST_BYTES = 8 << 20


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors don't cost its lineage again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join if its rows, measured as text, stay under ``most`` bytes.

    ``df`` should be settled or cheap, as it is read once for the measure.
    A larger table comes back unmarked and is joined by a shuffle.
    """
    size = df.select((F.octet_length(F.to_json(F.struct("*"))) + 32).alias("n")).agg(F.sum("n")).first()[0]
    return F.broadcast(df) if (size or 0) <= most else df


def ranged(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Sort rows by the long column ``key`` over ``ranges`` partitions; each also gets the next one's first row.

    Within a partition rows come in ascending order of ``key``, nulls first,
    then by the other columns. The rows that start the next partition follow
    with ``_guest`` true; those of the first partition follow the last one, so
    every own row has a successor in its partition. Only the ranges' bounds
    visit Spark's driver. Rows are moved once. The key column is replaced by
    its value or, for null, the smallest long in ``_key``.
    """
    keyed = df.withColumn("_key", F.coalesce(F.col(key), F.lit(-(2**63))))
    shares = [i / ranges for i in range(1, ranges)]
    found = keyed.agg(F.min("_key").alias("least"), F.percentile_approx("_key", F.array(*map(F.lit, shares or [0.5])), F.lit(20 * ranges)).alias("cuts")).first()
    if found["least"] is None:
        return keyed.withColumn("_guest", F.lit(False))
    bounds = sorted({found["least"], *(found["cuts"] if ranges > 1 else [])})
    table = F.array(*[F.lit(b).cast("long") for b in bounds])
    # Binary search for the last bound that does not exceed the key.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    place = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step) <= F.col("_key"), at + step).otherwise(at)
    )
    last = len(bounds) - 1
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.when(F.col("_range") == 0, last).otherwise(F.col("_range") - 1).alias("range"), F.lit(True).alias("guest"))
    first = F.get(table, F.col("_range")) == F.col("_key")
    placed = keyed.withColumn("_range", place).withColumn("_copy", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
    columns = [c for c in df.columns if c != key]
    return (
        placed.withColumns({"_range": F.col("_copy.range"), "_guest": F.col("_copy.guest")})
        .drop("_copy")
        .repartitionById(len(bounds), F.col("_range"))
        .drop("_range")
        .sortWithinPartitions("_guest", "_key", *columns)
    )
