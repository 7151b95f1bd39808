"""Mix sources to target weights by weighted sampling without replacement.

A source's target is its share of all words. What the target holds in whole
copies of the source is taken as complete epochs. For the rest, every document
draws an exponential key divided by its quality weight; documents are taken in
the order of these keys until the budget is met, so a document of twice the
weight is twice as likely to come next.

The order is never built for a whole source. Keys fall into buckets; the sums
per bucket show in which bucket a source's budget runs out, and only the rows
of that one bucket are sorted. A source that holds most of the rows is
therefore spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordo.llm.common import broadcast_if_small, settled

BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Targets for a table of one row per source: columns ``source``, ``source_size``.

    Sources ordered by code point, null last, weigh ``weights`` in turn and
    share the sum of all sizes. No target exceeds ``most`` times its source;
    what is cut off is shared again by weight among the others. Sorting by the
    common level at which a source is full gives the end of that process at
    once: the sources that fill up come first, and the others meet one level.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights))
    ).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    onward = everything.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    before = everything.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    filled = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    levelled = weighed.withColumn("level", (total - filled) / F.sum("weight").over(onward))
    # The level that holds is that of the first source it does not fill.
    level = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    full = most * F.col("source_size").cast("double")
    return levelled.select("source", "source_size", F.coalesce(F.least(full, F.col("weight") * level), full).alias("target"))


def mix_sources(
    df: DataFrame,
    identity: list[str],
    source: str = "source",
    size: str = "size",
    quality: str | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    most: int = 3,
    seed: int = 0,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    ``size`` holds a row's words and ``quality`` its weight (above 0; null or
    none: 1). ``identity`` names the columns that seed a row's draw, so reruns
    agree; rows equal in all of them are taken together. ``copies`` is at most
    ``most``. A source ends within half a document of its target. Rows of size
    0 add nothing and are copied like others. A null source is a source. An
    empty table gives an empty result. Columns of the three new names are
    replaced. ``df`` is read twice.
    """
    weight = F.lit(1.0) if quality is None else F.coalesce(F.col(quality).cast("double"), F.lit(1.0))
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / float(2**53)
    wait = -F.log(drawn) / weight
    keyed = df.drop("source_size", "target", "copies").withColumn("_wait", wait)
    keyed = keyed.withColumn("_bucket", F.least(F.floor((1 - F.exp(-F.col("_wait"))) * buckets), F.lit(buckets - 1)).cast("int"))

    held = keyed.groupBy(F.col(source).alias("source"), F.col("_bucket").alias("bucket")).agg(F.sum(size).alias("held")).transform(settled)
    targets = source_targets(held.groupBy("source").agg(F.sum("held").alias("source_size")), weights, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("int")).withColumn(
        "rest", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0))
    )

    # The bucket in which the rest runs out, and what it still has to give there.
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    passed = held.withColumn("upto", F.sum("held").over(upto))
    last = (
        targets.alias("t")
        .join(passed.alias("p"), F.expr("t.source <=> p.source"))
        .where("upto >= rest")
        .groupBy(F.col("t.source").alias("source"), "source_size", "target", "epochs")
        .agg(F.min(F.struct("bucket", (F.col("rest") - F.col("upto") + F.col("held")).alias("left"))).alias("end"))
        .select("source", "source_size", "target", "epochs", F.col("end.bucket").alias("end_bucket"), F.col("end.left").alias("left"))
    )
    last = broadcast_if_small(last.transform(settled))

    # Within that bucket rows are taken while more than half of the row fits.
    rows = keyed.select(F.col(source).alias("row_source"), "_bucket", "_wait", F.col(size).alias("row_size"))
    order = Window.partitionBy("row_source").orderBy("_wait").rangeBetween(Window.unboundedPreceding, 0)
    cut = (
        rows.join(last, F.expr("row_source <=> source and _bucket = end_bucket"))
        .groupBy("row_source", "_wait", "left")
        .agg(F.sum("row_size").alias("row_size"))
        .withColumn("fits", F.sum("row_size").over(order) - F.col("row_size") / 2 < F.col("left"))
        .where("fits")
        .groupBy("row_source")
        .agg(F.max("_wait").alias("end_wait"))
    )
    ends = last.join(cut, F.expr("source <=> row_source"), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "epochs", "end_bucket", "end_wait"
    )
    ends = broadcast_if_small(ends.transform(settled))
    partly = (F.col("_bucket") < F.col("end_bucket")) | (
        (F.col("_bucket") == F.col("end_bucket")) & (F.col("_wait") <= F.coalesce(F.col("end_wait"), F.lit(-1.0)))
    )
    copies = (F.col("epochs") + partly.cast("int")).cast("int")
    return (
        keyed.join(ends, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("copies", F.least(copies, F.lit(most)))
        .drop("_wait", "_bucket", "_source", "epochs", "end_bucket", "end_wait")
    )
