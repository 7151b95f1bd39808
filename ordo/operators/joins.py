"""Joins against time-valid dimensions and the hood-and-hob pair lookup.

No join here forces a broadcast. Spark broadcasts a side on its own when the
planner's size estimate (file size, pruned columns) is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both sides on
the equality keys. Every join has at least one equality key, so none becomes a
nested loop. A key that holds a large share of the fact rows would keep one task
busy: :func:`join_valid_at` looks for such keys with a summary of fixed size
(:func:`busy_keys`) and deals their rows over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordo.functions.text import pair_prefix

#: Category of a hood-and-hob pair listing; bundles are flagged against these.
PAIR_CATEGORY = "烟灶"

#: Facts of one key that a single task joins; a key with more is split.
BUSY_ROWS = 1_000_000
#: Most keys that are split, and keys that the summary follows to find them.
BUSY_KEYS, FOLLOWED_KEYS = 1_000, 10_000

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash")


def busy_keys(facts: DataFrame, keys: Sequence[str], rows: int = BUSY_ROWS) -> DataFrame | None:
    """Keys with more than ``rows`` facts: their hash ``busy`` and ``parts``, how many tasks should share them.

    None if there are none. The facts are read once, into a summary of the most
    frequent keys that has the same size for any table; a key it misses holds
    less than about a :data:`FOLLOWED_KEYS`-th of all facts.
    """
    known = facts.dropna(subset=list(keys)).select(F.xxhash64(*keys).alias("busy"))
    top = f"approx_top_k(busy, {BUSY_KEYS}, {FOLLOWED_KEYS})"
    found = [(r["item"], -(-r["count"] // rows)) for r in known.agg(F.expr(top).alias("top")).first()["top"] or [] if r["count"] > rows]
    return facts.sparkSession.createDataFrame(found, "busy long, parts long") if found else None


def deal_busy_keys(facts: DataFrame, dim: DataFrame, keys: Sequence[str], busy: DataFrame, part: str = "__part") -> tuple[DataFrame, DataFrame]:
    """Give both sides a further join key ``part`` that splits the facts of the ``busy`` keys.

    A fact goes to one part, chosen by its content so that a repeated task
    chooses alike; the dimension rows of a busy key are copied to each of its
    parts. All other rows are in part 0.
    """
    marked = lambda df: df.join(F.broadcast(busy), F.xxhash64(*[df[k] for k in keys]) == busy["busy"], "left")
    parts = F.coalesce("parts", F.lit(1))
    dealt = marked(facts).withColumn(part, F.pmod(F.xxhash64(F.lit(part), *[facts[c] for c in facts.columns]), parts))
    copied = marked(dim).withColumn(part, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.drop("busy", "parts"), copied.drop("busy", "parts")


def join_valid_at(
    facts: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str = "start_time",
    end: str = "end_time",
    how: str = "inner",
    busy_rows: int | None = BUSY_ROWS,
) -> DataFrame:
    """Join each fact to every dimension row with equal ``keys`` that holds on day ``at``.

    A dimension row holds on ``start <= at < end``; a null bound is open, a
    span with ``start >= end`` holds no day, and overlapping spans each match.
    A null ``at`` matches nothing. ``how`` may be ``inner``, ``left``,
    ``left_semi`` or ``left_anti``. The dimension's key columns are dropped
    from the result.

    Keys with more than ``busy_rows`` facts are joined by several tasks each.
    Finding them takes a count and, only if there are that many facts at all,
    one more reading of their keys. A streaming ``facts`` can't be counted and is
    joined as it is; in ``foreachBatch`` each batch is counted like a table. None
    skips the search, for facts that have few rows per key by construction.
    """
    busy = None
    if busy_rows is not None and not facts.isStreaming and facts.count() > busy_rows:
        busy = busy_keys(facts, keys, busy_rows)
    joined_on = list(keys)
    if busy is not None:
        facts, dim = deal_busy_keys(facts, dim, keys, busy)
        joined_on.append("__part")
    f, d = facts.alias("f"), dim.alias("d")
    cond = [F.col(f"f.{k}") == F.col(f"d.{k}") for k in joined_on]
    cond.append(F.col(f"f.{at}").isNotNull())
    cond.append(F.col(f"d.{start}").isNull() | (F.col(f"d.{start}") <= F.col(f"f.{at}")))
    cond.append(F.col(f"d.{end}").isNull() | (F.col(f"d.{end}") > F.col(f"f.{at}")))
    joined = f.join(d, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("__part")
    kept = [F.col(f"f.{c}") for c in facts.columns if c != "__part"]
    return joined.select(*kept, *[F.col(f"d.{c}") for c in dim.columns if c not in joined_on])


def equi_join(left: DataFrame, right: DataFrame, keys: Sequence[str], strategy: str | None = None) -> DataFrame:
    """Inner equi-join on ``keys``; ``strategy`` hints the plan for the right side.

    ``merge`` forces a sort-merge join, ``shuffle_hash`` a shuffled hash join
    and ``broadcast`` a broadcast of the right side (only for a right side
    whose size is known to be small). None leaves the choice to Spark.
    """
    if strategy is not None:
        if strategy not in JOIN_STRATEGIES:
            raise ValueError(f"unknown join strategy {strategy!r}")
        right = right.hint(strategy)
    return left.join(right, list(keys), "inner")


def flag_pair_prefix(
    products: DataFrame,
    channel: str,
    fan_out: bool = False,
    model: str = "product_model",
    category: str = "category_second",
    channel_col: str = "platform_ditch",
) -> DataFrame:
    """Channel catalogue rows with ``flag``: '1' when a bundle starts with a listed pair.

    Rows qualify when their channel equals ``channel`` and their category is
    not null (exact text). Pair rows (category :data:`PAIR_CATEGORY`) get '0';
    any other row gets '1' when the ``+X+Y+`` prefix of its model equals the
    model of a qualifying pair row, ignoring store and validity, else '0'.

    The lookup uses the distinct pair models, so each row appears once. With
    ``fan_out=True`` it uses every pair row instead, so a row matching ``k``
    pair rows appears ``k`` times, as a plain join of the listing against the
    pair listings would give.
    """
    qualifying = products.where((F.col(channel_col) == F.lit(channel)) & F.col(category).isNotNull())
    pairs = qualifying.where(F.col(category) == F.lit(PAIR_CATEGORY)).select(F.col(model).alias("__pair"))
    if not fan_out:
        pairs = pairs.distinct()
    prefix = F.nullif(pair_prefix(F.col(model)), F.lit(""))
    lookup = qualifying.withColumn("__prefix", F.when(F.col(category) != F.lit(PAIR_CATEGORY), prefix))
    flagged = lookup.join(pairs, F.col("__prefix") == F.col("__pair"), "left")
    return flagged.withColumn(
        "flag", F.when(F.col("__pair").isNotNull(), F.lit("1")).otherwise(F.lit("0"))
    ).drop("__prefix", "__pair")
