"""Operators over rows in a fixed order: numbering, forward carry and row frames.

Every operator here has two plans that give the same rows:

* ``bucket=None`` - a plain Spark window partitioned by ``by``. It is the
  right plan when ``by`` has many keys and none of them is large.
* ``bucket=<Column>`` - a two-level plan for global order (empty ``by``) or
  for keys that may hold a large share of the rows. ``bucket`` must never
  decrease along ``order_by`` within a key: equal time slices
  (:func:`time_bucket`), sampled ranges of the whole order fixed by a
  checkpoint (:func:`range_buckets`, chosen by :func:`order_buckets` when a
  slice is overloaded), or the leading order columns plus chunks of a unique
  tail column (:func:`chunk_bucket`). The window runs inside each
  ``(by, bucket)`` group, so a hot key is spread over many tasks; one summary
  row per group (its row count, its last donor value, its sums) is then
  combined by a small window over the buckets and joined back. Only the
  summary, whose size is the number of groups, is ever ordered as a whole.
  It is checkpointed to the shared checkpoint folder and broadcast only when
  its counted size is below ``broadcast_rows``.

Frame sums in the two-level plan are prefix-sum differences: each row learns
its global position and prefix sums, and the prefix sums it needs from other
positions arrive through one shuffle keyed by ``(by, position)``, which no key
can skew because positions are unique within a key.

``order_by`` is a list of column names, each ascending with nulls first, and
should end with a unique column so the order is total.

:func:`number_rows_sorted` gives global sort positions for any order by
range partitioning alone, and :func:`join_previous` is a backward as-of join
of two tables built on the same walk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.operators.exact import Digits, each
from ordo.session import shared_dir

#: Largest summary that is broadcast, in bytes of text.
BROADCAST_BYTES = 64 << 20

UNBOUNDED_PRECEDING = Window.unboundedPreceding
UNBOUNDED_FOLLOWING = Window.unboundedFollowing

#: Largest summary (rows) that is broadcast; larger summaries are shuffle-joined.
#: A summary row holds the key, the bucket and a few numbers (under 100 bytes),
#: so this stays near Spark's default 10 MB broadcast threshold.
DEFAULT_BROADCAST_ROWS = 100_000

#: Rows that one task sorts when a whole table is put in order.
RANGE_ROWS = 5_000_000


def _time_stats(df: DataFrame, ts: str) -> tuple[int, int | None, int | None]:
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    stats = df.agg(F.count(micros).alias("n"), F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    return stats["n"], stats["lo"], stats["hi"]


def _time_slices(ts: str, n: int, lo: int, hi: int, target_rows: int, max_buckets: int) -> Column:
    buckets = min(max(1, math.ceil(n / max(1, target_rows))), max_buckets)
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    return F.floor((micros - F.lit(lo)) / F.lit(width)).cast("long")


def time_bucket(
    df: DataFrame,
    ts: str,
    target_rows: int = 1_000_000,
    max_buckets: int = 1_000_000,
) -> Column:
    """A bucket number that rises with ``ts``, sized for about ``target_rows`` rows.

    Reads the row count and time range once (one aggregate over one column)
    and cuts the range into equal time slices, at most ``max_buckets`` of
    them, so the summary of a two-level plan has a proven upper size. A null
    time gives a null bucket, which sorts first like the null time itself.
    """
    n, lo, hi = _time_stats(df, ts)
    if not n:
        return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) * F.lit(0)).cast("long")
    return _time_slices(ts, n, lo, hi, target_rows, max_buckets)


def order_buckets(
    df: DataFrame,
    ts: str,
    order_by: Sequence[str],
    target_rows: int = 1_000_000,
    max_buckets: int = 1_000_000,
) -> tuple[DataFrame, Column]:
    """Buckets that rise along ``order_by`` (led by time ``ts``) and stay near ``target_rows`` rows.

    Returns the rows to use and the bucket column. Equal time slices
    (:func:`time_bucket`) are used while the largest slice holds at most twice
    ``target_rows`` rows, which one count per slice checks. When a burst or a
    single instant overloads a slice, the rows are instead range partitioned
    on the whole order (Spark samples the keys, so even one instant is split
    by the later order columns) and each range is a bucket; the result is
    checkpointed so the sampled ranges stay fixed for every later use.
    """
    n, lo, hi = _time_stats(df, ts)
    if not n:
        return df, F.floor(F.unix_micros(F.col(ts).cast("timestamp")) * F.lit(0)).cast("long")
    bucket = _time_slices(ts, n, lo, hi, target_rows, max_buckets)
    if n <= target_rows:
        return df, bucket
    largest = df.groupBy(bucket.alias("__slice")).count().agg(F.max("count")).first()[0] or 0
    if largest <= 2 * target_rows:
        return df, bucket
    return range_buckets(df, order_by, min(max_buckets, math.ceil(n / target_rows)))


def range_buckets(df: DataFrame, order_by: Sequence[str], ranges: int) -> tuple[DataFrame, Column]:
    """Cut the rows into ``ranges`` sampled ranges of ``order_by``; each range is a bucket.

    The range number never decreases along the order, also within any key
    that leads ``order_by``, and a value holding many rows is split by the
    later order columns. The rows are checkpointed so the sampled ranges stay
    fixed for every later use. Returns the rows and the bucket column.
    """
    shared_dir(df.sparkSession)
    order_cols = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(max(1, ranges), *order_cols).withColumn("__range", F.spark_partition_id())
    return ranged.checkpoint(eager=True), F.col("__range")


def largest_key_rows(df: DataFrame, by: Sequence[str]) -> int:
    """Rows of the largest key of ``by``, from one partial-then-final count per key."""
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def chunk_bucket(
    df: DataFrame,
    leading: Sequence[str],
    tail: str,
    target_rows: int = 1_000_000,
) -> Column:
    """A bucket for an order ``(*leading, tail)`` whose ``tail`` is a unique number.

    The bucket is ``(*leading, chunk of tail)``: it never decreases along the
    order, and a group of ``leading`` values holding many rows is cut into
    chunks of consecutive ``tail`` values, each at most about ``target_rows``
    rows even if that one group held every row.
    """
    stats = df.agg(
        F.count(F.col(tail)).alias("n"), F.min(tail).alias("lo"), F.max(tail).alias("hi")
    ).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return F.struct(*[F.col(c) for c in leading], F.lit(0).cast("long").alias("__chunk"))
    width = max(1, math.ceil((hi - lo + 1) * max(1, target_rows) / n))
    chunk = F.floor((F.col(tail) - F.lit(lo)) / F.lit(width)).cast("long")
    return F.struct(*[F.col(c) for c in leading], chunk.alias("__chunk"))


def bucket_if_large(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column | Callable[[], Column],
    max_key_rows: int = 1_000_000,
) -> Column | None:
    """``bucket`` when the largest key of ``by`` holds more than ``max_key_rows`` rows, else None.

    One aggregate counts the rows of each key (partially, before its shuffle)
    and keeps the largest count. When every key fits comfortably in one task,
    a plain window per key is the cheaper plan; a key above the limit is
    split into buckets by the two-level plan. ``bucket`` may be a function so
    that its own statistics are only gathered when they are needed.
    """
    if largest_key_rows(df, by) <= max_key_rows:
        return None
    return bucket() if callable(bucket) else bucket


def _null_default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.NumericType,)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit("")


def _with_keys(df: DataFrame, by: Sequence[str], bucket: Column | None):
    """Add null-free surrogate key columns so groups can be joined with plain equality."""
    keys: list[str] = []
    out = df
    for i, name in enumerate(by):
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.StringType, T.BooleanType, T.NumericType, T.DateType,
                              T.TimestampType, T.TimestampNTZType)):
            value = F.coalesce(F.col(name), _null_default(dtype))
        else:
            value = F.coalesce(F.col(name).cast("string"), F.lit(""))
        out = out.withColumn(f"__k{i}", value).withColumn(f"__z{i}", F.col(name).isNull())
        keys += [f"__k{i}", f"__z{i}"]
    if bucket is not None:
        out = out.withColumn("__bkt", bucket)
        dtype = out.schema["__bkt"].dataType
        if isinstance(dtype, T.StructType):
            # A struct of columns is never null itself; its null fields sort first.
            return out.withColumn("__bz", F.lit(False)).withColumnRenamed("__bkt", "__b"), keys
        out = (
            out.withColumn("__bz", F.col("__bkt").isNull())
            .withColumn("__b", F.coalesce(F.col("__bkt"), _null_default(dtype)))
            .drop("__bkt")
        )
    return out, keys


def _drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])


def _checked_join(big: DataFrame, summary: DataFrame, on: list[str], broadcast_rows: int) -> DataFrame:
    """Join a per-group summary back to its rows.

    The summary is checkpointed (written to the shared checkpoint folder, so
    its lineage is cut and a lost executor does not recompute it) and measured;
    it is broadcast only with at most ``broadcast_rows`` rows and, written as
    text, ``BROADCAST_BYTES`` bytes, since carried values may be long.
    """
    shared_dir(summary.sparkSession)
    summary = summary.checkpoint(eager=True)
    held = summary.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    if held[0] <= broadcast_rows and (held[1] or 0) <= BROADCAST_BYTES:
        summary = F.broadcast(summary)
    return big.join(summary, on=on, how="inner")


def ordered(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    *,
    number: str | None = None,
    carries: Sequence[tuple[str, Column, Column]] = (),
    prefix: str | None = None,
    parts: Sequence[Column] | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep_keys: bool = False,
) -> DataFrame:
    """Number rows, carry values forward and take prefix sums in one pass.

    * ``number``: name of a 1-based position column within ``by``.
    * ``carries``: ``(name, value, donor)`` triples; ``name`` receives the
      ``value`` of the latest row at or before the current one (in order,
      within ``by``) where ``donor`` is true, or null if there is none.
    * ``prefix``: a numeric column; adds ``__S``/``__C`` (sum and non-null count
      of it up to and including the row), ``__St``/``__Ct`` (the same over the
      whole key) and ``__n`` (rows in the key). Null sums are reported as 0.
    * ``parts``: whole numbers that stand for ``prefix``; ``__S`` and ``__St`` are
      then arrays with the sum of each.
    """
    order_cols = [F.col(c) for c in order_by]
    value = F.col(prefix) if prefix else None
    summed = list(parts) if parts else [value]
    together = each if parts else lambda sums: F.coalesce(sums[0], F.lit(0))

    if bucket is None:
        w = Window.partitionBy(*by).orderBy(*order_cols)
        running = w.rowsBetween(UNBOUNDED_PRECEDING, 0)
        whole = Window.partitionBy(*by)
        out = df
        if number:
            out = out.withColumn(number, F.row_number().over(w).cast("long"))
        for name, val, donor in carries:
            out = out.withColumn(name, F.last(F.when(donor, val), ignorenulls=True).over(running))
        if prefix:
            out = (
                out.withColumn("__S", together([F.sum(v).over(running) for v in summed]))
                .withColumn("__C", F.count(value).over(running))
                .withColumn("__St", together([F.sum(v).over(whole) for v in summed]))
                .withColumn("__Ct", F.count(value).over(whole))
                .withColumn("__n", F.count(F.lit(1)).over(whole))
            )
        if keep_keys:
            out, _ = _with_keys(out, by, None)
        return out

    d, keys = _with_keys(df, by, bucket)
    part = keys + ["__bz", "__b"]
    w_local = Window.partitionBy(*part).orderBy(*order_cols)
    local_running = w_local.rowsBetween(UNBOUNDED_PRECEDING, 0)
    order_struct = F.struct(*order_cols)

    summary_aggs = [F.count(F.lit(1)).alias("__cnt")]
    for i, (_, val, donor) in enumerate(carries):
        summary_aggs.append(F.max_by(val, F.when(donor, order_struct)).alias(f"__last{i}"))
    if prefix:
        summary_aggs += [F.sum(v).alias(f"__bsum{i}") for i, v in enumerate(summed)] + [F.count(value).alias("__bnn")]
    summary = d.groupBy(*part).agg(*summary_aggs)

    w_sum = Window.partitionBy(*keys).orderBy(F.col("__bz").desc(), F.col("__b").asc())
    before = w_sum.rowsBetween(UNBOUNDED_PRECEDING, -1)
    every = w_sum.rowsBetween(UNBOUNDED_PRECEDING, UNBOUNDED_FOLLOWING)
    summary = summary.withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    summary = summary.withColumn("__n", F.sum("__cnt").over(every))
    for i in range(len(carries)):
        summary = summary.withColumn(f"__in{i}", F.last(f"__last{i}", ignorenulls=True).over(before))
    if prefix:
        summary = (
            summary.withColumn("__Soff", together([F.sum(f"__bsum{i}").over(before) for i in range(len(summed))]))
            .withColumn("__Coff", F.coalesce(F.sum("__bnn").over(before), F.lit(0)))
            .withColumn("__St", together([F.sum(f"__bsum{i}").over(every) for i in range(len(summed))]))
            .withColumn("__Ct", F.sum("__bnn").over(every))
        )
    keep = part + ["__offset", "__n"] + [f"__in{i}" for i in range(len(carries))]
    if prefix:
        keep += ["__Soff", "__Coff", "__St", "__Ct"]
    summary = summary.select(*keep)

    local = d.withColumn("__local", F.row_number().over(w_local))
    for i, (_, val, donor) in enumerate(carries):
        local = local.withColumn(f"__loc{i}", F.last(F.when(donor, val), ignorenulls=True).over(local_running))
    if prefix:
        local = local.withColumn("__lS", together([F.sum(v).over(local_running) for v in summed]))
        local = local.withColumn("__lC", F.count(value).over(local_running))

    out = _checked_join(local, summary, part, broadcast_rows)
    if number:
        out = out.withColumn(number, (F.col("__local") + F.col("__offset")).cast("long"))
    for i, (name, _, _) in enumerate(carries):
        out = out.withColumn(name, F.coalesce(F.col(f"__loc{i}"), F.col(f"__in{i}")))
    if prefix:
        both = F.zip_with("__lS", "__Soff", lambda a, b: a + b) if parts else F.col("__lS") + F.col("__Soff")
        out = out.withColumn("__S", both).withColumn("__C", F.col("__lC") + F.col("__Coff"))
    drop = ["__local", "__offset", "__bz", "__b", "__lS", "__lC", "__Soff", "__Coff"]
    drop += [f"__loc{i}" for i in range(len(carries))] + [f"__in{i}" for i in range(len(carries))]
    if not prefix:
        drop.append("__n")
    out = out.drop(*drop)
    if not keep_keys:
        out = out.drop(*keys)
    return out


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    name: str = "row_number",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``by`` in ``order_by`` order."""
    return ordered(df, order_by, by, bucket, number=name, broadcast_rows=broadcast_rows)


def carry_forward(
    df: DataFrame,
    value: Column,
    donor: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    name: str = "carried",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``name``: ``value`` of the latest row at or before this one where ``donor`` holds."""
    return ordered(df, order_by, by, bucket, carries=[(name, value, donor)], broadcast_rows=broadcast_rows)


def forward_fill(
    df: DataFrame,
    column: str,
    donor: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    name: str | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Replace a null ``column`` with the latest earlier donor value; leading nulls stay null.

    Non-null values are kept as they are, even when they are not donors.
    """
    out_name = name or column
    carried = ordered(
        df, order_by, by, bucket,
        carries=[("__fill", F.col(column), donor)], broadcast_rows=broadcast_rows,
    )
    return carried.withColumn(out_name, F.coalesce(F.col(column), F.col("__fill"))).drop("__fill")


def frame_aggregates(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    frames: dict[str, tuple[int, int, str]] | None = None,
    lags: dict[str, int] | None = None,
    bucket: Column | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Row-frame sums and averages of ``value`` plus values at fixed row offsets.

    ``frames`` maps an output name to ``(start, end, "sum" | "avg")`` where
    start and end are row offsets from the current row, as in
    ``Window.rowsBetween``; nulls are skipped and a frame with no non-null value
    gives null. Floating-point values are added exactly
    (:mod:`ordo.operators.exact`), so results do not depend on the plan or on the
    order of additions; this looks up the column's smallest and largest size first.
    ``lags`` maps an output name to ``k``: the value ``k`` rows
    earlier (null on the first ``k`` rows). Output columns keep the type Spark
    gives a window ``sum``/``avg``/``lag`` over the same column.
    """
    frames = dict(frames or {})
    lags = dict(lags or {})
    v = F.col(value)
    vtype = df.schema[value].dataType
    sum_type = _sum_type(vtype)

    digits = Digits.of(df, value) if frames and isinstance(vtype, (T.FloatType, T.DoubleType)) else None
    if bucket is None:
        w = Window.partitionBy(*by).orderBy(*[F.col(c) for c in order_by])
        out = df
        for name, (start, end, how) in frames.items():
            frame = w.rowsBetween(start, end)
            if digits is None:
                out = out.withColumn(name, (F.sum(v) if how == "sum" else F.avg(v)).over(frame))
                continue
            held = F.count(v).over(frame)
            total = digits.value(each([F.sum(part).over(frame) for part in digits.split(v)]))
            out = out.withColumn(name, F.when(held > 0, total if how == "sum" else total / held))
        for name, k in lags.items():
            out = out.withColumn(name, F.lag(v, k).over(w))
        return out

    base = ordered(
        df, order_by, by, bucket, number="__rn", prefix=value, parts=digits and digits.split(v),
        broadcast_rows=broadcast_rows, keep_keys=True,
    )
    keys = [c for c in base.columns if c.startswith("__k") or c.startswith("__z")]
    payload_cols = [c for c in base.columns if c not in keys]

    offsets: set[int] = set()
    for start, end, _ in frames.values():
        if start != UNBOUNDED_PRECEDING:
            offsets.add(start - 1)
        if end != UNBOUNDED_FOLLOWING:
            offsets.add(end)
    offsets.update({-k for k in lags.values()})
    offsets.discard(0)
    offsets_list = sorted(offsets)

    self_struct = F.struct(*[F.col(c) for c in payload_cols])
    self_type = base.select(self_struct.alias("s")).schema["s"].dataType
    def entry_cols(target: Column, o: int, own: Column) -> Column:
        return F.struct(
            target.cast("long").alias("__t"), F.lit(o).alias("__o"),
            F.col("__S").alias("__S"), F.col("__C").alias("__C"), v.alias("__v"), own.alias("__self"),
        )

    entries = [entry_cols(F.col("__rn"), 0, self_struct)]
    for o in offsets_list:
        entries.append(entry_cols(F.col("__rn") - F.lit(o), o, F.lit(None).cast(self_type)))
    exploded = base.select(*keys, F.explode(F.array(*entries)).alias("__e")).select(*keys, "__e.*")
    # Each position has exactly one row of its own (the other entries carry a
    # null payload and are skipped), so this list holds one element; gathering
    # it this way keeps the aggregate hash-based rather than sort-based.
    aggs = [F.get(F.collect_list("__self"), 0).alias("__self")]
    for o in offsets_list:
        tag = f"m{o}".replace("-", "n")
        hit = F.col("__o") == F.lit(o)
        aggs += [
            F.first(F.when(hit, F.col("__S")), ignorenulls=True).alias(f"__S_{tag}"),
            F.first(F.when(hit, F.col("__C")), ignorenulls=True).alias(f"__C_{tag}"),
            F.first(F.when(hit, F.col("__v")), ignorenulls=True).alias(f"__v_{tag}"),
        ]
    gathered = exploded.groupBy(*keys, "__t").agg(*aggs).where(F.col("__self").isNotNull())
    rest = [c for c in gathered.columns if c not in keys and c not in ("__t", "__self")]
    out = gathered.select("__self.*", *rest)

    rn, n = F.col("__rn"), F.col("__n")

    def at(o: int, what: str) -> Column:
        if o == 0:
            return F.col(f"__{what}")
        return F.col(f"__{what}_" + f"m{o}".replace("-", "n"))

    def nothing(what: str) -> Column:
        return each([F.lit(0)] * len(digits.split(v))) if digits and what == "S" else F.lit(0)

    def prefix_at(o: int, what: str) -> Column:
        total = F.col("__St") if what == "S" else F.col("__Ct")
        pos = rn + F.lit(o)
        return F.when(pos < 1, nothing(what)).when(pos >= n, total).otherwise(at(o, what))

    def bound_low(start: int, what: str) -> Column:
        return nothing(what) if start == UNBOUNDED_PRECEDING else prefix_at(start - 1, what)

    def bound_high(end: int, what: str) -> Column:
        if end == UNBOUNDED_FOLLOWING:
            return F.col("__St") if what == "S" else F.col("__Ct")
        return prefix_at(end, what)

    for name, (start, end, how) in frames.items():
        empty = F.lit(False)
        if start != UNBOUNDED_PRECEDING:
            empty = empty | (rn + F.lit(start) > n)
        if end != UNBOUNDED_FOLLOWING:
            empty = empty | (rn + F.lit(end) < 1)
        count = bound_high(end, "C") - bound_low(start, "C")
        if digits:
            total = digits.value(F.zip_with(bound_high(end, "S"), bound_low(start, "S"), lambda high, low: high - low))
        else:
            total = bound_high(end, "S") - bound_low(start, "S")
        if how == "sum":
            result = F.when(~empty & (count > 0), total.cast(sum_type))
        else:
            result = F.when(~empty & (count > 0), total.cast("double") / count.cast("double"))
        out = out.withColumn(name, result)
    for name, k in lags.items():
        out = out.withColumn(name, F.when(rn - F.lit(k) >= 1, at(-k, "v")))
    return _drop_internal(out)


def _sum_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(dtype, T.DecimalType):
        return T.DecimalType(min(38, dtype.precision + 10), dtype.scale)
    return T.DoubleType()


def join_previous(
    left: DataFrame,
    right: DataFrame,
    order_by: Sequence[str],
    values: Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bucket_columns: Sequence[str] = (),
) -> DataFrame:
    """Backward as-of join: each ``left`` row with ``values`` of the latest ``right`` row.

    Both sides carry the ``order_by`` and ``by`` columns; a right row at the
    same order position as a left row counts as earlier. Left rows with no
    earlier right row get nulls. The two sides are tagged, unioned and walked
    once in order (two-level when ``bucket`` is given), so no pair of rows is
    ever formed. ``bucket`` is computed from the order and key columns and
    from ``bucket_columns``, which both sides must carry.
    """
    left_cols = [c for c in left.columns if c not in bucket_columns]
    tagged_left = left.withColumn("__side", F.lit(1))
    tagged_right = right.select(*by, *order_by, *bucket_columns, *values).withColumn("__side", F.lit(0))
    both = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    walked = ordered(
        both, [*order_by, "__side"], by, bucket,
        carries=[("__match", payload, F.col("__side") == 0)], broadcast_rows=broadcast_rows,
    )
    kept = walked.where(F.col("__side") == 1)
    return kept.select(*[F.col(c) for c in left_cols], *[F.col(f"__match.{v}").alias(v) for v in values])


def number_rows_sorted(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "position",
    partitions: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add ``name``: each row's 1-based position in a global ``order_by`` order.

    For orders with no time-like leading column to bucket on. Rows are range
    partitioned on the full order (Spark samples the keys, so a value holding
    many rows is split across partitions by the later order columns) and
    sorted within each partition; the result is checkpointed, which fixes the
    sampled ranges so every later use sees the same partitions. A row's
    position is its index within its partition plus the sizes of all earlier
    partitions; that summary has one row per partition. Without ``partitions``
    there are as many as the session shuffles into, or more if a partition
    would then hold over :data:`RANGE_ROWS` of the ``rows`` that the caller counted.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if partitions is None:
        # Without a default of our own: Spark checks it like a value and refuses any but a number.
        setting = spark.conf.get("spark.sql.shuffle.partitions")
        partitions = int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
        partitions = max(partitions, -(-(rows or 0) // RANGE_ROWS))
    count = max(1, partitions)
    order_cols = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(count, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("__part", F.spark_partition_id()).withColumn(
        "__id", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(UNBOUNDED_PRECEDING, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    index = F.col("__id") - F.shiftleft(F.col("__part").cast("long"), 33)
    numbered = _checked_join(tagged, offsets, ["__part"], DEFAULT_BROADCAST_ROWS)
    return numbered.withColumn(name, (index + F.col("__offset") + 1).cast("long")).drop("__part", "__id", "__offset")
