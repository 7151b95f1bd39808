"""Retail sales jobs: SKU roll-up against a time-valid catalogue, bundle splitting,
catalogue checks and the reports built on the roll-up.

Inputs are the product catalogue ``goods_catalog`` (a listing's model, category,
channel and validity span; bundles are written ``+A+B+C+``) and the daily sales
extract ``goods_day`` (units and income per listing, store and ``yyyyMMdd``
day key). The central job, :func:`sku_sales`, keeps one sales channel, flags
bundles whose first two components are a listed hood-and-hob pair, matches
every sale to the catalogue rows valid that day, and totals units and income
per cleaned model, category, day, store and flag.

Scale: the catalogue is a dimension and the sales extract a fact table. The
validity join shuffles or broadcasts as Spark's planner decides, a listing
holding a large share of sales is dealt over several tasks, and
every roll-up aggregates partially before its shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordo.functions.dates import month_label, parse_day_key
from ordo.functions.text import components, first_pair, pair_prefix, strip_delimiters
from ordo.operators.aggregates import cumulative_by_period
from ordo.operators.bundles import BUNDLE_CATEGORIES, bundle_table, explode_bundles
from ordo.operators.joins import equi_join, flag_pair_prefix, join_valid_at
from ordo.operators.ordered import frame_aggregates, largest_key_rows, number_rows_sorted, ordered, range_buckets
from ordo.operators.spans import resolve_spans
from ordo.operators.topn import top_n_per_group
from ordo.session import fresh_path, read_table
from ordo.sources.csv import read_csv
from ordo.sources.sql import run_sql

#: Sales channel the reports are built for.
CHANNEL = "web"

#: Days from 1970 that lie beyond every date, for spans without a start or an end.
NEVER = 10**7

CATALOG_COLUMNS = [
    "goods_id", "store_id", "product_model", "category_second", "platform_ditch", "start_time", "end_time",
]
SALES_COLUMNS = ["goods_id", "store_id", "ds", "sale_num", "income"]
ROLLUP_COLUMNS = ["product_model", "category_second", "ds", "store_id", "sale_num", "income", "flag"]


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "goods_catalog").select(*CATALOG_COLUMNS)


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "goods_day").select(*SALES_COLUMNS)


def with_day(sales_rows: DataFrame, day: str = "day") -> DataFrame:
    """Add ``day``: the parsed ``ds`` key, null when it is not a real ``yyyyMMdd`` date."""
    return sales_rows.withColumn(day, parse_day_key(F.col("ds")))


def sku_sales(products: DataFrame, sales_rows: DataFrame, channel: str = CHANNEL, fan_out: bool = False) -> DataFrame:
    """Units and income per cleaned model, category, day, store and pair flag for one channel.

    Catalogue rows qualify when their channel equals ``channel`` and their
    category is not null; see :func:`ordo.operators.joins.flag_pair_prefix` for
    the flag and ``fan_out``. Each sale joins every qualifying row of the same
    listing and store valid on its day (null or invalid days match nothing),
    so repeated sales and overlapping spans count once per match.
    """
    flagged = flag_pair_prefix(products, channel, fan_out=fan_out)
    dated = with_day(sales_rows).where(F.col("day").isNotNull())
    matched = join_valid_at(dated, flagged, ["goods_id", "store_id"], "day")
    return matched.groupBy(
        strip_delimiters(F.col("product_model")).alias("product_model"),
        F.col("category_second"),
        F.col("day").alias("ds"),
        F.col("store_id"),
        F.col("flag"),
    ).agg(F.sum("sale_num").alias("sale_num"), F.sum("income").alias("income")).select(*ROLLUP_COLUMNS)


def sku_sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The channel SKU roll-up with one pass through the pair lookup per listing."""
    return sku_sales(catalog(spark, base_dir), sales(spark, base_dir))


def sku_sales_rollup_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """The channel SKU roll-up counting a sale once per matching pair listing."""
    return sku_sales(catalog(spark, base_dir), sales(spark, base_dir), fan_out=True)


#: The channel SKU roll-up as Spark SQL over the views ``rollup_catalog`` and
#: ``rollup_sales``, with the channel as the parameter ``:channel``.
CHANNEL_ROLLUP_STATEMENT = r"""
WITH qualifying AS (
  SELECT * FROM rollup_catalog WHERE platform_ditch = :channel AND category_second IS NOT NULL
),
pairs AS (
  SELECT DISTINCT product_model AS pair_model FROM qualifying WHERE category_second = '烟灶'
),
flagged AS (
  SELECT q.*, CASE WHEN p.pair_model IS NULL THEN '0' ELSE '1' END AS flag
  FROM qualifying q LEFT JOIN pairs p
    ON q.category_second <> '烟灶'
   AND nullif(regexp_extract(q.product_model, '^[+][^+]*[+][^+]*[+]', 0), '') = p.pair_model
),
dated AS (
  SELECT *, CASE WHEN CAST(ds AS STRING) RLIKE '^[0-9]{8}$'
                 THEN try_to_date(CAST(ds AS STRING), 'yyyyMMdd') END AS day
  FROM rollup_sales
)
SELECT regexp_replace(regexp_replace(f.product_model, '^[+]', ''), '[+]$', '') AS product_model,
       f.category_second, d.day AS ds, d.store_id,
       sum(d.sale_num) AS sale_num, sum(d.income) AS income, f.flag
FROM dated d JOIN flagged f
  ON d.goods_id = f.goods_id AND d.store_id = f.store_id AND d.day IS NOT NULL
 AND (f.start_time IS NULL OR f.start_time <= d.day) AND (f.end_time IS NULL OR f.end_time > d.day)
GROUP BY 1, 2, 3, 4, 7
"""


def sku_sales_rollup_sql(spark: SparkSession, base_dir: str, channel: str = CHANNEL) -> DataFrame:
    """The channel SKU roll-up written as Spark SQL over registered views.

    Gives the same rows as :func:`sku_sales_rollup`; Catalyst plans both alike.
    """
    views = {"rollup_catalog": catalog(spark, base_dir), "rollup_sales": sales(spark, base_dir)}
    return run_sql(spark, CHANNEL_ROLLUP_STATEMENT, views, args={"channel": channel})


def bundle_sales(rollup: DataFrame, categories=BUNDLE_CATEGORIES) -> DataFrame:
    """Roll-up rows of the bundle categories with the ``(sku, cate, flag)`` struct attached."""
    return rollup.where(F.col("category_second").isin(*categories)).withColumn(
        "bundle",
        F.struct(
            F.col("product_model").alias("sku"),
            F.col("category_second").alias("cate"),
            F.col("flag").alias("flag"),
        ),
    )


def bundle_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel roll-up rows in the four bundle categories, with their bundle struct."""
    return bundle_sales(sku_sales_rollup(spark, base_dir))


def bundle_component_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bundle sales rows split into component rows tagged with their rule id."""
    return explode_bundles(bundle_sales_rows(spark, base_dir).drop("bundle"))


def bundle_table_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bundle rules as a SQL table function over each distinct bundle struct."""
    bundles = bundle_sales_rows(spark, base_dir).select("bundle").distinct()
    return bundle_table(bundles)


def bundle_component_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold through bundles per component model and rule id."""
    return (
        bundle_component_rows(spark, base_dir)
        .groupBy("rela_sku", "rule_id")
        .agg(F.sum("sale_num").alias("sale_num"), F.count(F.lit(1)).alias("bundle_rows"))
    )


def share_income(rows: DataFrame, component_prices: DataFrame) -> DataFrame:
    """Add each component row's part of its bundle's income.

    Adds ``named`` (the one model a row stands for), ``priced`` (whether every
    component of the bundle has a price above zero), ``list_price`` (the sum of
    these prices, null unless ``priced``) and ``component_income``.
    Parts follow the list prices and are rounded to whole cents; the row that
    ends the bundle (the one whose rule is not 1) takes the rest, so the parts
    add up to the income. Without all prices, or without an income, a bundle
    has no parts. A row without a rule is a product by itself.
    """
    cents = lambda amount: (F.col(amount) * 100).cast("decimal(38,0)")
    prices = component_prices.where("list_price > 0")
    prices = prices.select(F.col("component").alias("__component"), cents("list_price").alias("weight"))
    # Rule 3 names two components, of which the second has a row of its own.
    named = F.when(F.col("rule_id") == "3", F.get(components(F.col("product_model")), 0)).otherwise(
        F.coalesce("rela_sku", "product_model")
    )
    weighed = rows.withColumn("named", named).join(prices, F.col("named") == F.col("__component"), "left")
    bundle = Window.partitionBy("product_model", "category_second", "ds", "store_id", "flag")
    priced = F.count("weight").over(bundle) == F.count(F.lit(1)).over(bundle)
    total = F.when(priced, F.sum("weight").over(bundle)).cast("decimal(38,0)")
    whole = weighed.withColumns({"priced": priced, "total": total, "cents": cents("income")})
    # Half a cent and more is rounded away from zero; whole numbers keep it exact.
    part = F.expr("CAST(sign(cents) AS BIGINT) * ((2 * abs(cents) * weight + total) div (2 * total))")
    shared = whole.withColumn("part", F.when(F.col("rule_id") == "1", part))
    rest = F.col("cents") - F.coalesce(F.sum("part").over(bundle), F.lit(0))
    income = F.when(F.col("priced"), F.when(F.col("rule_id") == "1", F.col("part")).otherwise(rest)) / 100
    list_price = (F.col("total") / 100).cast("decimal(28,2)").alias("list_price")
    return shared.select(*rows.columns, "named", "priced", list_price, income.cast("decimal(28,2)").alias("component_income"))


def bundle_component_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bundle component rows with each component's part of the bundle's income; see :func:`share_income`."""
    rows = bundle_component_rows(spark, base_dir)
    return share_income(rows, read_table(spark, base_dir, "component_prices")).drop("named", "priced", "list_price")


def bundle_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far below the list prices of its components each bundle model sells.

    Bundle sales without units, income or all prices are left out; returns count
    with their negative figures. ``discount`` is null if the list value is 0.
    """
    shared = share_income(bundle_component_rows(spark, base_dir), read_table(spark, base_dir, "component_prices"))
    # Every bundle has exactly one row whose rule is not 1; it stands for the bundle.
    bundles = shared.where("rule_id != '1' AND priced AND sale_num IS NOT NULL AND income IS NOT NULL")
    totals = bundles.groupBy("product_model").agg(
        F.sum("sale_num").alias("sale_num"), F.sum("income").cast("decimal(38,2)").alias("income"),
        F.sum(F.col("sale_num") * F.col("list_price")).cast("decimal(38,2)").alias("list_value"),
    )
    share = F.col("income").cast("double") / F.col("list_value").cast("double")
    return totals.withColumn("discount", F.when(F.col("list_value") != 0, 1 - share))


def single_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and income per single product, day and store, with bundle sales given back to their components.

    A bundle whose components all have prices is replaced by them: each counts
    the bundle's units and its part of the income. Any other bundle stays
    whole and counts for its own model, so the total income is the roll-up's.
    """
    rows = explode_bundles(sku_sales_rollup(spark, base_dir), keep_others=True)
    shared = share_income(rows, read_table(spark, base_dir, "component_prices"))
    # Every bundle has exactly one row whose rule is not 1; it stands for a bundle that stays whole.
    counted = shared.where(F.col("priced") | F.col("rule_id").isNull() | (F.col("rule_id") != "1"))
    product = F.when(F.col("priced"), F.col("named")).otherwise(F.col("product_model"))
    income = F.when(F.col("priced"), F.col("component_income")).otherwise(F.col("income"))
    return counted.groupBy(product.alias("product_model"), "ds", "store_id").agg(
        F.sum("sale_num").alias("sale_num"), F.sum(income).cast("decimal(38,2)").alias("income")
    )


def catalog_pair_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel catalogue rows with the pair flag the roll-up uses."""
    return flag_pair_prefix(catalog(spark, base_dir), CHANNEL).select(*CATALOG_COLUMNS, "flag")


def sales_valid_catalog_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale with every catalogue row of its listing and store valid on its day."""
    dated = with_day(sales(spark, base_dir))
    matched = join_valid_at(dated, catalog(spark, base_dir), ["goods_id", "store_id"], "day")
    return matched.select(
        "goods_id", "store_id", F.col("day").alias("ds"), "sale_num", "income",
        "product_model", "category_second", "platform_ditch", "start_time", "end_time",
    )


def goods_sales(products: DataFrame, sales_rows: DataFrame, strategy: str | None = None) -> DataFrame:
    """Catalogue listings joined to daily sales on goods id alone.

    ``strategy`` (``merge``, ``shuffle_hash`` or ``broadcast``) pins the join
    plan; by default Spark chooses.
    """
    listing = products.select(
        "goods_id", F.col("store_id").alias("catalog_store_id"), "product_model", "category_second",
        "platform_ditch", "start_time", "end_time",
    )
    return equi_join(sales_rows, listing, ["goods_id"], strategy)


def goods_sales_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equi-join of catalogue listings and daily sales on goods id."""
    return goods_sales(catalog(spark, base_dir), sales(spark, base_dir))


def goods_sales_merge_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same join pinned to a sort-merge plan, which bounds memory whatever the sizes of the two sides."""
    return goods_sales(catalog(spark, base_dir), sales(spark, base_dir), "merge")


def model_parts(products: DataFrame) -> DataFrame:
    """Cleaned SKU, pair prefix, components and first pair of every distinct model."""
    models = products.select("product_model").distinct()
    parts = components(strip_delimiters(F.col("product_model")))
    return models.select(
        "product_model",
        strip_delimiters(F.col("product_model")).alias("cleaned"),
        pair_prefix(F.col("product_model")).alias("pair_prefix"),
        parts.alias("components"),
    ).select(
        "*",
        F.size("components").alias("n_components"),
        first_pair(F.col("components")).alias("first_pair"),
    )


def product_model_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parts of every distinct product model in the catalogue."""
    return model_parts(catalog(spark, base_dir))


def sales_day_key_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct day key with its date, whether it is valid and its row count."""
    keys = sales(spark, base_dir).groupBy("ds").agg(F.count(F.lit(1)).alias("rows"))
    day = parse_day_key(F.col("ds"))
    return keys.select("ds", day.alias("day"), day.isNotNull().alias("valid"), "rows")


def unit_price(sales_rows: DataFrame) -> DataFrame:
    """Add ``unit_price`` = income / units as a double; null when either is null or units are 0."""
    price = F.col("income").cast("double") / F.col("sale_num").cast("double")
    return sales_rows.withColumn("unit_price", F.when(F.col("sale_num") != 0, price))


def goods_day_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every daily sales row with its unit price."""
    return unit_price(sales(spark, base_dir))


def resolved_history(products: DataFrame) -> DataFrame:
    """One history per listing and store, in which every day has a single product.

    See :func:`ordo.operators.spans.resolve_spans` for the row that wins a day.
    The result covers exactly the days that ``products`` covers.
    """
    return resolve_spans(products, ["goods_id", "store_id"], "start_time", "end_time", ["product_model", "category_second", "platform_ditch"])


def catalog_resolved_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue with one product per listing, store and day."""
    return resolved_history(catalog(spark, base_dir))


def judge_sales(sales_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reason``: why the roll-up cannot use a sale, or null if it can.

    ``bad_day``: the day key is null or not a real ``yyyyMMdd`` date.
    ``no_catalogue_row``: no catalogue row of any channel or category has the
    same listing and store and a span holding that day. The sales are joined
    once, to the resolved history, which holds a day at most once.
    """
    spans = resolved_history(products).select("goods_id", "store_id", "start_time", "end_time", F.lit(True).alias("held"))
    judged = join_valid_at(with_day(sales_rows), spans, ["goods_id", "store_id"], "day", how="left")
    reason = F.when(F.col("day").isNull(), "bad_day").when(F.col("held").isNull(), "no_catalogue_row")
    return judged.select(*SALES_COLUMNS, reason.alias("reason"))


def sales_unmatched_quarantine(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Set aside the sales rows the roll-up cannot use and pass the others on.

    All rows are written in one pass to ``target`` (a fresh folder below the
    shared checkpoint folder by default): unusable ones, with their reason, to
    ``usable=false`` and the others, unchanged, to ``usable=true``. Returns
    the unusable rows as written.
    """
    target = target or fresh_path(spark, "sales_quarantine")
    judged = judge_sales(sales(spark, base_dir), catalog(spark, base_dir))
    judged.withColumn("usable", F.col("reason").isNull()).write.mode("errorifexists").partitionBy("usable").parquet(target)
    return _judged_sales(spark, target).where("NOT usable").select(*SALES_COLUMNS, "reason")


def _judged_sales(spark: SparkSession, target: str) -> DataFrame:
    sale = "goods_id long, store_id long, ds int, sale_num long, income decimal(18,2)"
    return spark.read.schema(f"{sale}, reason string, usable boolean").parquet(target)


def usable_sales(spark: SparkSession, target: str) -> DataFrame:
    """The sales that :func:`sales_unmatched_quarantine` has passed on to ``target``, unchanged."""
    return _judged_sales(spark, target).where("usable").select(*SALES_COLUMNS)


def match_returns(sales_rows: DataFrame) -> DataFrame:
    """Returned units by the day on which they were sold, first sold first returned.

    Within a listing and store a day's sales come before its returns. A return
    that finds no sold unit left stays unmatched (``sold_on`` null), and later
    sales don't change that. Rows without a real day or units are left out.

    Both sides are counted through: sale days cut the line of all units sold
    where each day's last unit lies, and returns cut the same line where each
    day's last matched unit lies. What lies between two cuts belongs to the next
    sale day and the next return day, so no sale is compared with a return.
    """
    keys = ["goods_id", "store_id"]
    units = with_day(sales_rows).where("day IS NOT NULL AND sale_num != 0").groupBy(*keys, "day").agg(
        F.sum(F.greatest("sale_num", F.lit(0))).alias("sold"), F.sum(F.greatest(-F.col("sale_num"), F.lit(0))).alias("returned")
    )
    by_day = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = units.withColumns({"all_sold": F.sum("sold").over(by_day), "all_returned": F.sum("returned").over(by_day)})
    # Whatever returns ever exceeded sales by was unmatched by then.
    missed = F.greatest(F.lit(0), F.max(F.col("all_returned") - F.col("all_sold")).over(by_day))
    days = totals.withColumn("missed", missed).withColumn(
        "missed_before", F.coalesce(F.lag("missed").over(Window.partitionBy(*keys).orderBy("day")), F.lit(0))
    )
    unmatched = days.where("missed > missed_before").select(
        *keys, F.lit(None).cast("date").alias("sold_on"), F.col("day").alias("returned_on"), (F.col("missed") - F.col("missed_before")).alias("units")
    )
    sold = days.where("sold > 0").select(*keys, F.col("all_sold").alias("cut"), F.col("day").alias("sold_on"), F.lit(None).cast("date").alias("returned_on"))
    back = days.where("returned > missed - missed_before").select(
        *keys, (F.col("all_returned") - F.col("missed")).alias("cut"), F.lit(None).cast("date").alias("sold_on"), F.col("day").alias("returned_on")
    )
    cuts = sold.union(back).groupBy(*keys, "cut").agg(F.max("sold_on").alias("sold_on"), F.max("returned_on").alias("returned_on"))
    along = Window.partitionBy(*keys).orderBy("cut")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    parts = cuts.select(
        *keys, F.first("sold_on", ignorenulls=True).over(onward).alias("sold_on"), F.first("returned_on", ignorenulls=True).over(onward).alias("returned_on"),
        (F.col("cut") - F.coalesce(F.lag("cut").over(along), F.lit(0))).alias("units"),
    )
    return parts.where("returned_on IS NOT NULL").union(unmatched)


def sales_returns_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned units per listing, store, day of sale and day of return."""
    return match_returns(sales(spark, base_dir))


def rollup_reconciliation(products: DataFrame, sales_rows: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """What becomes of the sales on their way into a channel's roll-up, by outcome.

    Outcomes, of which a sale gets the first that fits: ``bad_day``;
    ``unknown_listing``; ``other_store`` (the listing is known, but not in that
    store); ``no_valid_span`` (no row of it holds the day); ``not_in_channel``;
    ``counted``; ``counted_repeatedly`` (several rows qualify). Each outcome
    has its sales rows, units and income, and the units and income that reach
    the roll-up.

    Sales are totalled per listing, store and day before they meet the
    catalogue, so a busy listing is small by then.
    """
    keys = ["goods_id", "store_id"]
    days = with_day(sales_rows).groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("sale_num").alias("sale_num"), F.sum("income").alias("income")
    )
    in_channel = (F.col("platform_ditch") == channel) & F.col("category_second").isNotNull()
    spans = products.groupBy(*keys, "start_time", "end_time").agg(F.count_if(in_channel).alias("qualifying"))
    holding = join_valid_at(days, spans, keys, "day", busy_rows=None).groupBy(*keys, "day").agg(F.sum("qualifying").alias("qualifying"))
    known = products.select("goods_id", F.lit(True).alias("known")).distinct()
    sold = products.select(*keys, F.lit(True).alias("sold")).distinct()
    judged = days.join(holding, [*keys, "day"], "left").join(sold, keys, "left").join(known, "goods_id", "left")
    outcome = (
        F.when(F.col("day").isNull(), "bad_day")
        .when(F.col("known").isNull(), "unknown_listing")
        .when(F.col("sold").isNull(), "other_store")
        .when(F.col("qualifying").isNull(), "no_valid_span")
        .when(F.col("qualifying") == 0, "not_in_channel")
        .when(F.col("qualifying") == 1, "counted")
        .otherwise("counted_repeatedly")
    )
    reached = lambda amount: F.sum(F.when(F.col("qualifying") > 0, F.col(amount) * F.col("qualifying")))
    return judged.groupBy(outcome.alias("outcome")).agg(
        F.sum("sales_rows").alias("sales_rows"),
        F.sum("sale_num").alias("sale_num"),
        F.sum("income").cast("decimal(38,2)").alias("income"),
        reached("sale_num").alias("rollup_sale_num"),
        reached("income").cast("decimal(38,2)").alias("rollup_income"),
    )


def sales_rollup_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gap between the daily sales extract and the channel SKU roll-up, by cause."""
    return rollup_reconciliation(catalog(spark, base_dir), sales(spark, base_dir))


def validity_overlaps(products: DataFrame, max_listing_rows: int = 1_000_000) -> DataFrame:
    """Listings (goods id and store) whose validity spans overlap, with the overlap count.

    A sweep over span starts and ends per listing, not a pairwise self-join:
    each start counts +1 and each end -1, ends sorting before starts on the
    same day since spans are half-open. At a span's start, the running sum
    before it is the number of spans still open, which are exactly the
    earlier-starting spans it overlaps; summing those counts gives the
    overlapping pairs. Empty and inverted spans never overlap; identical
    non-empty spans do. Once a listing holds more than ``max_listing_rows``
    start and end events, the running sums use the two-level plan over
    sampled ranges of the events, which split that listing.
    """
    keys = ["goods_id", "store_id"]
    lo, hi = F.lit(-NEVER), F.lit(NEVER)
    start = F.coalesce(F.unix_date(F.col("start_time")), lo)
    end = F.coalesce(F.unix_date(F.col("end_time")), hi)
    spans = products.select(*keys, start.alias("s"), end.alias("e"))
    totals = products.groupBy(*keys).agg(F.count(F.lit(1)).alias("spans"))
    live = spans.where(F.col("s") < F.col("e"))
    events = live.select(*keys, F.col("s").alias("t"), F.lit(1).alias("is_start")).unionByName(
        live.select(*keys, F.col("e").alias("t"), F.lit(0).alias("is_start"))
    ).withColumn("delta", F.when(F.col("is_start") == 1, F.lit(1)).otherwise(F.lit(-1)))
    order = ["t", "is_start"]
    bucket = None
    if largest_key_rows(events, keys) > max_listing_rows:
        events = events.withColumn("__row", F.monotonically_increasing_id())
        order = ["t", "is_start", "__row"]
        ranges = math.ceil(events.count() / max_listing_rows)
        events, bucket = range_buckets(events, [*keys, *order], ranges)
    swept = ordered(events, order, keys, bucket, prefix="delta")
    pairs = (
        swept.where(F.col("is_start") == 1)
        .groupBy(*keys)
        .agg(F.sum(F.col("__S") - 1).cast("long").alias("overlapping_pairs"))
        .where(F.col("overlapping_pairs") > 0)
    )
    return pairs.join(totals, keys).select(*keys, "spans", "overlapping_pairs")


def catalog_validity_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue listings whose validity spans overlap."""
    return validity_overlaps(catalog(spark, base_dir))


def sku_monthly_cumulative_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per SKU model, income in each month and the total to date."""
    rollup = sku_sales_rollup(spark, base_dir).withColumn("period", month_label(F.col("ds")))
    return cumulative_by_period(
        rollup, ["product_model"], "period", "income", total="income", cumulative="cumulative_income"
    )


def sku_daily_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-row centred moving average of daily units per SKU model and store.

    Runs on the daily roll-up, whose size per key is its number of sale days,
    so a plain window per key is enough.
    """
    daily = sku_sales_rollup(spark, base_dir).groupBy("product_model", "store_id", "ds").agg(
        F.sum("sale_num").alias("sale_num")
    )
    return frame_aggregates(
        daily, "sale_num", ["ds"], by=["product_model", "store_id"], frames={"avg_sale_num": (-1, 1, "avg")}
    )


def sku_top_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two best days by income of each SKU model."""
    daily = sku_sales_rollup(spark, base_dir).groupBy("product_model", "ds").agg(F.sum("income").alias("income"))
    top = top_n_per_group(daily, ["product_model"], [F.col("income").desc_nulls_last(), F.col("ds").asc()], n=2)
    return top.select("product_model", "ds", "income", F.col("rank").cast("int"))


def category_sku_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU models ranked within their category by total income; ties share a rank."""
    totals = sku_sales_rollup(spark, base_dir).groupBy("category_second", "product_model").agg(
        F.sum("income").alias("income")
    )
    # One category may hold most models, so the order is numbered over ranges of rows, not per category.
    keyed = totals.withColumns({"unsold": F.col("income").isNull(), "falling": -F.col("income")})
    placed = number_rows_sorted(keyed, ["category_second", "unsold", "falling", "product_model"])
    starts = placed.groupBy("category_second").agg(F.min("position").alias("start"))
    tied = placed.groupBy("category_second", "income").agg(F.min("position").alias("first"))
    ranks = tied.join(starts, "category_second").select(
        F.col("category_second").alias("in_category"), F.col("income").alias("of_income"), (F.col("first") - F.col("start") + 1).cast("int").alias("rank")
    )
    same = (F.col("category_second") == F.col("in_category")) & F.col("income").eqNullSafe(F.col("of_income"))
    return placed.join(ranks, same).select("category_second", "product_model", "income", "rank")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the product catalogue from CSV text with a header line, inferring column types."""
    return read_csv(spark, path, header=True)


# DuckDB statements over the Parquet tables that state what each job returns.

_DAY = (
    "CASE WHEN regexp_full_match(CAST(ds AS VARCHAR), '[0-9]{8}') "
    "THEN CAST(try_strptime(CAST(ds AS VARCHAR), '%Y%m%d') AS DATE) END"
)
_PREFIX = r"nullif(regexp_extract(c.product_model, '^\+[^+]*\+[^+]*\+', 0), '')"
_CLEAN = r"regexp_replace(regexp_replace(f.product_model, '^\+', ''), '\+$', '')"

_FLAGGED = f"""
cat AS (SELECT * FROM goods_catalog WHERE platform_ditch = 'web' AND category_second IS NOT NULL),
flagged AS (
  SELECT c.*, CASE WHEN c.category_second <> '烟灶' AND EXISTS (
           SELECT 1 FROM cat p WHERE p.category_second = '烟灶' AND p.product_model = {_PREFIX})
         THEN '1' ELSE '0' END AS flag
  FROM cat c
)"""

_FANNED = f"""
cat AS (SELECT * FROM goods_catalog WHERE platform_ditch = 'web' AND category_second IS NOT NULL),
flagged AS (
  SELECT c.*, CASE WHEN p.product_model IS NULL THEN '0' ELSE '1' END AS flag
  FROM cat c LEFT JOIN cat p
    ON c.category_second <> '烟灶' AND p.category_second = '烟灶' AND p.product_model = {_PREFIX}
)"""


def _rollup_sql(flag_cte: str) -> str:
    return f"""
WITH {flag_cte},
s AS (SELECT *, {_DAY} AS d FROM goods_day)
SELECT {_CLEAN} AS product_model, f.category_second, s.d AS ds, s.store_id,
       CAST(sum(s.sale_num) AS BIGINT) AS sale_num, sum(s.income) AS income, f.flag
FROM s JOIN flagged f ON s.goods_id = f.goods_id AND s.store_id = f.store_id
  AND (f.start_time IS NULL OR f.start_time <= s.d) AND (f.end_time IS NULL OR f.end_time > s.d)
WHERE s.d IS NOT NULL
GROUP BY ALL
"""


SKU_SALES_ROLLUP_SQL = _rollup_sql(_FLAGGED)
SKU_SALES_ROLLUP_FAN_OUT_SQL = _rollup_sql(_FANNED)

BUNDLE_SALES_ROWS_SQL = f"""
SELECT *, {{'sku': product_model, 'cate': category_second, 'flag': flag}} AS bundle
FROM ({SKU_SALES_ROLLUP_SQL})
WHERE category_second IN ('烟灶', '烟灶消', '大套系', '嵌入式')
"""

CATALOG_PAIR_FLAGS_SQL = f"""
WITH {_FLAGGED}
SELECT goods_id, store_id, product_model, category_second, platform_ditch, start_time, end_time, flag
FROM flagged
"""

SALES_VALID_CATALOG_MATCH_SQL = f"""
WITH s AS (SELECT *, {_DAY} AS d FROM goods_day)
SELECT s.goods_id, s.store_id, s.d AS ds, s.sale_num, s.income,
       c.product_model, c.category_second, c.platform_ditch, c.start_time, c.end_time
FROM s JOIN goods_catalog c ON s.goods_id = c.goods_id AND s.store_id = c.store_id
  AND (c.start_time IS NULL OR c.start_time <= s.d) AND (c.end_time IS NULL OR c.end_time > s.d)
WHERE s.d IS NOT NULL
"""

GOODS_SALES_JOIN_SQL = """
SELECT s.goods_id, s.store_id, s.ds, s.sale_num, s.income, c.store_id AS catalog_store_id,
       c.product_model, c.category_second, c.platform_ditch, c.start_time, c.end_time
FROM goods_day s JOIN goods_catalog c ON s.goods_id = c.goods_id
"""

SALES_DAY_KEY_PARSE_SQL = f"""
SELECT ds, {_DAY} AS day, ({_DAY}) IS NOT NULL AS valid, CAST(count(*) AS BIGINT) AS rows
FROM goods_day GROUP BY ds
"""

GOODS_DAY_UNIT_PRICE_SQL = """
SELECT *, CASE WHEN sale_num <> 0 THEN CAST(income AS DOUBLE) / CAST(sale_num AS DOUBLE) END AS unit_price
FROM goods_day
"""

SALES_UNMATCHED_QUARANTINE_SQL = f"""
WITH s AS (SELECT *, {_DAY} AS d FROM goods_day)
SELECT goods_id, store_id, ds, sale_num, income, 'bad_day' AS reason FROM s WHERE d IS NULL
UNION ALL
SELECT goods_id, store_id, ds, sale_num, income, 'no_catalogue_row' FROM s
WHERE d IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM goods_catalog c WHERE c.goods_id = s.goods_id AND c.store_id = s.store_id
    AND (c.start_time IS NULL OR c.start_time <= s.d) AND (c.end_time IS NULL OR c.end_time > s.d))
"""

CATALOG_VALIDITY_OVERLAPS_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, * FROM goods_catalog),
pairs AS (
  SELECT a.goods_id, a.store_id, count(*) AS overlapping_pairs
  FROM r a JOIN r b ON a.goods_id = b.goods_id AND a.store_id = b.store_id AND a.id < b.id
  WHERE (a.start_time IS NULL OR a.end_time IS NULL OR a.start_time < a.end_time)
    AND (b.start_time IS NULL OR b.end_time IS NULL OR b.start_time < b.end_time)
    AND (a.start_time IS NULL OR b.end_time IS NULL OR a.start_time < b.end_time)
    AND (b.start_time IS NULL OR a.end_time IS NULL OR b.start_time < a.end_time)
  GROUP BY ALL
)
SELECT p.goods_id, p.store_id, CAST(t.spans AS BIGINT) AS spans, CAST(p.overlapping_pairs AS BIGINT) AS overlapping_pairs
FROM pairs p JOIN (SELECT goods_id, store_id, count(*) AS spans FROM goods_catalog GROUP BY ALL) t
  USING (goods_id, store_id)
"""

PRODUCT_MODEL_PARTS_SQL = r"""
WITH m AS (
  SELECT DISTINCT product_model,
         regexp_replace(regexp_replace(product_model, '^\+', ''), '\+$', '') AS cleaned
  FROM goods_catalog
), p AS (
  SELECT *, CASE WHEN cleaned = '' THEN [''::VARCHAR]
                 WHEN regexp_replace(cleaned, '\++$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(cleaned, '\++$', ''), '+') END AS components
  FROM m
)
SELECT product_model, cleaned, regexp_extract(product_model, '^\+[^+]*\+[^+]*\+', 0) AS pair_prefix,
       components, CAST(len(components) AS INTEGER) AS n_components,
       CASE WHEN len(components) >= 2 THEN components[1] || '+' || components[2] END AS first_pair
FROM p
"""


def _on_rollup(select: str) -> str:
    return f"WITH rollup AS ({SKU_SALES_ROLLUP_SQL})\n{select}"


SKU_MONTHLY_CUMULATIVE_INCOME_SQL = _on_rollup("""
, m AS (SELECT product_model, strftime(ds, '%Y-%m') AS period, sum(income) AS income FROM rollup GROUP BY ALL)
SELECT product_model, period, income,
       sum(income) OVER (PARTITION BY product_model ORDER BY period
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_income
FROM m
""")

SKU_DAILY_MOVING_AVERAGE_SQL = _on_rollup("""
, d AS (SELECT product_model, store_id, ds, CAST(sum(sale_num) AS BIGINT) AS sale_num FROM rollup GROUP BY ALL)
SELECT *, avg(sale_num) OVER (PARTITION BY product_model, store_id ORDER BY ds
                              ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS avg_sale_num
FROM d
""")

SKU_TOP_DAYS_SQL = _on_rollup("""
, d AS (SELECT product_model, ds, sum(income) AS income FROM rollup GROUP BY ALL)
SELECT product_model, ds, income, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY product_model ORDER BY income DESC NULLS LAST, ds) AS rank FROM d)
WHERE rank <= 2
""")

CATEGORY_SKU_RANK_SQL = _on_rollup("""
, t AS (SELECT category_second, product_model, sum(income) AS income FROM rollup GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY category_second ORDER BY income DESC NULLS LAST) AS INTEGER) AS rank
FROM t
""")

# Numbers every sale, looks at all catalogue rows of its listing, and counts how far they fit.
SALES_ROLLUP_RECONCILIATION_SQL = f"""
WITH dated AS (SELECT *, row_number() OVER () AS sale, {_DAY} AS day FROM goods_day),
fits AS (
  SELECT d.sale, any_value(d.day) AS day, any_value(d.sale_num) AS sale_num, any_value(d.income) AS income,
         count(c.goods_id) AS listed,
         count(*) FILTER (c.store_id = d.store_id) AS sold,
         count(*) FILTER (c.store_id = d.store_id AND coalesce(c.start_time <= d.day, true) AND coalesce(c.end_time > d.day, true)) AS held,
         count(*) FILTER (c.store_id = d.store_id AND coalesce(c.start_time <= d.day, true) AND coalesce(c.end_time > d.day, true)
                          AND c.platform_ditch = 'web' AND c.category_second IS NOT NULL) AS n
  FROM dated d LEFT JOIN goods_catalog c ON c.goods_id = d.goods_id GROUP BY d.sale
),
judged AS (
  SELECT *, CASE WHEN day IS NULL THEN 'bad_day' WHEN listed = 0 THEN 'unknown_listing' WHEN sold = 0 THEN 'other_store'
                 WHEN held = 0 THEN 'no_valid_span' WHEN n = 0 THEN 'not_in_channel' WHEN n = 1 THEN 'counted'
                 ELSE 'counted_repeatedly' END AS outcome
  FROM fits
)
SELECT outcome, count(*) AS sales_rows, CAST(sum(sale_num) AS BIGINT) AS sale_num, CAST(sum(income) AS DECIMAL(38,2)) AS income,
       CAST(sum(sale_num * n) FILTER (outcome LIKE 'counted%') AS BIGINT) AS rollup_sale_num,
       CAST(sum(income * n) FILTER (outcome LIKE 'counted%') AS DECIMAL(38,2)) AS rollup_income
FROM judged GROUP BY outcome
"""

# Looks up the winner of every single day near the catalogue's dates; the first and last day stand for open ends.
CATALOG_RESOLVED_HISTORY_SQL = """
WITH bounds AS (
  SELECT least(min(start_time), min(end_time)) - 1 AS first, greatest(max(start_time), max(end_time)) + 1 AS last FROM goods_catalog
),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
held AS (
  SELECT DISTINCT ON (c.goods_id, c.store_id, d.day) c.goods_id, c.store_id, d.day, c.product_model, c.category_second, c.platform_ditch
  FROM goods_catalog c JOIN days d ON (c.start_time IS NULL OR c.start_time <= d.day) AND (c.end_time IS NULL OR c.end_time > d.day)
  ORDER BY c.goods_id, c.store_id, d.day, c.start_time DESC NULLS LAST, c.end_time NULLS LAST,
           c.product_model, c.category_second NULLS FIRST, c.platform_ditch NULLS FIRST
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY goods_id, store_id, product_model, category_second, platform_ditch ORDER BY day) AS INTEGER) AS run
  FROM held
)
SELECT goods_id, store_id, product_model, category_second, platform_ditch,
       CASE WHEN min(day) > (SELECT first FROM bounds) THEN min(day) END AS start_time,
       CASE WHEN max(day) < (SELECT last FROM bounds) THEN max(day) + 1 END AS end_time
FROM runs GROUP BY goods_id, store_id, product_model, category_second, platform_ditch, run
"""
