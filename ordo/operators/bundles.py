"""Bundle splitting: turn a bundle sales row into its component rows.

A bundle's model is split into components ``c0 .. cn`` (see
:func:`ordo.functions.text.components`) and each emitted component carries a
rule id saying how it sits in the bundle:

* hood-and-hob pair (``烟灶``): ``(c0, '0')``, ``(c1, '1')``; later components are dropped.
* built-in set (``嵌入式``): ``(c0, '2')``, then ``(ci, '1')`` for i >= 1.
* pair plus steriliser (``烟灶消``) and full suite (``大套系``): ``(ci, '1')``
  for i >= 1, then ``(c0+'+'+c1, '3')`` when the bundle's flag is '1'
  (its first two components are a listed pair), else ``(c0, '2')``.
* any other category: no rows.

A rule that needs ``c1`` on a bundle with fewer than two components fails the
job with an error naming the bundle. The rules are one SQL expression, used
both by :func:`explode_bundles` (a DataFrame operator) and by the SQL table
function :func:`register_bundle_function`; both run as a native ``Generate``
inside whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.functions.text import components

#: The four bundle categories: hood-and-hob pair, pair plus steriliser,
#: full suite, built-in set.
BUNDLE_CATEGORIES = ("烟灶", "烟灶消", "大套系", "嵌入式")

_ROW = "named_struct('rela_sku', {value}, 'rule_id', '{rule}')"
_TAIL = "transform(slice({parts}, 2, size({parts}) - 1), x -> " + _ROW.format(value="x", rule="1") + ")"
_C0, _C1 = "get({parts}, 0)", "get({parts}, 1)"

_RULES_TEMPLATE = f"""
CASE
  WHEN {{cate}} = '烟灶' THEN
    CASE WHEN size({{parts}}) < 2 THEN raise_error(concat('bundle needs two components: ', {{sku}}))
         ELSE array({_ROW.format(value=_C0, rule="0")}, {_ROW.format(value=_C1, rule="1")}) END
  WHEN {{cate}} = '嵌入式' THEN
    CASE WHEN size({{parts}}) < 1 THEN raise_error(concat('bundle has no component: ', {{sku}}))
         ELSE concat(array({_ROW.format(value=_C0, rule="2")}), {_TAIL}) END
  WHEN {{cate}} IN ('烟灶消', '大套系') THEN
    CASE WHEN {{flag}} = '1' AND size({{parts}}) < 2
           THEN raise_error(concat('bundle needs two components: ', {{sku}}))
         WHEN size({{parts}}) < 1 THEN raise_error(concat('bundle has no component: ', {{sku}}))
         ELSE concat({_TAIL}, array(CASE WHEN {{flag}} = '1'
                                        THEN {_ROW.format(value="concat(" + _C0 + ", '+', " + _C1 + ")", rule="3")}
                                        ELSE {_ROW.format(value=_C0, rule="2")} END)) END
  ELSE CAST(array() AS ARRAY<STRUCT<rela_sku: STRING, rule_id: STRING>>)
END
"""

#: Components of a model code as SQL text, the same split as ``components``.
_COMPONENTS_SQL = """
CASE WHEN {sku} = '' THEN array('')
     WHEN regexp_replace({sku}, '\\\\++$', '') = '' THEN CAST(array() AS ARRAY<STRING>)
     ELSE split(regexp_replace({sku}, '\\\\++$', ''), '\\\\+') END
"""


def bundle_rules_sql(sku: str, cate: str, flag: str, parts: str) -> str:
    """The rule expression (an array of ``(rela_sku, rule_id)`` structs) as SQL text."""
    text = _RULES_TEMPLATE.replace("{parts}", parts).replace("{sku}", sku)
    return text.replace("{cate}", cate).replace("{flag}", flag)


def explode_bundles(
    df: DataFrame,
    sku: str = "product_model",
    category: str = "category_second",
    flag: str = "flag",
    keep_others: bool = False,
) -> DataFrame:
    """One row per emitted component: every input column plus ``rela_sku`` and ``rule_id``.

    The other columns repeat on each component row, so measures such as income
    must not be summed over component rows. With ``keep_others``, rows of other
    categories stay, with nulls in the two new columns.
    """
    inline = F.inline_outer if keep_others else F.inline
    parts = df.withColumn("__parts", components(F.col(sku)))
    rules = bundle_rules_sql(f"`{sku}`", f"`{category}`", f"`{flag}`", "`__parts`")
    return parts.select(*[F.col(f"`{c}`") for c in df.columns], inline(F.expr(rules)))


def register_bundle_function(spark: SparkSession, name: str = "bundle_components") -> str:
    """Register the rules as a SQL table function ``name(bundles)``.

    ``bundles`` is an ``ARRAY<STRUCT<sku STRING, cate STRING, flag STRING>>``;
    only its first element is read. The function returns ``(rela_sku STRING,
    rule_id STRING)`` and fails on an empty array or a null field. Call it with
    ``LATERAL``, for example
    ``SELECT t.* FROM b, LATERAL bundle_components(array(b.bundle)) t``.
    """
    first = "bundles[0]"
    checked = (
        f"CASE WHEN size(bundles) < 1 THEN raise_error('bundle array is empty') "
        f"WHEN {first}.sku IS NULL OR {first}.cate IS NULL OR {first}.flag IS NULL "
        f"THEN raise_error(concat('bundle has a null field: ', to_json({first}))) "
        f"ELSE {first} END"
    )
    rules = bundle_rules_sql("b.sku", "b.cate", "b.flag", "parts")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            bundles ARRAY<STRUCT<sku: STRING, cate: STRING, flag: STRING>>)
        RETURNS TABLE (rela_sku STRING, rule_id STRING)
        RETURN SELECT inline({rules})
        FROM (SELECT b, {_COMPONENTS_SQL.format(sku="b.sku")} AS parts
              FROM (SELECT {checked} AS b))
        """
    )
    return name


def bundle_table(df: DataFrame, bundle: str = "bundle", name: str = "bundle_components") -> DataFrame:
    """Apply the registered table function to each row's ``bundle`` struct.

    Returns the struct's ``sku``, ``cate`` and ``flag`` with each emitted
    ``rela_sku`` and ``rule_id``.
    """
    spark = df.sparkSession
    register_bundle_function(spark, name)
    view = f"bundles_{uuid.uuid4().hex}"
    df.select(F.col(bundle).alias("bundle")).createOrReplaceTempView(view)
    try:
        return spark.sql(
            f"SELECT s.bundle.sku AS sku, s.bundle.cate AS cate, s.bundle.flag AS flag, t.rela_sku, t.rule_id "
            f"FROM {view} s, LATERAL {name}(array(s.bundle)) t"
        )
    finally:
        spark.catalog.dropTempView(view)
