"""Bundle splitting rules, as a DataFrame operator and as a SQL table function.

All rows here are made up for the tests.
"""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordo.functions.text import components, first_pair, pair_prefix, strip_delimiters
from ordo.operators.bundles import bundle_table, explode_bundles, register_bundle_function
from ordo.plans import sales
from tests.compare import data_dir

CASES = [
    ("H+S", "烟灶", "0", [("H", "0"), ("S", "1")]),
    ("H+S+X", "烟灶", "0", [("H", "0"), ("S", "1")]),
    ("O+M+W", "嵌入式", "0", [("O", "2"), ("M", "1"), ("W", "1")]),
    ("O+", "嵌入式", "0", [("O", "2")]),
    ("H+S+D", "烟灶消", "1", [("S", "1"), ("D", "1"), ("H+S", "3")]),
    ("H+T+D+O", "大套系", "0", [("T", "1"), ("D", "1"), ("O", "1"), ("H", "2")]),
    ("+A+B", "大套系", "0", [("A", "1"), ("B", "1"), ("", "2")]),
    ("H", "other", "0", []),
]


def _bundles(spark, cases):
    rows = [(i, sku, cate, flag) for i, (sku, cate, flag, _) in enumerate(cases)]
    return spark.createDataFrame(rows, "id int, product_model string, category_second string, flag string")


def test_rules(spark):
    got = {}
    for r in explode_bundles(_bundles(spark, CASES)).collect():
        got.setdefault(r.id, []).append((r.rela_sku, r.rule_id))
    for i, (_, _, _, want) in enumerate(CASES):
        assert sorted(got.get(i, [])) == sorted(want)


def test_table_function_matches_operator(spark):
    df = _bundles(spark, CASES).select(
        F.struct(F.col("product_model").alias("sku"), F.col("category_second").alias("cate"), "flag").alias("bundle")
    )
    via_sql = sorted(tuple(r) for r in bundle_table(df).collect())
    via_op = sorted(
        (r.product_model, r.category_second, r.flag, r.rela_sku, r.rule_id)
        for r in explode_bundles(_bundles(spark, CASES)).collect()
    )
    assert via_sql == via_op


@pytest.mark.parametrize("sku,cate,flag", [("H", "烟灶", "0"), ("H", "烟灶消", "1")])
def test_too_few_components_fail(spark, sku, cate, flag):
    with pytest.raises(PySparkException, match=sku):
        explode_bundles(_bundles(spark, [(sku, cate, flag, None)])).collect()


def test_table_function_rejects_null_and_empty(spark):
    register_bundle_function(spark)
    with pytest.raises(PySparkException):
        spark.sql("SELECT * FROM bundle_components(array(named_struct('sku', CAST(NULL AS STRING), "
                  "'cate', '烟灶', 'flag', '0')))").collect()
    with pytest.raises(PySparkException):
        spark.sql("SELECT * FROM bundle_components("
                  "CAST(array() AS ARRAY<STRUCT<sku: STRING, cate: STRING, flag: STRING>>))").collect()


def test_components_keep_java_split_rules(spark):
    rows = [("+A+B+",), ("A++",), ("+A",), ("",), ("+",), ("+++",), ("++A+B+",), (None,)]
    df = spark.createDataFrame(rows, "m string").select(
        "m", strip_delimiters("m").alias("c"), pair_prefix("m").alias("p")
    ).withColumn("parts", components("c")).withColumn("pair", first_pair("parts"))
    got = {r.m: (r.c, r.p, r.parts, r.pair) for r in df.collect()}
    assert got["+A+B+"] == ("A+B", "+A+B+", ["A", "B"], "A+B")
    assert got["A++"] == ("A+", "", ["A"], None)
    assert got["+A"] == ("A", "", ["A"], None)
    assert got[""] == ("", "", [""], None)
    assert got["+"] == ("", "", [""], None)
    assert got["+++"] == ("+", "+++", [], None)
    assert got["++A+B+"] == ("+A+B", "++A+", ["", "A", "B"], "+A")
    assert got[None] == (None, None, None, None)


def test_component_rows_against_python(spark):
    """Bundle component rows equal a plain Python reading of the rules."""
    base = data_dir("sf0.01")
    rows = sales.bundle_sales_rows(spark, base).drop("bundle").collect()

    def split(sku):
        parts = sku.split("+")
        while parts and parts[-1] == "" and len(parts) > 1:
            parts.pop()
        return [] if parts == [""] and sku != "" else parts

    want = []
    for r in rows:
        c = split(r.product_model)
        if r.category_second == "烟灶":
            out = [(c[0], "0"), (c[1], "1")]
        elif r.category_second == "嵌入式":
            out = [(c[0], "2")] + [(x, "1") for x in c[1:]]
        else:
            tail = [(x, "1") for x in c[1:]]
            out = tail + ([(c[0] + "+" + c[1], "3")] if r.flag == "1" else [(c[0], "2")])
        want += [(r.product_model, r.ds, r.store_id, r.flag, s, rule) for s, rule in out]
    got = [(r.product_model, r.ds, r.store_id, r.flag, r.rela_sku, r.rule_id)
           for r in sales.bundle_component_rows(spark, base).collect()]
    assert sorted(got) == sorted(want)
    units = {(r.rela_sku, r.rule_id): (r.sale_num, r.bundle_rows)
             for r in sales.bundle_component_units(spark, base).collect()}
    assert sum(v[1] for v in units.values()) == len(want)


def test_table_function_reads_only_the_first_element(spark):
    register_bundle_function(spark)
    rows = spark.sql(
        "SELECT * FROM bundle_components(array("
        "named_struct('sku', 'H+S', 'cate', '烟灶', 'flag', '0'),"
        "named_struct('sku', 'X+Y+Z', 'cate', '嵌入式', 'flag', '0')))"
    ).collect()
    assert sorted(tuple(r) for r in rows) == [("H", "0"), ("S", "1")]


def test_component_rows_repeat_measures(spark):
    df = spark.createDataFrame([("H+S+D", "烟灶消", "1", 3, 10)],
                               "product_model string, category_second string, flag string, sale_num long, income long")
    rows = explode_bundles(df).collect()
    assert len(rows) == 3 and {(r.sale_num, r.income) for r in rows} == {(3, 10)}


def test_bundle_income_is_divided_to_the_cent(spark):
    import datetime as dt
    import tempfile
    from decimal import Decimal

    from ordo.plans import sales

    base = tempfile.mkdtemp(prefix="ordo-bundles-")
    always = (None, None)
    products = [(1, 1, "+AA+BB+CC+", "烟灶消", "web", *always), (2, 1, "+AA+ZZ+", "烟灶", "web", *always)]
    day = [(1, 1, 20190305, 1, Decimal("100.00")), (2, 1, 20190305, 1, Decimal("50.00"))]
    prices = [("AA", Decimal("10.00")), ("BB", Decimal("10.00")), ("CC", Decimal("10.00")), ("ZZ", Decimal("0.00"))]
    spark.createDataFrame(
        products, "goods_id long, store_id long, product_model string, category_second string, platform_ditch string, start_time date, end_time date"
    ).write.parquet(f"{base}/goods_catalog.parquet")
    spark.createDataFrame(day, "goods_id long, store_id long, ds int, sale_num long, income decimal(18,2)").write.parquet(f"{base}/goods_day.parquet")
    spark.createDataFrame(prices, "component string, list_price decimal(18,2)").write.parquet(f"{base}/component_prices.parquet")
    parts = {}
    for r in sales.bundle_component_income(spark, base).collect():
        assert r.ds == dt.date(2019, 3, 5)
        parts.setdefault(r.income, []).append(r.component_income)
    assert sum(parts[Decimal("100.00")]) == Decimal("100.00") and max(parts[Decimal("100.00")]) - min(parts[Decimal("100.00")]) <= Decimal("0.02")
    assert set(parts[Decimal("50.00")]) == {None}
    singles = {r.product_model: (r.sale_num, r.income) for r in sales.single_product_sales(spark, base).collect()}
    assert set(singles) == {"AA", "BB", "CC", "AA+ZZ"}
    assert singles["AA+ZZ"] == (1, Decimal("50.00"))
    assert sum(singles[model][1] for model in ("AA", "BB", "CC")) == Decimal("100.00")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_products_take_over_what_bundles_sold(spark, scale):
    from collections import defaultdict

    base = data_dir(scale)
    key = ["product_model", "category_second", "ds", "store_id", "flag"]
    prices = {r.component: r.list_price for r in spark.read.parquet(f"{base}/component_prices.parquet").collect()}
    parts = defaultdict(list)
    for r in sales.bundle_component_income(spark, base).collect():
        model = r.product_model.split("+")[0] if r.rule_id == "3" else r.rela_sku
        parts[tuple(r[k] for k in key)].append((model, r.component_income))
    want = defaultdict(lambda: [[], []])
    for r in sales.sku_sales_rollup(spark, base).collect():
        rows = parts.get(tuple(r[k] for k in key), [])
        priced = rows and all((prices.get(model) or 0) > 0 for model, _ in rows)
        for model, income in rows if priced else [(r.product_model, r.income)]:
            units, incomes = want[model, r.ds, r.store_id]
            units.append(r.sale_num)
            incomes.append(income)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    got = {(r.product_model, r.ds, r.store_id): (r.sale_num, r.income) for r in sales.single_product_sales(spark, base).collect()}
    assert got == {k: (total(units), total(incomes)) for k, (units, incomes) in want.items()}
