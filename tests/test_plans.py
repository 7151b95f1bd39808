"""Physical plans: filters and columns reach the scan, no Python per row, no
nested-loop joins, top-N limits before the shuffle, no global single-task sort."""

import pytest

from ordo.plans import cameras, events, sales, spend
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_filters_and_columns_reach_the_scan(spark, base):
    text = plan(sales.catalog_pair_flags(spark, base))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for condition in ("IsNotNull(category_second)", "EqualTo(platform_ditch,web)"):
        assert condition in pushed
    scan = plan(spend.monthly_spend_totals(spark, base))
    assert "ReadSchema: struct<name:string,month:string,amount:int>" in scan


def test_bundle_rules_run_without_python(spark, base):
    text = plan(sales.bundle_component_rows(spark, base))
    assert "Generate inline" in text
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("job", [sales.sku_sales_rollup, sales.sales_valid_catalog_match,
                                 sales.sales_unmatched_quarantine])
def test_validity_join_has_equality_keys(spark, base, job):
    text = plan(job(spark, base))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_top_n_limits_before_the_shuffle(spark, base):
    text = plan(cameras.camera_link_top2(spark, base))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("job", [events.event_global_numbering, events.event_forward_fill, events.event_gap_runs,
                                 spend.spend_global_order])
def test_global_order_never_uses_one_task(spark, base, job):
    text = plan(job(spark, base))
    assert "SinglePartition" not in text
