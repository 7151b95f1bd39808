"""Every job with a DuckDB statement returns the same rows as DuckDB, on the
regular tables and on the small tables with nulls, repeats and repeated keys."""

import json

import pytest

from ordo.plans import cameras, people, sales
from tests.compare import assert_same, data_dir, duck, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    base = data_dir(request.param)
    return base, duck(base)


def test_rollup_written_in_sql_matches_duckdb(spark, tables):
    base, con = tables
    assert_same(sales.sku_sales_rollup_sql(spark, base), con, sales.SKU_SALES_ROLLUP_SQL)


def test_search_documents_match_as_json(spark, tables):
    base, con = tables
    got = sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in spark_rows(people.people_search_export(spark, base)))
    want = sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in con.execute(people.PEOPLE_SEARCH_EXPORT_SQL).fetchall())
    assert got == want
