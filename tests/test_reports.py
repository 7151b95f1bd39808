"""Jobs whose rules a plain loop states best: camera networks, returns and bundle discounts."""

from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordo.functions.dates import parse_day_key
from ordo.operators.networks import networks
from ordo.plans import cameras, sales
from tests.compare import data_dir


def smallest_reachable(links):
    near = defaultdict(set)
    for a, b in links:
        for node, other in ((a, b), (b, a)):
            if node is not None:
                near[node] |= {other} - {None}
    found = {}
    for start in sorted(near):
        if start in found:
            continue
        group, waiting = {start}, [start]
        while waiting:
            new = near[waiting.pop()] - group
            group |= new
            waiting += new
        found |= {node: (start, len(group)) for node in group}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_camera_networks(spark, scale):
    links = cameras.camera_links_parquet_scan(spark, data_dir(scale)).collect()
    got = {r.camera_id: (r.network, r.cameras) for r in cameras.camera_networks(spark, data_dir(scale)).collect()}
    assert got == smallest_reachable([(r.info_camera_id, r.action_camera_id) for r in links])


def test_networks_of_any_shape(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1300)]
    links = [*chain, *star, (5000, 5000), (6000, None), (None, 6001), (None, None), (7001, 7000), (7000, 7001)]
    df = spark.createDataFrame(links, "a int, b int")
    assert {r.node: (r.network, r.size) for r in networks(df, "a", "b").collect()} == smallest_reachable(links)
    assert networks(df.limit(0), "a", "b").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_returns_follow_a_queue_of_sold_units(spark, scale):
    days = defaultdict(lambda: [0, 0])
    rows = sales.sales(spark, data_dir(scale)).withColumn("day", parse_day_key(F.col("ds"))).where("day IS NOT NULL AND sale_num IS NOT NULL")
    for r in rows.collect():
        days[r.goods_id, r.store_id, r.day][r.sale_num < 0] += abs(r.sale_num)
    want, stock = defaultdict(int), defaultdict(deque)
    for goods, store, day in sorted(days):
        sold, returned = days[goods, store, day]
        queue = stock[goods, store]
        queue.append([day, sold])
        while returned:
            while queue and not queue[0][1]:
                queue.popleft()
            sold_on, n = (queue[0][0], min(returned, queue[0][1])) if queue else (None, returned)
            want[goods, store, sold_on, day] += n
            returned -= n
            if queue:
                queue[0][1] -= n
    got = {tuple(r)[:4]: r.units for r in sales.sales_returns_matched(spark, data_dir(scale)).collect()}
    assert got == dict(want)


def test_bundle_discounts_follow_the_component_rows(spark):
    base = data_dir("sf0.01")
    prices = {r.component: r.list_price for r in spark.read.parquet(f"{base}/component_prices.parquet").collect()}
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in sales.bundle_sales_rows(spark, base).collect():
        parts = [prices.get(p) for p in r.product_model.strip("+").split("+")]
        if r.sale_num is None or r.income is None or not all(p and p > 0 for p in parts):
            continue
        total = want[r.product_model]
        total[0] += r.sale_num
        total[1] += r.income
        total[2] += r.sale_num * sum(parts)
    got = {r.product_model: r for r in sales.bundle_discounts(spark, base).collect()}
    assert set(got) == set(want) and want
    for model, (units, income, value) in want.items():
        r = got[model]
        assert (r.sale_num, r.income, r.list_value) == (units, income, value)
        assert r.discount == (pytest.approx(1 - float(income) / float(value)) if value else None)
