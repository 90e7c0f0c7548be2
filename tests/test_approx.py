"""Approximate and graph queries against brute-force answers on the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll.operators.graph import _links, connected_components
from tillroll.operators.sketches import heavy_hitters
from tillroll.plans.approx import (
    approx_distinct_buyers_monthly,
    approx_price_quantiles_by_category,
    sampled_monthly_revenue,
)
from tillroll.plans.breakdowns import category_sale_lines, repeat_buyers_monthly
from tillroll.plans.sales import daily_sales, monthly_sales, sale_rows_from
from tillroll.sources.tables import Tables


def test_heavy_hitters_bounds(spark, sf001):
    items = Tables(spark, sf001).order_items
    got = {r.seller_id: r.count_est for r in heavy_hitters(items, "seller_id", 0.01, 0.0005).collect()}
    truth = Counter(r.seller_id for r in items.select("seller_id").collect() if r.seller_id is not None)
    n = sum(truth.values())
    assert {s for s, c in truth.items() if c >= 0.01 * n} <= set(got)
    assert all(truth[s] >= 0.009 * n for s in got)
    assert all(abs(got[s] - truth[s]) <= 0.001 * n for s in got)


def test_heavy_hitters_with_one_hot_key(spark):
    # Made-up lines: one key holds a third of all rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 2000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "seller_id string").repartition(8)
    got = {r.seller_id: r.count_est for r in heavy_hitters(df, "seller_id", 0.01, 0.0005).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 9


def test_distinct_buyers_within_error(spark, sf001):
    t = Tables(spark, sf001)
    est = {r.month: r.buyers_est for r in approx_distinct_buyers_monthly(t.order_headers, t.customers).collect()}
    exact = {r.month: r.buyers for r in repeat_buyers_monthly(t.order_headers, t.customers).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] + 1 for m in exact)


def test_price_quantiles_rank_error(spark, sf001):
    lines = category_sale_lines(Tables(spark, sf001))
    got = approx_price_quantiles_by_category(lines).collect()
    prices = defaultdict(list)
    for r in lines.where(F.col("price").isNotNull()).select("category", "price").collect():
        prices[r.category].append(r.price)
    for r in got:
        values = sorted(prices[r.category])
        n = len(values)
        assert r.lines == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack, (r.category, q)


def test_sampled_revenue_keeps_every_month(spark, sf001):
    rows = sale_rows_from(Tables(spark, sf001))
    monthly = monthly_sales(daily_sales(rows))
    est = sampled_monthly_revenue(rows, monthly, 0.01, seed=3)
    assert est.count() == monthly.count()
    lines = rows.where(F.col("order_item_id").isNotNull()).count()
    assert 0.005 * lines <= est.agg(F.sum("sampled_lines")).first()[0] <= 0.015 * lines
    full = sampled_monthly_revenue(rows, monthly, 1.0, seed=3)
    exact = {r.month: r.revenue for r in monthly.collect()}
    assert all(r.revenue_est == (exact[r.month] or 0) for r in full.collect())


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for g, item in pairs:
        find(item)
        by_group[g].append(item)
    for members in by_group.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for item in parent:
        comps[find(item)].append(item)
    return {item: (min(ms), len(ms)) for ms in comps.values() for item in ms}


def test_components_match_union_find(spark):
    # Made-up orders: a long chain, a star, a lone product, NULLs and repeats.
    pairs = [(f"o{i}", f"p{i:03d}") for i in range(30)] + [(f"o{i}", f"p{i + 1:03d}") for i in range(29)]
    pairs += [("star", f"s{i}") for i in range(5)] + [("lone", "z")] + [("star", "s1")] * 3
    df = spark.createDataFrame(pairs + [(None, "p000"), ("o1", None)], "order_id string, product_id string")
    got = {r.product_id: (r.component, r.size) for r in connected_components(df, "order_id", "product_id").collect()}
    assert got == _brute_components(pairs)


def test_lone_items_and_equal_groups_add_no_links(spark):
    # Made-up orders: only two different products link anything, however often they are bought together.
    pairs = [(f"lone{i}", f"p{i}") for i in range(9)] + [(f"o{i}", p) for i in range(9) for p in ("a", "b", "b")]
    links = _links(spark.createDataFrame(pairs, "order_id string, product_id string"), "order_id", "product_id")
    assert sorted(tuple(r) for r in links.collect()) == [("a", "a"), ("a", "b")]


def test_components_on_the_tables(spark, sf0001):
    items = Tables(spark, sf0001).order_items
    pairs = [(r.order_id, r.product_id) for r in items.select("order_id", "product_id").collect() if r.order_id and r.product_id]
    got = {r.product_id: (r.component, r.size) for r in connected_components(items, "order_id", "product_id").collect()}
    assert got == _brute_components(pairs)
