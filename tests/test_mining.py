"""Basket mining and approximate aggregates against brute-force Python versions."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from basketlake.operators import approx
from basketlake.plans import mining


def _baskets(data_dir):
    lines = pd.read_parquet(os.path.join(data_dir, "order_products_prior.parquet"))
    lines = lines.dropna(subset=["product_id"])
    out = defaultdict(set)
    for o, p in zip(lines["order_id"], lines["product_id"]):
        out[int(o)].add(int(p))
    return out


def _frequent_itemsets(bs, min_support):
    n = len(bs)
    threshold = math.ceil(min_support * n - 1e-9)
    result = {}
    level = {frozenset([i]) for b in bs.values() for i in b}
    k = 1
    while level:
        counts = Counter()
        for b in bs.values():
            for cand in level:
                if cand <= b:
                    counts[cand] += 1
        frequent = {c: v for c, v in counts.items() if v >= threshold}
        result.update(frequent)
        k += 1
        items = sorted({i for c in frequent for i in c})
        level = {
            frozenset(c)
            for c in itertools.combinations(items, k)
            if all(frozenset(s) in frequent for s in itertools.combinations(c, k - 1))
        }
    return {tuple(sorted(c)): v for c, v in result.items()}, n


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_frequent_itemsets_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected, n = _frequent_itemsets(_baskets(data_dir), 0.01)
    rows = mining.frequent_itemsets(spark, data_dir).collect()
    got = {tuple(r["items"]): r["count"] for r in rows}
    assert got == expected
    assert any(len(k) >= 2 for k in expected)
    for r in rows:
        assert r["size"] == len(r["items"]) and abs(r["support"] - r["count"] / n) < 1e-12


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_communities_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bs = _baskets(data_dir)
    pair = Counter()
    for b in bs.values():
        for a, c in itertools.combinations(sorted(b), 2):
            pair[(a, c)] += 1
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, c), v in pair.items():
        if v >= 20 and 24 not in (a, c):
            parent.setdefault(a, a)
            parent.setdefault(c, c)
            ra, rc = find(a), find(c)
            parent[max(ra, rc)] = min(ra, rc)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {
        r.product_id: (r.community_id, r.community_size)
        for r in mining.product_copurchase_communities(spark, data_dir).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_approx_unique_products_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    from basketlake.plans import gold

    exact = {r.user_id: r.unique_products for r in gold.user_behavior(spark, data_dir).collect()}
    est = {
        r.user_id: r.approx_unique_products
        for r in mining.approx_unique_products_per_user(spark, data_dir).collect()
    }
    assert set(est) == set(exact)
    errors = [abs(est[u] - exact[u]) / max(exact[u], 1) for u in exact]
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.30
    assert min(est.values()) >= 1


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_basket_size_quantiles_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = pd.read_parquet(os.path.join(data_dir, "order_products_prior.parquet"))
    sizes = sorted(lines.groupby("order_id").size().tolist())
    n = len(sizes)
    rows = mining.basket_size_quantiles(spark, data_dir).orderBy("p").collect()
    assert [r.p for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        lo = sum(s < r.basket_size for s in sizes)
        hi = sum(s <= r.basket_size for s in sizes)
        target = r.p * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
    assert [r.basket_size for r in rows] == sorted(r.basket_size for r in rows)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_approx_top_products_exact_set(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = pd.read_parquet(os.path.join(data_dir, "order_products_prior.parquet"))
    n = len(lines)
    counts = lines["product_id"].dropna().astype("int64").value_counts()
    must = {int(p) for p, c in counts.items() if c >= 0.01 * n}
    got = {r.product_id: r.est_lines for r in mining.approx_top_products(spark, data_dir).collect()}
    assert must <= set(got)
    for p, est in got.items():
        assert counts[p] >= 0.009 * n and abs(est - counts[p]) <= 0.001 * n


def test_approx_column_cardinality_within_bounds(spark, sf_medium):
    from basketlake.plans import analytics

    exact = {
        (r.table_name, r.column_name): (r.rows, r.distinct_values)
        for r in analytics.table_profile(spark, sf_medium).collect()
    }
    for r in mining.approx_column_cardinality(spark, sf_medium).collect():
        rows, distinct = exact[(r.table_name, r.column_name)]
        assert r.rows == rows
        assert abs(r.approx_distinct - distinct) <= 0.08 * max(distinct, 1)


def test_distinct_estimates_keep_sketches_with_their_keys(spark):
    rows = spark.range(1000).selectExpr("id % 50 as owner", "id % 7 as item")
    found = approx.approx_distinct_per_key(rows, "owner", "item")
    assert {r.approx_distinct for r in found.collect()} == {7}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]
