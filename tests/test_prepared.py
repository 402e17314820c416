"""Stored summaries and layouts give the same answers as the raw tables, with less work."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pandas as pd
import pytest

from basketlake.operators import marts, overlap
from basketlake.plans import prepared
from basketlake.sources import tables
from basketlake.sources.extracts import Extracts
from compare import normalised_rows

COUNTS = ("customers_a", "customers_b", "customers_either", "customers_both")


def _assert_close(found, customers):
    """``customers``: sets of customers by department and weekday, None for all days."""
    expected = {}
    for day in {d for _, d in customers}:
        there = sorted(dep for dep, d in customers if d == day)
        for a, b in combinations(there, 2):
            x, y = customers[a, day], customers[b, day]
            expected[a, b, day] = (len(x), len(y), len(x | y), len(x & y))
    got = {(r.department_a, r.department_b, r.order_dow): tuple(r[c] for c in COUNTS) for r in found}
    assert got.keys() == expected.keys() and len(found) == len(got)
    for key, exact in expected.items():
        assert all(abs(g - e) <= 0.05 * exact[2] for g, e in zip(got[key], exact, strict=True)), key


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_overlaps_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders, lines, products = (
        pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))
        for name in ("shop_orders", "order_products_prior", "products")
    )
    rows = (
        lines[["order_id", "product_id"]].dropna()
        .merge(orders[["order_id", "user_id", "order_dow"]].dropna(subset=["order_id", "user_id"]), on="order_id")
        .merge(products[["product_id", "department_id"]].dropna(), on="product_id")
    )
    customers = {}
    for dep, day, user in rows[["department_id", "order_dow", "user_id"]].drop_duplicates().itertuples(index=False):
        for d in (None, day):
            if d is None or pd.notna(d):
                customers.setdefault((int(dep), None if d is None else int(d)), set()).add(user)
    _assert_close(prepared.customer_overlap_cube(spark, data_dir).collect(), customers)


def test_summaries_grow_by_new_lines_alone(spark, tmp_path):
    """More customers than a summary keeps, delivered in two batches that overlap."""
    rng = random.Random(5)
    location = str(tmp_path / "customers")
    customers = {(dep, day): set() for dep in (1, 2, 3) for day in (None, 4)}
    products = spark.createDataFrame([(d, d) for d in (1, 2, 3)], "product_id long, department_id int")
    for start in (0, 30_000):
        orders = spark.range(start, start + 50_000).selectExpr("id as order_id", "id as user_id", "4 as order_dow")
        rows = [(n, rng.choice((1, 2, 2, 3))) for n in range(start, start + 50_000) for _ in range(2)]
        for user, dep in rows:
            customers[dep, None].add(user)
            customers[dep, 4].add(user)
        lines = spark.createDataFrame(pd.DataFrame(rows, columns=["order_id", "product_id"]))
        prepared.add_customer_summaries(overlap.customer_summaries(orders, lines, products), location)
    stored = tables.read_batches(spark, location, overlap.SUMMARY_SCHEMA)
    assert stored.count() == 6
    _assert_close(overlap.customer_overlaps(stored).collect(), customers)


def test_colocated_tables_join_without_a_shuffle(spark, sf_small, tmp_path):
    ex = Extracts(spark, sf_small)
    stored = prepared.store_colocated(
        {"orders": ex.orders, "order_lines": ex.prior_lines}, "order_id", str(tmp_path), buckets=6
    )
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = marts.lines_with_orders(stored["orders"], stored["order_lines"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Exchange" not in plan
        for mart in (marts.user_behavior, marts.reorder_features):
            found, expected = (
                normalised_rows(mart(*pair).drop("_ingestion_timestamp").collect())
                for pair in (stored.values(), (ex.orders, ex.prior_lines))
            )
            assert found == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
