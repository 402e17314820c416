"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from basketlake.operators import purchases
from basketlake.plans import analytics, checks, gold, mining, silver
from basketlake.sources.extracts import Extracts

LAZY_JOBS = {
    "user_behavior": gold.user_behavior,
    "reorder_features": gold.reorder_features,
    "product_performance": gold.product_performance,
    "retention_segments": gold.retention_segments,
    "temporal_volume": gold.temporal_volume,
    "order_lines_union": silver.order_lines_union,
    "product_catalog": silver.product_catalog,
    "check_row_rules": checks.check_row_rules,
    "check_orphan_keys": checks.check_orphan_keys,
    "contract_orders": checks.contract_orders,
    "audit_relationships": checks.audit_relationships,
    "user_department_share": analytics.user_department_share,
    "department_hour_volume": analytics.department_hour_volume,
    "catalog_rollup": analytics.catalog_rollup,
    "top_products_per_department": analytics.top_products_per_department,
    "reorder_flag_recompute": analytics.reorder_flag_recompute,
    "order_sequence_audit": analytics.order_sequence_audit,
    "split_consistency_check": analytics.split_consistency_check,
    "table_profile": analytics.table_profile,
    "approx_unique_products_per_user": mining.approx_unique_products_per_user,
    "approx_column_cardinality": mining.approx_column_cardinality,
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_rows_or_cartesian_products(spark, sf_small, name):
    plan = _plan(LAZY_JOBS[name](spark, sf_small))
    assert not [op for op in FORBIDDEN if op in plan]


def test_mart_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(gold.retention_segments(spark, sf_small))
    assert "ReadSchema: struct<user_id:bigint,eval_set:string>" in plan or (
        "user_id" in plan and "order_hour_of_day" not in plan
    )


def test_split_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(gold.retention_segments(spark, sf_small))
    assert "PushedFilters: [IsNotNull(eval_set), EqualTo(eval_set,prior)]" in plan


def _moves(plan: str) -> int:
    return plan.count("- Exchange ")


def test_reorder_flags_read_lines_once(spark, sf_small):
    plan = _plan(analytics.reorder_flag_recompute(spark, sf_small))
    assert plan.count("order_products_prior.parquet") == 1


def test_orders_per_department_and_hour_need_no_distinct_count(spark, sf_small):
    assert "distinct" not in _plan(analytics.department_hour_volume(spark, sf_small))


def test_orphans_are_found_from_one_row_per_key(spark, sf_small):
    assert "LeftSemi" in _plan(checks.check_orphan_keys(spark, sf_small))


@pytest.mark.parametrize("mart", ["reorder_features", "user_behavior"])
def test_lines_are_moved_to_their_pair_without_partial_sums(spark, sf_small, mart):
    plan = _plan(LAZY_JOBS[mart](spark, sf_small))
    assert "REPARTITION_BY_NUM" in plan


def test_mart_rules_are_counted_in_one_pass(spark, sf_small):
    plan = _plan(checks.contract_reorder_features(spark, sf_small))
    assert plan.count("order_products_prior.parquet") == 1


def test_baskets_are_paired_in_tasks_that_grow_in_number(spark, sf_small):
    assert "REPARTITION_BY_NUM" in _plan(mining.association_rules(spark, sf_small))


def test_first_orders_are_found_in_tasks_that_grow_in_number(spark, sf_small):
    ex = Extracts(spark, sf_small)
    plan = _plan(purchases.first_basket_effect(ex.orders, ex.prior_lines, ex.products))
    assert "REPARTITION_BY_NUM" in plan


def test_history_features_need_only_stored_baskets(spark, sf_small, tmp_path):
    ex = Extracts(spark, sf_small)
    purchases.orders_with_baskets(ex.orders, ex.prior_lines).write.parquet(f"{tmp_path}/baskets")
    features = purchases.history_features(spark.read.parquet(f"{tmp_path}/baskets"))
    assert "order_products_prior" not in _plan(features)
    direct = purchases.order_history_features(ex.orders, ex.prior_lines)
    assert features.exceptAll(direct).isEmpty() and features.count() == direct.count()


def test_purchase_histories_read_lines_once(spark, sf_small):
    ex = Extracts(spark, sf_small)
    rows = purchases.order_history_features(ex.orders, ex.prior_lines).select("order_id", "basket_size", "new_products")
    plan = _plan(rows)
    assert plan.count("order_products_prior.parquet") == 1


def test_consistent_orders_move_once(spark, sf_small):
    orders = purchases.consistent_orders(Extracts(spark, sf_small).orders, parts=2)
    assert _moves(_plan(orders)) == 1
