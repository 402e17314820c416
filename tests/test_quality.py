"""Quality rules: one violating row per rule, NULL semantics, one scan per table."""

from __future__ import annotations

import pytest

from basketlake.operators import quality
from basketlake.operators import table_contracts as tc

ORDER_SCHEMA = (
    "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
    "order_hour_of_day int, days_since_prior_order double"
)
# A made-up valid order row; each case below breaks exactly one rule.
VALID_ORDER = (1, 10, "prior", 2, 3, 10, 7.0)
ORDER_CASES = {
    "required": {"user_id": None},
    "eval_set_domain": {"eval_set": "Prior"},
    "order_number_min": {"order_number": 0},
    "order_dow_range": {"order_dow": 7},
    "order_hour_range": {"order_hour_of_day": 24},
    "days_since_prior_range": {"days_since_prior_order": 31.0},
    "days_since_prior_null": {"days_since_prior_order": None},
}
COLUMNS = [c.split()[0] for c in ORDER_SCHEMA.split(", ")]


def _order(**changes):
    row = dict(zip(COLUMNS, VALID_ORDER))
    row.update(changes)
    return tuple(row[c] for c in COLUMNS)


def _report(spark, rows, contract):
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    return {r.rule: r.violations for r in quality.evaluate(df, contract).collect()}


def test_valid_order_breaks_nothing(spark):
    assert set(_report(spark, [VALID_ORDER], tc.SILVER_ORDERS).values()) == {0}


@pytest.mark.parametrize("rule", sorted(ORDER_CASES))
def test_each_order_rule_fires_alone(spark, rule):
    report = _report(spark, [VALID_ORDER, _order(**ORDER_CASES[rule])], tc.SILVER_ORDERS)
    assert {k: v for k, v in report.items() if v} == {rule: 1}


def test_nan_gap_is_out_of_range_and_null_predicates_pass(spark):
    rows = [_order(days_since_prior_order=float("nan")), _order(order_dow=None, order_number=None)]
    report = _report(spark, rows, tc.SILVER_ORDERS)
    assert report["days_since_prior_range"] == 1
    assert report["required"] == 1 and report["order_dow_range"] == 0
    assert report["order_number_min"] == 0 and report["days_since_prior_null"] == 0


def test_first_order_may_lack_a_gap(spark):
    report = _report(spark, [_order(order_number=1, days_since_prior_order=None)], tc.SILVER_ORDERS)
    assert set(report.values()) == {0}


def test_key_rule_counts_repeated_values(spark):
    rows = [VALID_ORDER, VALID_ORDER, _order(order_id=2), _order(order_id=None), _order(order_id=None)]
    report = _report(spark, rows, tc.ORDERS_FOR_PUBLISH)
    assert report["unique_order_id"] == 2


def test_enforce_lists_every_failed_rule_with_samples(spark):
    df = spark.createDataFrame(
        [VALID_ORDER, _order(order_dow=9), _order(order_hour_of_day=30), VALID_ORDER], ORDER_SCHEMA
    )
    with pytest.raises(quality.DataQualityError) as err:
        quality.enforce(df, tc.ORDERS_FOR_PUBLISH)
    failed = dict(err.value.failures)
    assert failed == {"order_dow_range": 1, "order_hour_range": 1, "unique_order_id": 1}
    assert err.value.samples["order_dow_range"][0]["order_dow"] == 9
    quality.enforce(spark.createDataFrame([VALID_ORDER], ORDER_SCHEMA), tc.ORDERS_FOR_PUBLISH)


def test_orphans_include_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "order_id long")
    parent = spark.createDataFrame([(1,), (1,)], "order_id long")
    got = sorted((r.order_id is None, r.order_id) for r in quality.orphan_rows(child, parent, ["order_id"]).collect())
    assert got == [(False, 2), (True, None)]


def test_violating_rows_repeat_per_rule(spark):
    df = spark.createDataFrame([_order(order_dow=9, order_hour_of_day=30)] * 2, ORDER_SCHEMA)
    got = sorted(r.rule for r in quality.violating_rows(df, tc.order_rules(), COLUMNS).collect())
    assert got == ["order_dow_range", "order_dow_range", "order_hour_range", "order_hour_range"]


def test_row_rules_take_one_scan(spark, tmp_path):
    path = str(tmp_path / "orders")
    spark.createDataFrame([VALID_ORDER], ORDER_SCHEMA).write.parquet(path)
    df = spark.read.parquet(path)
    plan = quality.row_rule_counts(df, tc.order_rules())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "contract,row,rule",
    [
        (tc.GOLD_CONTRACTS["retention_segments"], (1, 3, "sometimes"), "segment_domain"),
        (tc.GOLD_CONTRACTS["retention_segments"], (1, 0, "light_repeat"), "positive_total_orders"),
        (tc.GOLD_CONTRACTS["temporal_volume"], (7, 3, 5), "range_order_dow"),
        (tc.GOLD_CONTRACTS["temporal_volume"], (1, 3, 0), "positive_order_count"),
    ],
)
def test_gold_rules_fire(spark, contract, row, rule):
    schema = {
        "retention_segments": "user_id long, total_orders long, retention_segment string",
        "temporal_volume": "order_dow int, order_hour_of_day int, order_count long",
    }[contract.table_name]
    df = spark.createDataFrame([row], schema)
    report = {r.rule: r.violations for r in quality.evaluate(df, contract).collect()}
    assert {k: v for k, v in report.items() if v} == {rule: 1}
