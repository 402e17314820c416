"""Each rule of each table contract fires on a row written for it, and on no valid row."""

from __future__ import annotations

import pytest

from basketlake.operators import conform, quality
from basketlake.operators import table_contracts as tc
from basketlake.plans import analytics

NAN = float("nan")
LINE = "order_id long, product_id long, add_to_cart_order int, reordered int"

# Per contract: its schema, a valid row, and one change for each rule other than the NULL
# rules of single columns, which are tested for every column. All rows are made up.
CASES = {
    "order_products_prior": (
        tc.SILVER_PRIOR_LINES,
        LINE,
        (1, 2, 1, 0),
        {
            "add_to_cart_min": {"add_to_cart_order": 0},
            "reordered_domain": {"reordered": 2},
        },
    ),
    "order_products": (
        tc.SILVER_COMBINED_LINES,
        f"{LINE}, source_set string",
        (1, 2, 1, 1, "train"),
        {
            "add_to_cart_min": {"add_to_cart_order": -1},
            "reordered_domain": {"reordered": -1},
            "source_set_domain": {"source_set": "test"},
        },
    ),
    "product_catalog": (
        tc.SILVER_CATALOG,
        "product_id long, product_name string, aisle_id long, aisle string, department_id int, department string",
        (1, "Oats", 2, "cereal", 3, "breakfast"),
        {
            "id_min_product_id": {"product_id": 0},
            "id_min_aisle_id": {"aisle_id": 0},
            "id_min_department_id": {"department_id": 0},
        },
    ),
    "user_behavior": (
        tc.GOLD_CONTRACTS["user_behavior"],
        "user_id long, total_orders long, total_products long, unique_products long, reorder_rate double, "
        "avg_days_between_orders double, avg_order_dow double, avg_order_hour double, "
        "weekend_order_ratio double, avg_basket_size double",
        (1, 2, 6, 4, 0.5, 30.0, 6.0, 23.0, 1.0, 3.0),
        {
            "positive_total_orders": {"total_orders": 0},
            "positive_total_products": {"total_products": 0},
            "positive_unique_products": {"unique_products": 0},
            "positive_avg_basket_size": {"avg_basket_size": 0.0},
            "range_reorder_rate": {"reorder_rate": 1.01},
            "range_weekend_order_ratio": {"weekend_order_ratio": -0.01},
            "range_avg_order_dow": {"avg_order_dow": 6.5},
            "range_avg_order_hour": {"avg_order_hour": NAN},
            "range_avg_days_between_orders": {"avg_days_between_orders": 30.5},
        },
    ),
    "reorder_features": (
        tc.GOLD_CONTRACTS["reorder_features"],
        "user_id long, product_id long, times_ordered long, times_reordered long, "
        "avg_cart_position double, last_order_number int, reorder_ratio double",
        (1, 2, 3, 3, 1.0, 5, 1.0),
        {
            "positive_times_ordered": {"times_ordered": 0, "times_reordered": 0},
            "positive_avg_cart_position": {"avg_cart_position": 0.0},
            "positive_last_order_number": {"last_order_number": 0},
            "nonnegative_times_reordered": {"times_reordered": -1},
            "reordered_le_ordered": {"times_reordered": 4},
            "range_reorder_ratio": {"reorder_ratio": 1.5},
        },
    ),
    "product_performance": (
        tc.GOLD_CONTRACTS["product_performance"],
        "product_id long, product_name string, aisle_id long, aisle string, department_id int, "
        "department string, total_orders long, unique_orders long, reorder_rate double, avg_cart_position double",
        (1, "Oats", 2, "cereal", 3, "breakfast", 9, 8, 0.0, 2.5),
        {
            "positive_total_orders": {"total_orders": 0},
            "positive_unique_orders": {"unique_orders": 0},
            "positive_avg_cart_position": {"avg_cart_position": -1.0},
            "range_reorder_rate": {"reorder_rate": NAN},
        },
    ),
    "retention_segments": (
        tc.GOLD_CONTRACTS["retention_segments"],
        "user_id long, total_orders long, retention_segment string",
        (1, 1, "light_repeat"),
        {
            "positive_total_orders": {"total_orders": 0},
            "segment_domain": {"retention_segment": "Light_repeat"},
        },
    ),
    "temporal_volume": (
        tc.GOLD_CONTRACTS["temporal_volume"],
        "order_dow int, order_hour_of_day int, order_count long",
        (0, 23, 1),
        {
            "range_order_dow": {"order_dow": -1},
            "range_order_hour_of_day": {"order_hour_of_day": 24},
            "positive_order_count": {"order_count": 0},
        },
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_each_rule_fires_on_its_row_alone(spark, name):
    contract, schema, valid, changes = CASES[name]
    names = [part.split()[0] for part in schema.split(", ")]
    rules = {rule.name for rule in contract.row_rules()}
    row = dict(zip(names, valid, strict=True))
    rows, expected = [("valid", *valid)], {"valid": []}
    for rule, change in changes.items():
        rows.append((rule, *(row | change).values()))
        expected[rule] = [rule]
    for column in names:
        rows.append((f"no {column}", *(row | {column: None}).values()))
        expected[f"no {column}"] = ["required" if "required" in rules else f"null_{column}"]
    assert {rule for fired in expected.values() for rule in fired} == rules
    assert contract.columns == tuple(names)
    table = spark.createDataFrame(rows, f"case string, {schema}")
    fired = table.select("case", quality.broken_rule_names(contract.row_rules()).alias("rules"))
    assert {r["case"]: r["rules"] for r in fired.collect()} == expected


@pytest.mark.parametrize("name", sorted(tc.GOLD_CONTRACTS))
def test_marts_hold_each_key_once(spark, name):
    contract, schema, valid, _ = CASES[name]
    report = quality.evaluate(spark.createDataFrame([valid, valid], schema), contract)
    assert {r.rule: r.violations for r in report.where("violations > 0").collect()} == {
        contract.key_rules[0].name: 1
    }


def test_relationships_between_silver_tables(spark):
    """Order 1 and product 7 are listed twice; one line repeats; orphans and NULL keys count."""
    orders = spark.createDataFrame([(1,), (1,), (2,)], "order_id long")
    catalog = spark.createDataFrame([(7,), (7,), (7,), (8,)], "product_id long")
    lines = spark.createDataFrame(
        [
            (1, 7, "prior"),
            (1, 7, "prior"),
            (1, 7, "train"),
            (2, 9, "prior"),
            (3, 8, "prior"),
            (3, 9, "prior"),
            (None, 8, "prior"),
            (2, None, "prior"),
        ],
        "order_id long, product_id long, source_set string",
    )
    report = {r.rule: r.violations for r in tc.relationship_audit(orders, lines, catalog).collect()}
    assert report == {
        "unique_order_id": 1,
        "unique_product_id": 1,
        "unique_line_key": 1,
        "lines_orders_fk": 3,
        "lines_catalog_fk": 3,
    }


def test_column_contract_sees_names_order_and_case(spark):
    expected = ("user_id", "total_orders")
    for schema, matches in (
        ("user_id long, total_orders long", True),
        ("user_id string, total_orders double", True),
        ("total_orders long, user_id long", False),
        ("user_id long, Total_orders long", False),
        ("user_id long", False),
        ("user_id long, total_orders long, extra long", False),
    ):
        table = spark.createDataFrame([], schema)
        assert quality.column_check("t", table, expected)["matches"] is matches
        if matches:
            quality.require_columns(table, expected, "t")
        else:
            with pytest.raises(quality.DataQualityError):
                quality.require_columns(table, expected, "t")


def test_required_columns_count_missing_values_only(spark):
    table = spark.createDataFrame([(None, NAN), (None, None), (3, 1.0)], "a int, b double")
    assert {r.column_name: r.nulls for r in quality.null_counts(table, ["a", "b"]).collect()} == {"a": 2, "b": 1}
    assert {r.nulls for r in quality.null_counts(table.limit(0), ["a", "b"]).collect()} == {0}


def test_split_counts_list_both_splits(spark):
    lines = spark.createDataFrame([(1, 2, 1, 0)] * 3, LINE)
    counts = conform.split_counts(conform.order_lines_union(lines, lines.limit(0)))
    assert {r.source_set: r.rows for r in counts.collect()} == {"prior": 3, "train": 0}


def test_profile_counts_values(spark):
    rows = [("a", NAN), ("A", NAN), ("a ", None), (None, 0.0), ("a", 1.0), ("a", 1.0)]
    profile = analytics.profile_table("t", spark.createDataFrame(rows, "name string, value double"))
    assert sorted(map(tuple, profile.collect())) == [("t", "name", 6, 1, 3), ("t", "value", 6, 1, 3)]


def test_preview_shows_the_first_products_and_counts_all(spark, tmp_path):
    """Product 2 has two aisle names, so it has two rows."""
    tables = {
        "products": (
            [(n, f"product {n}", 5 if n == 2 else 6, 1) for n in range(9, 0, -1)],
            "product_id long, product_name string, aisle_id long, department_id int",
        ),
        "aisles": ([(5, "tea"), (5, "coffee"), (6, "rice")], "aisle_id long, aisle string"),
        "departments": ([(1, "pantry")], "department_id int, department string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    preview = analytics.table_preview(spark, str(tmp_path)).collect()
    assert [(r.product_id, r.aisle, r.total_rows) for r in preview] == [
        (1, "rice", 10),
        (2, "coffee", 10),
        (2, "tea", 10),
        (3, "rice", 10),
        (4, "rice", 10),
    ]
