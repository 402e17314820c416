"""Contracts of the silver tables and gold marts, as data.

Rule names are stable identifiers used in reports. Ranges are inclusive.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from basketlake.operators import marts
from basketlake.operators.conform import CATALOG_COLUMNS, LINE_COLUMNS
from basketlake.operators.quality import (
    KeyRule,
    RowRule,
    TableContract,
    any_null_rule,
    at_most_rule,
    below_rule,
    not_in_rule,
    null_rule,
    orphan_count,
    outside_rule,
    repeated_key_count,
)
from basketlake.functions import is_numeric_text
from basketlake.sources.contracts import ORDERS, SourceContract

ORDER_COLUMNS = ORDERS.columns
# Largest valid days-since-prior-order value.
MAX_DAYS_GAP = 30
ORDER_SPLITS = ("prior", "train", "test")
LINE_SPLITS = ("prior", "train")


def order_rules() -> list[RowRule]:
    return [
        any_null_rule(
            "required",
            ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day"],
        ),
        not_in_rule("eval_set_domain", "eval_set", ORDER_SPLITS),
        below_rule("order_number_min", "order_number", 1),
        outside_rule("order_dow_range", "order_dow", 0, 6),
        outside_rule("order_hour_range", "order_hour_of_day", 0, 23),
        outside_rule("days_since_prior_range", "days_since_prior_order", 0, MAX_DAYS_GAP),
        RowRule(
            "days_since_prior_null",
            lambda: F.col("days_since_prior_order").isNull() & (F.col("order_number") != 1),
        ),
    ]


def order_line_rules() -> list[RowRule]:
    return [
        any_null_rule("required", LINE_COLUMNS),
        below_rule("add_to_cart_min", "add_to_cart_order", 1),
        not_in_rule("reordered_domain", "reordered", (0, 1)),
    ]


def combined_line_rules() -> list[RowRule]:
    return [
        any_null_rule("required", [*LINE_COLUMNS, "source_set"]),
        below_rule("add_to_cart_min", "add_to_cart_order", 1),
        not_in_rule("reordered_domain", "reordered", (0, 1)),
        not_in_rule("source_set_domain", "source_set", LINE_SPLITS),
    ]


def catalog_rules() -> list[RowRule]:
    return [null_rule(c) for c in CATALOG_COLUMNS] + [
        below_rule(f"id_min_{c}", c, 1) for c in ("product_id", "aisle_id", "department_id")
    ]


def user_behavior_rules() -> list[RowRule]:
    return [null_rule(c) for c in marts.USER_BEHAVIOR_COLUMNS] + [
        at_most_rule("positive_total_orders", "total_orders", 0),
        at_most_rule("positive_total_products", "total_products", 0),
        at_most_rule("positive_unique_products", "unique_products", 0),
        at_most_rule("positive_avg_basket_size", "avg_basket_size", 0),
        outside_rule("range_reorder_rate", "reorder_rate", 0, 1),
        outside_rule("range_weekend_order_ratio", "weekend_order_ratio", 0, 1),
        outside_rule("range_avg_order_dow", "avg_order_dow", 0, 6),
        outside_rule("range_avg_order_hour", "avg_order_hour", 0, 23),
        outside_rule("range_avg_days_between_orders", "avg_days_between_orders", 0, MAX_DAYS_GAP),
    ]


def reorder_feature_rules() -> list[RowRule]:
    return [null_rule(c) for c in marts.REORDER_FEATURE_COLUMNS] + [
        at_most_rule("positive_times_ordered", "times_ordered", 0),
        at_most_rule("positive_avg_cart_position", "avg_cart_position", 0),
        at_most_rule("positive_last_order_number", "last_order_number", 0),
        below_rule("nonnegative_times_reordered", "times_reordered", 0),
        RowRule(
            "reordered_le_ordered", lambda: F.col("times_reordered") > F.col("times_ordered")
        ),
        outside_rule("range_reorder_ratio", "reorder_ratio", 0, 1),
    ]


def product_performance_rules() -> list[RowRule]:
    return [null_rule(c) for c in marts.PRODUCT_PERFORMANCE_COLUMNS] + [
        at_most_rule("positive_total_orders", "total_orders", 0),
        at_most_rule("positive_unique_orders", "unique_orders", 0),
        at_most_rule("positive_avg_cart_position", "avg_cart_position", 0),
        outside_rule("range_reorder_rate", "reorder_rate", 0, 1),
    ]


def retention_rules() -> list[RowRule]:
    return [null_rule(c) for c in marts.RETENTION_COLUMNS] + [
        at_most_rule("positive_total_orders", "total_orders", 0),
        not_in_rule(
            "segment_domain", "retention_segment", [s for s, _ in marts.RETENTION_SEGMENTS]
        ),
    ]


def temporal_rules() -> list[RowRule]:
    return [null_rule(c) for c in marts.TEMPORAL_COLUMNS] + [
        outside_rule("range_order_dow", "order_dow", 0, 6),
        outside_rule("range_order_hour_of_day", "order_hour_of_day", 0, 23),
        at_most_rule("positive_order_count", "order_count", 0),
    ]


def raw_contract(source: SourceContract) -> TableContract:
    """Bronze text of one source: numeric columns must hold plain decimal text."""

    def rules() -> list[RowRule]:
        return [
            RowRule(
                f"numeric_text_{c}",
                lambda c=c: F.col(c).isNotNull() & ~is_numeric_text(F.col(c)),
            )
            for c in source.numeric_columns
        ]

    return TableContract(source.table_name, source.columns, rules)


SILVER_ORDERS = TableContract("orders", ORDER_COLUMNS, order_rules)
SILVER_PRIOR_LINES = TableContract("order_products_prior", LINE_COLUMNS, order_line_rules)
SILVER_TRAIN_LINES = TableContract("order_products_train", LINE_COLUMNS, order_line_rules)
SILVER_COMBINED_LINES = TableContract(
    "order_products", (*LINE_COLUMNS, "source_set"), combined_line_rules
)
SILVER_CATALOG = TableContract("product_catalog", CATALOG_COLUMNS, catalog_rules)

# Publishing the orders extract also requires a unique order_id.
ORDERS_FOR_PUBLISH = TableContract(
    "orders", ORDER_COLUMNS, order_rules, (KeyRule("unique_order_id", ("order_id",)),)
)

GOLD_CONTRACTS = {
    "user_behavior": TableContract(
        "user_behavior",
        marts.USER_BEHAVIOR_COLUMNS,
        user_behavior_rules,
        (KeyRule("unique_user_id", ("user_id",)),),
    ),
    "reorder_features": TableContract(
        "reorder_features",
        marts.REORDER_FEATURE_COLUMNS,
        reorder_feature_rules,
        (KeyRule("unique_user_product", ("user_id", "product_id")),),
    ),
    "product_performance": TableContract(
        "product_performance",
        marts.PRODUCT_PERFORMANCE_COLUMNS,
        product_performance_rules,
        (KeyRule("unique_product_id", ("product_id",)),),
    ),
    "retention_segments": TableContract(
        "retention_segments",
        marts.RETENTION_COLUMNS,
        retention_rules,
        (KeyRule("unique_user_id", ("user_id",)),),
    ),
    "temporal_volume": TableContract(
        "temporal_volume",
        marts.TEMPORAL_COLUMNS,
        temporal_rules,
        (KeyRule("unique_bucket", ("order_dow", "order_hour_of_day")),),
    ),
}


def relationship_audit(orders, order_lines, catalog):
    """Key uniqueness and foreign keys across orders, combined lines and the catalog.

    Violations are repeated key values for the three keys and orphan line rows
    (NULL keys included) for the two foreign keys. Inputs may be staged tables read
    back from storage, so the audit sees exactly what would be published.
    """
    return (
        repeated_key_count(orders, ["order_id"], "unique_order_id")
        .unionByName(repeated_key_count(catalog, ["product_id"], "unique_product_id"))
        .unionByName(
            repeated_key_count(
                order_lines, ["order_id", "product_id", "source_set"], "unique_line_key"
            )
        )
        .unionByName(orphan_count(order_lines, orders, ["order_id"], "lines_orders_fk"))
        .unionByName(orphan_count(order_lines, catalog, ["product_id"], "lines_catalog_fk"))
    )
