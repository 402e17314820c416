"""Quality-check jobs over a data folder: rule reports and violating rows.

Each report has one row per rule, so callers can gate a publish on it or store it
as a run log. Row rules of a table are always evaluated in a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators import conform, quality
from basketlake.operators import table_contracts as tc
from basketlake.plans.gold import catalog_of, extract_marts
from basketlake.sources.extracts import EXTRACT_CONTRACTS, ORDERS_TABLE, Extracts


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row breaking a silver order rule, once per broken rule."""
    orders = Extracts(spark, data_dir).orders
    return quality.violating_rows(orders, tc.order_rules(), tc.ORDER_COLUMNS)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on two or more rows, with their row count and distinct versions.

    Rows are first counted per distinct row, then per order id: two partially
    aggregated shuffles, so a hot key never lands whole in one task.
    """
    orders = Extracts(spark, data_dir).orders
    per_version = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("order_id")
        .agg(F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("count") > 1)
    )


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined order lines whose order or product does not exist, per missing parent."""
    ex = Extracts(spark, data_dir)
    lines = conform.order_lines_union(ex.prior_lines, ex.train_lines)
    cols = lines.columns
    no_order = quality.orphan_rows(lines, ex.orders, ["order_id"]).select(
        F.lit("orders").alias("parent"), *cols
    )
    no_product = quality.orphan_rows(lines, ex.products, ["product_id"]).select(
        F.lit("products").alias("parent"), *cols
    )
    return no_order.unionByName(no_product)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract's column names, order and case against its source contract."""
    ex = Extracts(spark, data_dir)
    rows = [
        quality.column_check(name, ex.table(name), contract.columns)
        for name, contract in EXTRACT_CONTRACTS.items()
    ]
    return spark.createDataFrame(rows, "table_name string, actual string, matches boolean")


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required columns of every extract (one scan per table)."""
    ex = Extracts(spark, data_dir)
    reports = []
    for name, contract in EXTRACT_CONTRACTS.items():
        required = [
            c
            for c in contract.columns
            if not (name == ORDERS_TABLE and c == "days_since_prior_order")
        ]
        counts = quality.null_counts(ex.table(name), required)
        reports.append(counts.select(F.lit(name).alias("table_name"), "column_name", "nulls"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def contract_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the silver orders rules."""
    return quality.evaluate(Extracts(spark, data_dir).orders, tc.SILVER_ORDERS)


def contract_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the order-line rules, per split table."""
    ex = Extracts(spark, data_dir)
    prior = quality.with_table_name(
        quality.evaluate(ex.prior_lines, tc.SILVER_PRIOR_LINES), "order_products_prior"
    )
    train = quality.with_table_name(
        quality.evaluate(ex.train_lines, tc.SILVER_TRAIN_LINES), "order_products_train"
    )
    return prior.unionByName(train)


def contract_combined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the combined order-line rules."""
    ex = Extracts(spark, data_dir)
    lines = conform.order_lines_union(ex.prior_lines, ex.train_lines)
    return quality.evaluate(lines, tc.SILVER_COMBINED_LINES)


def contract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the catalog rules (NULL names reveal failed lookups)."""
    return quality.evaluate(catalog_of(Extracts(spark, data_dir)), tc.SILVER_CATALOG)


def _mart_contract(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    built = extract_marts(Extracts(spark, data_dir))[mart]
    return quality.evaluate(built, tc.GOLD_CONTRACTS[mart])


def contract_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the customer-behaviour mart rules."""
    return _mart_contract(spark, data_dir, "user_behavior")


def contract_reorder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the reorder-features mart rules."""
    return _mart_contract(spark, data_dir, "reorder_features")


def contract_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the product-performance mart rules."""
    return _mart_contract(spark, data_dir, "product_performance")


def contract_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the retention-segment mart rules."""
    return _mart_contract(spark, data_dir, "retention_segments")


def contract_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the weekday-hour volume mart rules."""
    return _mart_contract(spark, data_dir, "temporal_volume")


def audit_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness and foreign keys across orders, combined lines and the catalog."""
    ex = Extracts(spark, data_dir)
    lines = conform.order_lines_union(ex.prior_lines, ex.train_lines)
    return tc.relationship_audit(ex.orders, lines, catalog_of(ex))
