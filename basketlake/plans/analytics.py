"""Analysis jobs over a data folder: customer, basket, catalog and sequence reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators import analytics, conform
from basketlake.sources.extracts import Extracts

PROFILED_TABLES = (
    "shop_orders",
    "order_products_prior",
    "order_products_train",
    "products",
    "aisles",
    "departments",
    "landing_lines",
)


def user_department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each customer's prior lines that falls in each department."""
    ex = Extracts(spark, data_dir)
    return analytics.user_department_share(ex.orders, ex.prior_lines, ex.products)


def user_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each customer's first order, for every order, from the gaps."""
    return analytics.user_order_timeline(Extracts(spark, data_dir).orders)


def days_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each days-since-prior-order value occurs, missing and invalid included."""
    return analytics.days_gap_distribution(Extracts(spark, data_dir).orders)


def product_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose names match after normalising white space and case."""
    return analytics.product_name_duplicates(Extracts(spark, data_dir).products)


def department_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines per department, weekday code and hour."""
    ex = Extracts(spark, data_dir)
    return analytics.department_hour_volume(
        ex.orders, ex.prior_lines, ex.products, ex.departments
    )


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior line counts and reorder rate from product up to the grand total."""
    ex = Extracts(spark, data_dir)
    return analytics.catalog_rollup(ex.prior_lines, ex.products)


def top_products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most bought products of each department."""
    ex = Extracts(spark, data_dir)
    return analytics.top_products_per_department(ex.prior_lines, ex.products)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many prior orders have each basket size."""
    return analytics.basket_size_distribution(Extracts(spark, data_dir).prior_lines)


def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate for each add-to-cart position."""
    return analytics.reorder_rate_by_cart_position(Extracts(spark, data_dir).prior_lines)


def reorder_flag_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose supplied reorder flag disagrees with the customer's history."""
    ex = Extracts(spark, data_dir)
    lines = conform.order_lines_union(ex.prior_lines, ex.train_lines)
    return analytics.reorder_flag_recompute(ex.orders, lines)


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with repeated or missing order numbers or misplaced first-order gaps."""
    return analytics.order_sequence_audit(Extracts(spark, data_dir).orders)


def split_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose split disagrees with their order's eval_set."""
    ex = Extracts(spark, data_dir)
    lines = conform.order_lines_union(ex.prior_lines, ex.train_lines)
    return analytics.split_consistency_check(ex.orders, lines)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values per column, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.count_distinct(F.col(c)).alias(f"d{i}"),
        ]
    counts = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"d{i}").cast("bigint").alias("distinct_values"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(
        F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"), F.inline(cells)
    ).select("table_name", "column_name", "rows", "nulls", "distinct_values")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, NULL count and exact distinct count per column of all seven extracts."""
    ex = Extracts(spark, data_dir)
    out = None
    for name in PROFILED_TABLES:
        prof = profile_table(name, ex.table(name))
        out = prof if out is None else out.unionByName(prof)
    return out


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five catalog rows with the smallest product id, with the catalog's row count.

    The row count is a scalar subquery, so the preview stays one lazy plan and only
    the top five rows and one number reach the driver.
    """
    ex = Extracts(spark, data_dir)
    catalog = conform.product_catalog(ex.products, ex.aisles, ex.departments).select(
        *conform.CATALOG_COLUMNS
    )
    total = catalog.select(F.count(F.lit(1))).scalar()
    first = catalog.orderBy(F.asc("product_id"), F.asc_nulls_first("aisle")).limit(5)
    return first.select(*conform.CATALOG_COLUMNS, total.cast("bigint").alias("total_rows"))


def customer_gap_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regular each customer's gaps between orders are (mean, spread, variation)."""
    return analytics.customer_gap_regularity(Extracts(spark, data_dir).orders)


def aisle_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and aisle: share of the customer's lines and lift over all customers."""
    ex = Extracts(spark, data_dir)
    return analytics.aisle_affinity(ex.orders, ex.prior_lines, ex.products)
