"""Basket-mining and approximate-aggregate jobs over a data folder (prior lines only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.parts import parts_for
from basketlake.operators import analytics, approx, baskets, marts
from basketlake.sources.extracts import (
    ORDERS_TABLE,
    PRIOR_LINES_TABLE,
    TRAIN_LINES_TABLE,
    Extracts,
)


def product_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together in at least 20 prior baskets."""
    lines = Extracts(spark, data_dir).prior_lines
    return baskets.pair_counts(baskets.baskets(lines), parts=parts_for(lines))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-to-product rules with support, confidence and lift."""
    lines = Extracts(spark, data_dir).prior_lines
    return baskets.association_rules(baskets.baskets(lines), parts=parts_for(lines))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product set found together in at least one percent of prior baskets."""
    items = baskets.baskets(Extracts(spark, data_dir).prior_lines)
    return baskets.frequent_itemsets(items)


def product_copurchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of the frequent co-purchase graph, hot product left out."""
    lines = Extracts(spark, data_dir).prior_lines
    return baskets.copurchase_communities(baskets.baskets(lines), parts=parts_for(lines))


def approx_unique_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct prior products per customer of the behaviour mart."""
    ex = Extracts(spark, data_dir)
    joined = marts.lines_with_orders(ex.orders, ex.prior_lines)
    return approx.approx_distinct_per_key(
        joined.where(F.col("user_id").isNotNull()),
        "user_id",
        "product_id",
        alias="approx_unique_products",
    )


def basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of prior basket size."""
    sizes = analytics.basket_sizes(Extracts(spark, data_dir).prior_lines)
    return approx.approx_quantiles(sizes, "basket_size")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in at least one percent of prior lines, found with bounded memory."""
    lines = Extracts(spark, data_dir).prior_lines
    top = approx.heavy_hitters(lines, "product_id", 0.01)
    return top.select("product_id", F.col("lines").alias("est_lines"), "share")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column of the three large extracts."""
    ex = Extracts(spark, data_dir)
    out = None
    for name in (ORDERS_TABLE, PRIOR_LINES_TABLE, TRAIN_LINES_TABLE):
        part = approx.approx_column_cardinality(name, ex.table(name))
        out = part if out is None else out.unionByName(part)
    return out
