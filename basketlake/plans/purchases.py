"""Jobs on customers' purchase histories: training rows, reorder intervals, experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators import conform, purchases
from basketlake.sources import tables
from basketlake.sources.extracts import Extracts


def order_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read training rows for models of a customer's next order."""
    ex = Extracts(spark, data_dir)
    lines = conform.order_lines_union(ex.prior_lines, ex.train_lines)
    folder = tables.new_run_folder(spark, "order-history")
    tables.write_table(purchases.orders_with_baskets(ex.orders, lines), f"{folder}/baskets")
    rows = tables.read_table(spark, f"{folder}/baskets")
    tables.write_table(purchases.history_features(rows), f"{folder}/features")
    return tables.read_table(spark, f"{folder}/features")


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of an experiment on basket size; customers with an odd id were treated."""
    customers = purchases.latest_baskets(order_history_features(spark, data_dir))
    return purchases.experiment_readout(customers, F.col("user_id") % 2 != 0)


def reorder_interval_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical orders and days between a customer's purchases of each product."""
    ex = Extracts(spark, data_dir)
    return purchases.reorder_intervals(ex.orders, ex.prior_lines)


def first_basket_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, whether customers who start with it place more later orders."""
    ex = Extracts(spark, data_dir)
    lines = conform.order_lines_union(ex.prior_lines, ex.train_lines)
    return purchases.first_basket_effect(ex.orders, lines, ex.products)
