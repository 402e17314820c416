"""Conforming jobs over a data folder: the line union, split counts and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import conform
from basketlake.sources import tables
from basketlake.sources.extracts import Extracts


def order_lines_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior and train lines in one table tagged with their split, every row kept."""
    ex = Extracts(spark, data_dir)
    return conform.order_lines_union(ex.prior_lines, ex.train_lines)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined order-line rows per split."""
    ex = Extracts(spark, data_dir)
    return conform.split_counts(conform.order_lines_union(ex.prior_lines, ex.train_lines))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension with aisle and department names looked up."""
    ex = Extracts(spark, data_dir)
    return conform.product_catalog(ex.products, ex.aisles, ex.departments)


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read the warehouse's fact table: every order line with all its attributes."""
    ex = Extracts(spark, data_dir)
    lines = conform.order_lines_union(ex.prior_lines, ex.train_lines)
    facts = conform.order_line_facts(lines, ex.orders, ex.products, ex.aisles, ex.departments)
    location = f"{tables.new_run_folder(spark, 'facts')}/order_lines"
    tables.write_table(facts, location)
    return tables.read_table(spark, location)
