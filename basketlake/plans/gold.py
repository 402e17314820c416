"""Mart jobs over a data folder: each reads the extracts and builds one gold mart.

The extracts stand in for the silver layer; their values are already typed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import conform, marts
from basketlake.sources.extracts import Extracts


def catalog_of(ex: Extracts) -> DataFrame:
    return conform.product_catalog(ex.products, ex.aisles, ex.departments)


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each customer shops: order timing, basket size and reorder habits."""
    ex = Extracts(spark, data_dir)
    return marts.user_behavior(ex.orders, ex.prior_lines)


def reorder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and product: how often, how early in the cart and how recently."""
    ex = Extracts(spark, data_dir)
    return marts.reorder_features(ex.orders, ex.prior_lines)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sold catalog product: line count, distinct orders, reorder rate, cart position."""
    ex = Extracts(spark, data_dir)
    return marts.product_performance(ex.prior_lines, catalog_of(ex))


def retention_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: number of prior orders and the frequency segment it falls in."""
    return marts.retention_segments(Extracts(spark, data_dir).orders)


def temporal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts per weekday code and hour over all three splits."""
    return marts.temporal_volume(Extracts(spark, data_dir).orders)


def marts_from(
    orders: DataFrame,
    prior_lines: DataFrame,
    catalog: DataFrame,
    run_timestamp=None,
    pairs: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The five marts keyed by their table names, in publishing order."""
    return {
        "user_behavior": marts.user_behavior(
            orders, prior_lines, run_timestamp=run_timestamp, pairs=pairs
        ),
        "reorder_features": marts.reorder_features(
            orders, prior_lines, run_timestamp=run_timestamp, pairs=pairs
        ),
        "product_performance": marts.product_performance(
            prior_lines, catalog, run_timestamp=run_timestamp
        ),
        "retention_segments": marts.retention_segments(orders, run_timestamp=run_timestamp),
        "temporal_volume": marts.temporal_volume(orders, run_timestamp=run_timestamp),
    }


@contextmanager
def shared_marts(
    orders: DataFrame, prior_lines: DataFrame, catalog: DataFrame, run_timestamp=None
) -> Iterator[dict[str, DataFrame]]:
    """The five marts for a block that writes them all.

    The first two come from one aggregate per customer and product. It is kept while
    the block runs, so that the prior lines are shuffled once, and released at its end,
    also after a failure.
    """
    pairs = marts.pair_aggregates(orders, prior_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield marts_from(orders, prior_lines, catalog, run_timestamp, pairs)
    finally:
        pairs.unpersist()


def extract_marts(ex: Extracts) -> dict[str, DataFrame]:
    """The five marts over the extracts of a data folder, each on its own."""
    return marts_from(ex.orders, ex.prior_lines, catalog_of(ex))
