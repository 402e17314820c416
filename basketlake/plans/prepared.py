"""Jobs that store data in a form that spares later jobs the work."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import conform, marts, overlap
from basketlake.sources import tables
from basketlake.sources.extracts import Extracts


def add_customer_summaries(summaries: DataFrame, location: str) -> None:
    """Append the summaries of new order lines to those stored before."""
    tables.commit(summaries.sparkSession, tables.write_candidate(summaries, location))


def customer_overlap_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customer summaries per department and weekday; estimate all overlaps from them."""
    ex = Extracts(spark, data_dir)
    location = f"{tables.new_run_folder(spark, 'overlaps')}/customers"
    add_customer_summaries(
        overlap.customer_summaries(ex.orders, ex.prior_lines, ex.products), location
    )
    stored = tables.read_batches(spark, location, overlap.SUMMARY_SCHEMA)
    return overlap.customer_overlaps(stored)


def store_colocated(
    frames: dict[str, DataFrame], key: str, folder: str, buckets: int | None = None
) -> dict[str, DataFrame]:
    """Store tables in equally many parts by the hash of ``key``, each part sorted by it.

    Joins and groupings of the returned tables on ``key`` read matching parts side by side
    and shuffle nothing. ``buckets`` should give parts of a few hundred megabytes; without
    it, the session's number of shuffle partitions is used. The tables are registered in
    the session's catalog, as only a catalog entry tells Spark how files are laid out.
    """
    stored = {}
    for name, df in frames.items():
        spark = df.sparkSession
        parts = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        entry = f"{name}_{uuid.uuid4().hex[:12]}"
        writer = df.repartition(parts, key).write.bucketBy(parts, key).sortBy(key)
        writer.option("path", f"{folder}/{name}").saveAsTable(entry)
        stored[name] = spark.table(entry)
    return stored


def colocated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store orders and all order lines in matching parts and join them in place.

    Returns every line that has an order, with the order's customer, number and time.
    """
    ex = Extracts(spark, data_dir)
    stored = store_colocated(
        {"orders": ex.orders, "order_lines": conform.order_lines_union(ex.prior_lines, ex.train_lines)},
        "order_id",
        tables.new_run_folder(spark, "colocated"),
    )
    return marts.lines_with_orders(stored["orders"], stored["order_lines"])
