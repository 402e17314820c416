"""The five gold marts: customer behaviour, reorder features, product performance,
retention segments and weekday-hour order volume.

Each mart is a pure function of DataFrames. Only prior lines feed features, so the
train split can later serve as labels without leaking into them. Every mart ends
with an ``_ingestion_timestamp`` holding the build time (injectable for tests).

Scale notes: the order-to-line join is the only large join. It shuffles both sides on
``order_id``, a key with about six lines per order, so no task sees a hot key; the
hot product only matters for grouping by ``product_id``, where partial aggregation
collapses it map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.parts import parts_for

# Retention segment labels and the smallest prior-order count of each segment.
RETENTION_SEGMENTS: tuple[tuple[str, int], ...] = (
    ("one_and_done", 1),
    ("light_repeat", 2),
    ("regular", 5),
    ("power_user", 12),
)
# Weekday codes counted as weekend in customer behaviour.
WEEKEND_CODES: tuple[int, ...] = (0, 1)
# The three order splits.
ORDER_SPLITS: tuple[str, ...] = ("prior", "train", "test")

USER_BEHAVIOR_COLUMNS = (
    "user_id",
    "total_orders",
    "total_products",
    "unique_products",
    "reorder_rate",
    "avg_days_between_orders",
    "avg_order_dow",
    "avg_order_hour",
    "weekend_order_ratio",
    "avg_basket_size",
)
REORDER_FEATURE_COLUMNS = (
    "user_id",
    "product_id",
    "times_ordered",
    "times_reordered",
    "avg_cart_position",
    "last_order_number",
    "reorder_ratio",
)
PRODUCT_PERFORMANCE_COLUMNS = (
    "product_id",
    "product_name",
    "aisle_id",
    "aisle",
    "department_id",
    "department",
    "total_orders",
    "unique_orders",
    "reorder_rate",
    "avg_cart_position",
)
RETENTION_COLUMNS = ("user_id", "total_orders", "retention_segment")
TEMPORAL_COLUMNS = ("order_dow", "order_hour_of_day", "order_count")


def build_stamp(run_timestamp: Column | None = None) -> Column:
    """The ``_ingestion_timestamp`` column of a mart: the build time."""
    stamp = run_timestamp if run_timestamp is not None else F.current_timestamp()
    return stamp.cast("timestamp").alias("_ingestion_timestamp")


def lines_with_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines equi-joined to their order rows on ``order_id``.

    Orphan lines drop; an order listed twice joins its lines twice. The orders are never
    broadcast: their compressed files look small, but their rows would fill the driver.
    """
    order_side = orders.select(
        "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day"
    )
    return lines.join(order_side.hint("merge"), "order_id", "inner")


def pair_aggregates(orders: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Sums per (customer, product) over prior lines joined to their order rows.

    Both the customer-behaviour and the reorder-features marts are built from this
    one aggregate, so the lines are shuffled once for both. NULL customers and
    products form their own groups; an order listed twice joins its lines twice. Most pairs
    have a line or two, so the lines are moved as they are: partial sums would be wider.
    No task sums more lines as the table grows.
    """
    joined = lines_with_orders(orders, prior_lines).select(
        "user_id", "product_id", "reordered", "add_to_cart_order", "order_number"
    )
    return joined.repartition(parts_for(prior_lines), "user_id", "product_id").groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("product_id").alias("n_products"),
        F.sum("reordered").alias("sum_reordered"),
        F.count("reordered").alias("n_reordered"),
        F.sum("add_to_cart_order").alias("sum_cart"),
        F.count("add_to_cart_order").alias("n_cart"),
        F.max("order_number").alias("last_order_number"),
    )


def user_behavior(
    orders: DataFrame,
    prior_lines: DataFrame,
    *,
    weekend_codes: Sequence[int] = WEEKEND_CODES,
    run_timestamp: Column | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """One row per customer: order habits over active orders, product habits over lines.

    Active orders are order rows (any split, repeats kept) whose ``order_id`` has at
    least one prior line. Order-level means weight each order row once, never per
    line. A customer needs both parts; NULL ``user_id`` is absent. ``pairs`` may be a
    materialised :func:`pair_aggregates` shared with the reorder-features mart.
    """
    line_orders = prior_lines.select("order_id").distinct()
    active = orders.join(line_orders, "order_id", "left_semi")
    weekend = F.col("order_dow").isin(*weekend_codes)
    active = active.repartition(parts_for(prior_lines), "user_id", "order_id")
    order_habits = active.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.avg("days_since_prior_order").alias("avg_days_between_orders"),
        F.avg("order_dow").cast("double").alias("avg_order_dow"),
        F.avg("order_hour_of_day").cast("double").alias("avg_order_hour"),
        F.avg(F.when(weekend, 1.0).otherwise(0.0)).alias("weekend_order_ratio"),
    )
    pairs = pairs if pairs is not None else pair_aggregates(orders, prior_lines)
    product_habits = pairs.groupBy("user_id").agg(
        F.sum("n_products").cast("bigint").alias("total_products"),
        F.count("product_id").alias("unique_products"),
        F.try_divide(F.sum("sum_reordered"), F.sum("n_reordered"))
        .cast("double")
        .alias("reorder_rate"),
    )
    joined = order_habits.join(product_habits, "user_id", "inner")
    return joined.select(
        "user_id",
        "total_orders",
        "total_products",
        "unique_products",
        "reorder_rate",
        "avg_days_between_orders",
        "avg_order_dow",
        "avg_order_hour",
        "weekend_order_ratio",
        F.try_divide(F.col("total_products"), F.col("total_orders"))
        .cast("double")
        .alias("avg_basket_size"),
        build_stamp(run_timestamp),
    )


def reorder_features(
    orders: DataFrame,
    prior_lines: DataFrame,
    *,
    run_timestamp: Column | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """One row per observed (customer, product) pair from prior lines joined to orders."""
    pairs = pairs if pairs is not None else pair_aggregates(orders, prior_lines)
    return pairs.select(
        "user_id",
        "product_id",
        F.col("n_rows").alias("times_ordered"),
        F.col("sum_reordered").cast("bigint").alias("times_reordered"),
        F.try_divide(F.col("sum_cart"), F.col("n_cart")).cast("double").alias("avg_cart_position"),
        "last_order_number",
        F.try_divide(F.col("sum_reordered"), F.col("n_rows")).cast("double").alias("reorder_ratio"),
        build_stamp(run_timestamp),
    )


def product_performance(
    prior_lines: DataFrame, catalog: DataFrame, *, run_timestamp: Column | None = None
) -> DataFrame:
    """One row per sold catalog product (per catalog row), from prior lines only.

    Lines are aggregated to one row per product before the join, so the join is
    product-sized whatever the number of lines. Only the keys of the lines are moved, to
    find the distinct orders.
    """
    baskets = prior_lines.where("order_id is not null").select("order_id", "product_id")
    unique = (
        baskets.repartition("order_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("unique_orders"))
    )
    metrics = prior_lines.groupBy("product_id").agg(
        F.count("order_id").alias("total_orders"),
        F.avg("reordered").cast("double").alias("reorder_rate"),
        F.avg("add_to_cart_order").cast("double").alias("avg_cart_position"),
    )
    dims = catalog.select(
        "product_id", "product_name", "aisle_id", "aisle", "department_id", "department"
    )
    joined = metrics.join(unique, "product_id", "left").join(dims, "product_id", "inner")
    return joined.fillna(0, "unique_orders").select(
        *PRODUCT_PERFORMANCE_COLUMNS, build_stamp(run_timestamp)
    )


def retention_segment(total_orders: Column, segments=RETENTION_SEGMENTS) -> Column:
    """Map a prior-order count to its frequency segment label."""
    expr = None
    ordered = sorted(segments, key=lambda s: s[1])
    for (label, low), upper in zip(ordered, [s[1] for s in ordered[1:]] + [None]):
        cond = total_orders >= low if upper is None else total_orders.between(low, upper - 1)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def retention_segments(
    orders: DataFrame,
    *,
    history_split: str = "prior",
    segments=RETENTION_SEGMENTS,
    run_timestamp: Column | None = None,
) -> DataFrame:
    """Per customer: prior-order rows (with or without lines) and a frequency segment."""
    counted = (
        orders.where(F.col("eval_set") == history_split)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    return counted.select(
        "user_id",
        "total_orders",
        retention_segment(F.col("total_orders"), segments).alias("retention_segment"),
        build_stamp(run_timestamp),
    )


def temporal_volume(
    orders: DataFrame, *, splits: Sequence[str] = ORDER_SPLITS, run_timestamp=None
) -> DataFrame:
    """Order rows per (weekday code, hour) over all splits, sorted by both keys."""
    counted = (
        orders.where(F.col("eval_set").isin(*splits))
        .groupBy("order_dow", "order_hour_of_day")
        .agg(F.count("order_id").alias("order_count"))
    )
    return counted.select(*TEMPORAL_COLUMNS, build_stamp(run_timestamp)).orderBy(
        F.col("order_dow").asc_nulls_first(), F.col("order_hour_of_day").asc_nulls_first()
    )
