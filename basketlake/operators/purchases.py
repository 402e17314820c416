"""What was known before each order, how often products are bought again, and
readouts of experiments on customers.

Counts over a customer's past never keep a growing set of products: a product counts from
the customer's first order with it on, so distinct products before an order are a running
sum of first purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.parts import parts_for
from basketlake.operators.sequences import totals_before

# Days since the prior order that count as known.
GAP_DAYS = (0, 30)


def consistent_orders(orders: DataFrame, *also: str, parts: int | None = None) -> DataFrame:
    """``order_id, user_id, order_number, gap`` of orders whose rows all agree in these.

    ``also`` names more columns to agree in and to return. NULL equals NULL and NaN equals NaN; orders without a customer are left out.
    With ``parts``, rows are moved once, to that many partitions by order, and stay there.
    """
    rows = orders.select(
        "order_id", "user_id", "order_number", F.col("days_since_prior_order").alias("gap"), *also
    )
    if parts:
        rows = rows.repartition(parts, "order_id")
    merged = rows.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        *[F.max(c).alias(c) for c in ("user_id", "order_number", "gap", *also)],
    )
    return merged.where("versions = 1 and user_id is not null").drop("versions")


def _known_gap() -> Column:
    return F.when(F.col("gap").between(*GAP_DAYS), F.col("gap"))


def orders_with_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Consistent orders with ``basket_size, new_products, started``, NULL without products.

    ``lines`` holds ``order_id, product_id``. New products are those that the customer bought
    in no order with a smaller number; each is started by one of the first orders with it.
    """
    parts = parts_for(lines)
    kept = consistent_orders(orders, parts=parts)
    bought = lines.where("product_id is not null and order_id is not null").select("order_id", "product_id")
    bought = bought.repartition(parts, "order_id").distinct()
    bought = bought.join(kept.select("order_id", "user_id", "order_number").hint("merge"), "order_id")
    purchases = Window.partitionBy("user_id", "product_id").orderBy(F.asc_nulls_last("order_number"))
    # Of several orders with the number of a first purchase, one stands for the product.
    bought = bought.repartition(parts, "user_id", "product_id").select(
        "order_id",
        F.col("order_number").eqNullSafe(F.first("order_number").over(purchases)).alias("new"),
        ((F.row_number().over(purchases) == 1) & F.col("order_number").isNotNull()).alias("started"),
    )
    baskets = bought.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("basket_size"),
        F.count_if("new").alias("new_products"),
        F.count_if("started").alias("started"),
    )
    return kept.join(baskets, "order_id", "left")


def order_history_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`history_features` straight from orders and lines."""
    return history_features(orders_with_baskets(orders, lines))


def history_features(rows: DataFrame) -> DataFrame:
    """One row per consistent order: the customer's past before it, and what then happened.

    ``rows`` come from :func:`orders_with_baskets`. They are read several times, so large ones
    should be stored first. Earlier orders are those of the customer with a smaller order
    number. Means are NULL without values; the last two columns are NULL for orders without
    products. The lines of an order never change the features of that order or of earlier ones.
    """
    past = ["orders", "gaps", "gap_days", "baskets", "basket_products"]
    steps = rows.groupBy("user_id", "order_number").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(_known_gap()).alias("gaps"),
        F.sum(_known_gap()).alias("gap_days"),
        F.count("basket_size").alias("baskets"),
        F.sum("basket_size").alias("basket_products"),
        F.sum("started").alias("started"),
    )
    before = totals_before(steps, "user_id", ["order_number"], [*past, "started"]).select(
        "user_id", "order_number", *[f"{c}_before" for c in [*past, "started"]]
    )
    return rows.join(before, ["user_id", "order_number"]).select(
        "order_id",
        "user_id",
        "order_number",
        "orders_before",
        F.try_divide("gap_days_before", "gaps_before").alias("mean_gap_before"),
        F.try_divide("basket_products_before", "baskets_before").alias("mean_basket_before"),
        F.col("started_before").alias("products_before"),
        "gap",
        "basket_size",
        "new_products",
    )


def _median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per key, from the number of rows of each value."""
    counts = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    by_value = Window.partitionBy(key).orderBy(value)
    ranked = counts.withColumns(
        {
            "reached": F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)),
            "total": F.sum("n").over(Window.partitionBy(key)),
        }
    )

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("reached") >= rank, F.col(value)))

    lower, upper = at(F.expr("(total + 1) div 2")), at(F.expr("total div 2 + 1"))
    return ranked.groupBy(key).agg(((lower + upper) / 2).cast("double").alias(f"median_{value}"))


def reorder_intervals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``product_id, customers, intervals, median_orders, median_days``.

    An interval lies between two successive purchases of a product by one customer: the
    places in the customer's orders from one to the other, and the days between them where
    all are known. Medians are exact and come from counts per value, so the intervals of a
    product that is in most baskets are never gathered.
    """
    placed = consistent_orders(orders).withColumns(
        {
            "place": F.lit(1),
            "days": F.coalesce(_known_gap(), F.lit(0.0)),
            "unknown": _known_gap().isNull().cast("int"),
        }
    )
    sums = ["place", "days", "unknown"]
    placed = totals_before(placed, "user_id", ["order_number", "order_id"], sums)
    placed = placed.select(
        "order_id", "user_id", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in sums]
    )
    bought = lines.where("product_id is not null").select("order_id", "product_id").distinct()
    purchases = bought.join(placed, "order_id")
    in_order = Window.partitionBy("user_id", "product_id").orderBy("place")

    def since_last(name: str) -> Column:
        return F.col(name) - F.lag(name).over(in_order)

    intervals = (
        purchases.select(
            "user_id",
            "product_id",
            since_last("place").alias("orders"),
            F.when(since_last("unknown") == 0, since_last("days")).alias("days"),
        )
        .where("orders is not null")
    )
    customers = (
        intervals.groupBy("product_id", "user_id")
        .agg(F.count(F.lit(1)).alias("intervals"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("intervals").alias("intervals"))
    )
    return (
        customers.join(_median(intervals, "product_id", "orders"), "product_id")
        .join(_median(intervals, "product_id", "days"), "product_id", "left")
        .select("product_id", "customers", "intervals", "median_orders", "median_days")
    )


def latest_baskets(features: DataFrame) -> DataFrame:
    """``user_id, y, x`` from each customer's last order with a basket and an earlier one.

    ``y`` is the size of that basket and ``x`` the mean of those before it.
    """
    usable = features.where("basket_size is not null and mean_basket_before is not null")
    last = usable.groupBy("user_id").agg(
        F.max(
            F.struct(
                "order_number",
                (-F.col("order_id")).alias("tie"),
                F.col("basket_size").cast("double").alias("y"),
                F.col("mean_basket_before").alias("x"),
            )
        ).alias("last")
    )
    return last.select("user_id", "last.y", "last.x")


def experiment_readout(customers: DataFrame, treated: Column) -> DataFrame:
    """Effect on ``y`` between two arms, plain and adjusted for the covariate ``x``.

    The adjusted value is ``y - t * (x - mean of x)``, where ``t`` is the slope of ``y`` on
    ``x`` over both arms: what customers did before explains part of the noise, so the
    standard error shrinks while the expected difference stays. All moments come from Spark's
    mergeable aggregates. One row for each estimate; what is undefined is NULL.
    """
    both = customers.select("y", "x", treated.alias("treated"))
    slope = both.agg(
        F.try_divide(F.covar_samp("y", "x"), F.var_samp("x")).alias("t"), F.avg("x").alias("mean_x")
    ).first()
    shift = (slope.t or 0.0) * (F.col("x") - F.lit(slope.mean_x or 0.0))
    estimates = F.array(
        F.struct(F.lit("plain").alias("estimate"), F.col("y").alias("value")),
        F.struct(F.lit("adjusted").alias("estimate"), (F.col("y") - shift).alias("value")),
    )
    control, treatment = (F.when(F.col("treated") == arm, F.col("value")) for arm in (False, True))
    names = customers.sparkSession.createDataFrame([("plain",), ("adjusted",)], "estimate string")
    moments = (
        both.select("treated", F.inline(estimates))
        .groupBy("estimate")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(control).alias("control_mean"),
            F.avg(treatment).alias("treatment_mean"),
            F.sqrt(
                F.var_samp(control) / F.nullif(F.count(control), F.lit(0))
                + F.var_samp(treatment) / F.nullif(F.count(treatment), F.lit(0))
            ).alias("standard_error"),
        )
    )
    return names.join(moments, "estimate", "left").select(
        "estimate",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        "control_mean",
        "treatment_mean",
        (F.col("treatment_mean") - F.col("control_mean")).alias("difference"),
        "standard_error",
    )


def first_basket_effect(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Later orders of customers whose first basket had a department, against similar ones.

    Customers are compared within groups of equal first basket size and weekday, which need
    two customers on each side. The adjusted difference weighs the groups by their treated
    customers. Only treated customers are counted per department: the others are what
    is left of their group, and all sums are exact.
    """
    parts = parts_for(orders)
    kept = consistent_orders(orders, "order_dow", parts=parts)
    started = F.when(F.col("order_number") == 1, F.col("order_id"))
    customers = kept.repartition(parts, "user_id").groupBy("user_id").agg(
        F.min(started).alias("order_id"),
        F.min_by("order_dow", started).alias("order_dow"),
        F.count_if(F.col("order_number") > 1).cast("decimal(38,0)").alias("y"),
    )
    first = customers.where("order_id is not null")
    bought = lines.where("product_id is not null").select("order_id", "product_id")
    bought = bought.repartition(parts_for(lines), "order_id")
    bought = bought.join(first.select("order_id"), "order_id", "left_semi").distinct()
    baskets = (
        bought.join(products.select("product_id", "department_id"), "product_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("size"), F.collect_set("department_id").alias("departments"))
    )
    first = first.join(baskets, "order_id")
    sums = [F.count(F.lit(1)), F.sum("y"), F.sum(F.col("y") * F.col("y"))]

    def named(side: str) -> list[Column]:
        return [s.cast("decimal(38,0)").alias(f"{c}{side}") for s, c in zip(sums, ("n", "s", "q"), strict=True)]

    group = ["size", "order_dow"]
    everyone = first.groupBy(*group).agg(*named(""))
    treated = (
        first.select(*group, "y", F.explode("departments").alias("department_id"))
        .groupBy("department_id", *group)
        .agg(*named("1"))
    )
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"e.{c}")) for c in group]
    sides = treated.alias("t").join(everyone.alias("e"), same[0] & same[1])
    sides = sides.select(
        "department_id", "n1", "s1", "q1", *[(F.col(c) - F.col(f"{c}1")).alias(f"{c}0") for c in ("n", "s", "q")]
    ).where("n1 > 1 and n0 > 1")

    def mean(i: int) -> Column:
        return F.col(f"s{i}").cast("double") / F.col(f"n{i}")

    def squared_error(i: int) -> Column:
        n, s, q = (F.col(f"{c}{i}") for c in "nsq")
        return (n * q - s * s).cast("double") / (n * n).cast("double") / (n - 1).cast("double")

    n1 = F.col("n1").cast("double")
    total = {c: F.sum(c).cast("double") for c in ("n1", "s1", "n0", "s0")}
    return sides.groupBy("department_id").agg(
        F.sum("n1").cast("bigint").alias("treated"),
        F.sum("n0").cast("bigint").alias("untreated"),
        (total["s1"] / total["n1"] - total["s0"] / total["n0"]).alias("plain_difference"),
        (F.sum(n1 * (mean(1) - mean(0))) / total["n1"]).alias("adjusted_difference"),
        (F.sqrt(F.sum(n1 * n1 * (squared_error(1) + squared_error(0)))) / total["n1"]).alias("standard_error"),
    )
