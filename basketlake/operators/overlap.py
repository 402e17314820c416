"""How many customers groups share, from small stored summaries instead of order lines.

A summary is a theta sketch of the distinct customers of one group: a sample of their
hashed ids of bounded size. Sketches of different groups, days or deliveries can be united
and intersected, so any combination is answered without reading a line again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each sketch keeps up to 2^14 hashes; its standard error is below 0.8 % of the union.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "department_id int, order_dow int, customers binary"


def customer_summaries(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One sketch of customers per department and weekday code (NULL is a code of its own).

    Lines without an order, customer, product or department are left out.
    """
    known = orders.where("user_id is not null").select("order_id", "user_id", "order_dow")
    departments = products.where("department_id is not null").select("product_id", "department_id")
    bought = lines.select("order_id", "product_id").join(departments, "product_id").join(known, "order_id")
    return bought.groupBy(F.col("department_id").cast("int"), F.col("order_dow").cast("int")).agg(
        F.theta_sketch_agg("user_id", SKETCH_BITS).alias("customers")
    )


def customer_overlaps(summaries: DataFrame) -> DataFrame:
    """Customers of each two departments: of each, of either and of both.

    There is a row per weekday code on which both have customers, and one with a NULL
    ``order_dow`` for all days. ``summaries`` may hold several sketches per group, such as
    one for each delivery.
    """
    united = F.theta_union_agg("customers", F.lit(SKETCH_BITS)).alias("customers")
    daily = summaries.where("order_dow is not null").groupBy("department_id", "order_dow").agg(united)
    total = summaries.groupBy("department_id").agg(united)
    groups = daily.unionByName(total.withColumn("order_dow", F.lit(None).cast("int")))
    a, b = groups.alias("a"), groups.alias("b")
    pairs = a.join(
        b,
        F.col("a.order_dow").eqNullSafe(F.col("b.order_dow"))
        & (F.col("a.department_id") < F.col("b.department_id")),
    )

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("bigint")

    first, second = F.col("a.customers"), F.col("b.customers")
    return pairs.select(
        F.col("a.department_id").alias("department_a"),
        F.col("b.department_id").alias("department_b"),
        F.col("a.order_dow").alias("order_dow"),
        size(first).alias("customers_a"),
        size(second).alias("customers_b"),
        size(F.theta_union(first, second, F.lit(SKETCH_BITS))).alias("customers_either"),
        size(F.theta_intersection(first, second)).alias("customers_both"),
    )
