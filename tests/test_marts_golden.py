"""The five marts on a hand-made eight-order history with known answers."""

from __future__ import annotations

import pytest

from basketlake.operators import conform, marts

# Made-up orders: (order_id, user_id, eval_set, order_number, dow, hour, gap).
ORDERS = [
    (1, 10, "prior", 1, 0, 8, None),
    (2, 10, "prior", 2, 3, 10, 7.0),
    (3, 10, "prior", 3, 1, 12, 30.0),
    (4, 10, "train", 4, 0, 8, 5.0),
    (5, 20, "prior", 1, 6, 23, None),
    (6, 20, "prior", 2, 1, 0, 0.0),
    (7, 20, "test", 3, 6, 23, 14.0),
    (8, 30, "prior", 1, 0, 8, None),
]
# Products per order in cart order; True marks a reorder.
CARTS = {
    1: [(1, False), (2, False), (3, False)],
    2: [(1, True)],
    4: [(1, True), (4, False)],
    5: [(2, False)],
    6: [(1, False), (2, True)],
    8: [(3, False)],
}
SPLIT = {o[0]: o[2] for o in ORDERS}
ORDER_SCHEMA = (
    "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
    "order_hour_of_day int, days_since_prior_order double"
)
LINE_SCHEMA = "order_id long, product_id long, add_to_cart_order int, reordered int"


@pytest.fixture(scope="module")
def tables(spark):
    orders = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    lines = {"prior": [], "train": []}
    for order_id, cart in CARTS.items():
        for pos, (product, again) in enumerate(cart, start=1):
            lines[SPLIT[order_id]].append((order_id, product, pos, int(again)))
    prior = spark.createDataFrame(lines["prior"], LINE_SCHEMA)
    products = spark.createDataFrame(
        [(p, f"product {p}", 1, 1) for p in range(1, 6)],
        "product_id long, product_name string, aisle_id long, department_id int",
    )
    aisles = spark.createDataFrame([(1, "fresh fruit")], "aisle_id long, aisle string")
    departments = spark.createDataFrame([(1, "produce")], "department_id int, department string")
    catalog = conform.product_catalog(products, aisles, departments)
    return orders, prior, catalog


def rows(df):
    return sorted(tuple(r) for r in df.drop("_ingestion_timestamp").collect())


def test_user_behavior(tables):
    orders, prior, _ = tables
    got = rows(marts.user_behavior(orders, prior))
    assert got[0] == (10, 2, 4, 3, 0.25, 7.0, 1.5, 9.0, 0.5, 2.0)
    assert got[1][:4] == (20, 2, 3, 2) and got[1][4] == pytest.approx(1 / 3)
    assert got[1][5:] == (0.0, 3.5, 11.5, 0.5, 1.5)
    assert got[2] == (30, 1, 1, 1, 0.0, None, 0.0, 8.0, 1.0, 1.0)


def test_reorder_features(tables):
    orders, prior, _ = tables
    assert rows(marts.reorder_features(orders, prior)) == [
        (10, 1, 2, 1, 1.0, 2, 0.5),
        (10, 2, 1, 0, 2.0, 1, 0.0),
        (10, 3, 1, 0, 3.0, 1, 0.0),
        (20, 1, 1, 0, 1.0, 2, 0.0),
        (20, 2, 2, 1, 1.5, 2, 0.5),
        (30, 3, 1, 0, 1.0, 1, 0.0),
    ]


def test_product_performance(tables):
    _, prior, catalog = tables
    got = [(r[0], *r[6:]) for r in rows(marts.product_performance(prior, catalog))]
    assert [g[:3] for g in got] == [(1, 3, 3), (2, 3, 3), (3, 2, 2)]
    assert got[0][3:] == pytest.approx((1 / 3, 1.0))
    assert got[1][3:] == pytest.approx((1 / 3, 5 / 3))
    assert got[2][3:] == pytest.approx((0.0, 2.0))


def test_retention_segments(tables):
    orders, _, _ = tables
    assert rows(marts.retention_segments(orders)) == [
        (10, 3, "light_repeat"),
        (20, 2, "light_repeat"),
        (30, 1, "one_and_done"),
    ]


@pytest.mark.parametrize(
    "count,segment",
    [(1, "one_and_done"), (2, "light_repeat"), (4, "light_repeat"), (5, "regular"),
     (11, "regular"), (12, "power_user"), (40, "power_user")],
)
def test_retention_boundaries(spark, count, segment):
    orders = spark.createDataFrame(
        [(i, 1, "prior", i, 0, 0, None) for i in range(1, count + 1)], ORDER_SCHEMA
    )
    assert rows(marts.retention_segments(orders)) == [(1, count, segment)]


def test_temporal_volume(tables):
    orders, _, _ = tables
    got = [tuple(r) for r in marts.temporal_volume(orders).drop("_ingestion_timestamp").collect()]
    assert got == [(0, 8, 3), (1, 0, 1), (1, 12, 1), (3, 10, 1), (6, 23, 2)]
