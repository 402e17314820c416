"""Properties of the marts on generated order histories."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlake.operators import marts

ORDER_SCHEMA = (
    "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
    "order_hour_of_day int, days_since_prior_order double"
)
LINE_SCHEMA = "order_id long, product_id long, add_to_cart_order int, reordered int"


@st.composite
def histories(draw):
    orders, prior, train = [], [], []
    order_id = 0
    for user in range(1, draw(st.integers(1, 4)) + 1):
        count = draw(st.integers(1, 5))
        for number in range(1, count + 1):
            order_id += 1
            split = "prior" if number < count or count < 3 else draw(st.sampled_from(["train", "test"]))
            gap = None if number == 1 else float(draw(st.integers(0, 30)))
            orders.append((order_id, user, split, number, draw(st.integers(0, 6)), draw(st.integers(0, 23)), gap))
            if split == "test":
                continue
            products = draw(st.lists(st.integers(1, 6), min_size=0, max_size=4, unique=True))
            target = prior if split == "prior" else train
            for pos, product in enumerate(products, start=1):
                target.append((order_id, product, pos, draw(st.integers(0, 1))))
    return orders, prior, train


def _rows(df):
    return sorted(tuple(r) for r in df.drop("_ingestion_timestamp").collect())


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(histories(), st.randoms())
def test_marts_do_not_depend_on_row_order(spark, history, rnd):
    orders, prior, train = history
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    p = spark.createDataFrame(prior, LINE_SCHEMA)
    shuffled_orders, shuffled_prior = orders[:], prior[:]
    rnd.shuffle(shuffled_orders)
    rnd.shuffle(shuffled_prior)
    o2 = spark.createDataFrame(shuffled_orders, ORDER_SCHEMA)
    p2 = spark.createDataFrame(shuffled_prior, LINE_SCHEMA)
    behaviour = _rows(marts.user_behavior(o, p))
    assert behaviour == _rows(marts.user_behavior(o2, p2))
    features = _rows(marts.reorder_features(o, p))
    assert features == _rows(marts.reorder_features(o2, p2))
    # Reorder features roll up to the behaviour mart's product counts.
    per_user = {}
    for user, _product, times, *_ in features:
        total, unique = per_user.get(user, (0, 0))
        per_user[user] = (total + times, unique + 1)
    assert {r[0]: (r[2], r[3]) for r in behaviour} == per_user


@SETTINGS
@given(histories())
def test_temporal_volume_sums_to_order_count(spark, history):
    orders, _, _ = history
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    total = sum(r[2] for r in _rows(marts.temporal_volume(o)))
    assert total == len(orders)
