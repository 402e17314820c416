"""Lenient casts give the same values whatever the session's ANSI setting."""

from __future__ import annotations

import pytest

from basketlake.functions import lenient_double, lenient_int, lenient_long
from basketlake.operators import conform

TEXT = ["3", "3.0", "3.9", "007", "99999999999", "abc", None, "-1", "1.", "12.50"]
EXPECTED_INT = [3, 3, 3, 7, None, None, None, -1, 1, 12]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_casts(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t in TEXT], "t string")
        got = df.select(
            lenient_int("t").alias("i"), lenient_long("t").alias("l"), lenient_double("t").alias("d")
        ).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert [r.i for r in got] == EXPECTED_INT
    assert [r.l for r in got] == [3, 3, 3, 7, 99999999999, None, None, -1, 1, 12]
    assert [r.d for r in got] == [3.0, 3.0, 3.9, 7.0, 99999999999.0, None, None, -1.0, 1.0, 12.5]


def test_typed_orders_keeps_text_and_lineage(spark):
    # Made-up bronze order rows.
    rows = [("1", "10", " Prior", "2.0", "3", "7", "", None, "orders.csv")]
    schema = (
        "order_id string, user_id string, eval_set string, order_number string, order_dow string, "
        "order_hour_of_day string, days_since_prior_order string, _ingestion_timestamp timestamp, "
        "_source_file string"
    )
    out = conform.typed_orders(spark.createDataFrame(rows, schema)).collect()[0]
    assert tuple(out) == (1, 10, " Prior", 2, 3, 7, None, None, "orders.csv")


def test_union_keeps_repeats_and_tags(spark):
    schema = "order_id long, product_id long, add_to_cart_order int, reordered int"
    prior = spark.createDataFrame([(1, 2, 1, 0), (1, 2, 1, 0), (None, None, 0, 2)], schema)
    train = spark.createDataFrame([(5, 6, 1, 1)], schema)
    out = sorted(
        (tuple(r) for r in conform.order_lines_union(prior, train).collect()),
        key=lambda r: (r[0] is None, r[0] or 0),
    )
    assert out == [
        (1, 2, 1, 0, "prior"),
        (1, 2, 1, 0, "prior"),
        (5, 6, 1, 1, "train"),
        (None, None, 0, 2, "prior"),
    ]
