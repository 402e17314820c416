"""Bursts of arriving files do not depend on the order of reading or on stops in between."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from basketlake.streaming import bursts
from basketlake.streaming.landing_stream import Layout

START = dt.datetime(2026, 3, 1, 8, tzinfo=dt.timezone.utc)
# Made-up arrivals: drop, file and minutes after the start. A silence of exactly 15 minutes ends a burst.
ARRIVALS = [
    ("a", "orders.csv", 0),
    ("a", "notes.txt", 14.99),
    ("a", "order_products__prior.csv", 29.99),
    ("a", "order_products__train.csv", 60),
    ("b", "Orders.csv", 5),
    ("b", "orders.csv", 19),
    ("b", "products.csv", 33),
]
EXPECTED = {
    ("landing/a", 0, 14.99, 2, ("order_products__prior.csv", "order_products__train.csv")),
    ("landing/a", 29.99, 29.99, 1, ("order_products__train.csv",)),
    ("landing/a", 60, 60, 1, ()),
    ("landing/b", 5, 33, 3, ("order_products__prior.csv", "order_products__train.csv")),
}


def _minutes(moment: dt.datetime) -> float:
    return round((moment.astimezone(dt.timezone.utc) - START).total_seconds() / 60, 2)


def _found(df) -> set:
    return {
        (r.drop_path, _minutes(r.burst_start), _minutes(r.burst_end), r.files, tuple(r.missing)) for r in df.collect()
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_bursts_in_any_reading_order(spark, tmp_path, seed):
    rows = [
        (f"landing/{drop}/{name}", line, "x", START + dt.timedelta(minutes=at - (line == 2)))
        for drop, name, at in ARRIVALS
        for line in (1, 2)
    ]
    random.Random(seed).shuffle(rows)
    layout, incoming = Layout(str(tmp_path / "lake")), str(tmp_path / "incoming")
    for part in (rows[:5], rows[5:9], rows[9:]):
        lines = spark.createDataFrame(part, "file_path string, line_number bigint, line string, landed_at timestamp")
        lines.write.mode("append").parquet(incoming)
        bursts.start_arrivals(spark, incoming, layout, 2).awaitTermination()
    assert _found(bursts.delivery_bursts(spark, layout)) == EXPECTED
    early = bursts.delivery_bursts(spark, layout, START + dt.timedelta(minutes=48))
    assert _found(early) == {e for e in EXPECTED if e[2] <= 33}
