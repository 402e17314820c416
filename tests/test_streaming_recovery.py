"""The ingest stream recovers from a failure in the middle of a micro-batch."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketlake.sources import tables
from basketlake.streaming import landing_stream as ls

HEADER = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order"
# Made-up deliveries: two order files and one line file with a malformed numeric field.
DELIVERIES = [
    ("landing/2026-03-01/drop_1/orders.csv", [HEADER, "1,10,prior,1,0,8,", "2,10,prior,2,3,9,7.0"]),
    ("landing/2026-03-02/drop_2/orders.csv", [HEADER, "3,11,prior,1,1,10,", "", "4,11,train,2,2,11,4.0"]),
    (
        "landing/2026-03-02/drop_2/order_products__prior.csv",
        ["order_id,product_id,add_to_cart_order,reordered", "1,5,1,0", "2,5,1,-1"],
    ),
]


def _deliver(incoming: str, index: int) -> None:
    path, lines = DELIVERIES[index]
    landed = dt.datetime(2026, 3, 1 + index, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "file_path": [path] * len(lines),
            "line_number": list(range(1, len(lines) + 1)),
            "line": lines,
            "landed_at": pa.array([landed] * len(lines), pa.timestamp("us", tz="UTC")),
        }
    )
    staged = os.path.join(incoming, f".{index}.tmp")
    pq.write_table(table, staged)
    os.utime(staged, (1_700_000_000 + index * 10,) * 2)
    os.replace(staged, os.path.join(incoming, f"{index:04d}.parquet"))


def test_ingest_survives_a_failure_mid_batch(spark, tmp_path, monkeypatch):
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    layout = ls.Layout(str(tmp_path / "lake"))
    for i in range(len(DELIVERIES)):
        _deliver(incoming, i)

    real_commit = tables.commit_batch_once
    calls = {"n": 0}

    def flaky_commit(df, location, number, *args, **kwargs):
        # Fail once, after batch 2 has landed its orders but before its status.
        if number == 2 and location.endswith("_file_status") and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("executor lost")
        return real_commit(df, location, number, *args, **kwargs)

    monkeypatch.setattr(tables, "commit_batch_once", flaky_commit)
    query = ls.start_ingest(spark, incoming, layout)
    with pytest.raises(Exception):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    monkeypatch.setattr(tables, "commit_batch_once", real_commit)

    ls.run_all(spark, incoming, layout)

    statuses = sorted(tuple(r) for r in ls.file_statuses(spark, layout).collect())
    assert statuses == [
        ("landing/2026-03-01/drop_1/orders.csv", "orders", "loaded", 2),
        ("landing/2026-03-02/drop_2/order_products__prior.csv", "order_products_prior", "rejected", 2),
        ("landing/2026-03-02/drop_2/orders.csv", "orders", "loaded", 2),
    ]
    orders = tables.read_batches(spark, layout.bronze("orders"), "order_id string")
    assert sorted(r.order_id for r in orders.collect()) == ["1", "2", "3", "4"]
    latest = ls.result(spark, layout, "orders_latest", ls.LATEST_ORDER_SCHEMA)
    assert sorted((r.order_id, r.versions) for r in latest.collect()) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    volume = ls.result(spark, layout, "temporal_volume", "order_dow int, order_hour_of_day int, order_count bigint")
    assert sum(r.order_count for r in volume.collect()) == 4


LINES_HEADER = "order_id,product_id,add_to_cart_order,reordered"
# Made-up drops: lines before and after their order, one order without lines, lines without an order.
DROPS = [
    ("landing/2026-03-01/drop_1/orders.csv", [HEADER, "1,10,prior,1,0,8,", "2,10,prior,2,3,9,7.0", "1,10,prior,3,0,8,"]),
    ("landing/2026-03-01/drop_1/order_products__prior.csv", [LINES_HEADER, "1,7,1,0", "1,5,2,0", "1,5,3,0", "9,5,1,0"]),
    ("landing/2026-03-09/drop_2/orders.csv", [HEADER]),
    ("landing/2026-03-02/drop_3/orders.csv", [HEADER, "1,10,train,4,2,2,"]),
]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (1, 2, 0, 3)])
def test_baskets_do_not_depend_on_arrival_and_empty_files_move_the_watermark(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(f"{__name__}.DELIVERIES", [DROPS[i] for i in order])
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    layout = ls.Layout(str(tmp_path / "lake"))
    for i in range(len(DROPS)):
        _deliver(incoming, i)
        if i in (1, 3):  # the streams stop in between and resume
            ls.run_all(spark, incoming, layout, 1, (ls.start_order_baskets, ls.start_daily_order_counts))
    found = {(r.drop_path[-1], r.order_id): (r.order_number, r.products, r.lines) for r in ls.order_baskets(spark, layout).collect()}
    assert found == {("1", 1): (3, [5, 7], 3), ("1", 2): (2, [], 0), ("3", 1): (4, [], 0)}
    daily = {str(r.event_day): r.orders for r in ls.result(spark, layout, "daily_orders", ls.DAILY_SCHEMA).collect()}
    late = {str(r.event_day) for r in ls.late_order_files(spark, layout).collect()}
    assert daily["2026-03-09"] == 0 and "2026-03-02" in late and "2026-03-02" not in daily


@pytest.mark.parametrize("files_per_trigger", [1, 10])
def test_late_files_are_found_however_files_fall_into_batches(spark, tmp_path, monkeypatch, files_per_trigger):
    # Made-up order files: the second is late for the first, the third is just in time.
    days = ["2026-03-09", "2026-03-05", "2026-03-06", "2026-03-10", "2026-03-06"]
    files = [(f"landing/{day}/drop_{i}/orders.csv", [HEADER, f"{i},10,prior,1,0,8,"]) for i, day in enumerate(days)]
    monkeypatch.setattr(f"{__name__}.DELIVERIES", files)
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    layout = ls.Layout(str(tmp_path / "lake"))
    for i in range(len(files)):
        _deliver(incoming, i)
        if i in (2, 4):  # the streams stop in between and resume
            ls.run_all(spark, incoming, layout, files_per_trigger, (ls.start_daily_order_counts,))
    counts = {str(r.event_day): (r.orders, r.late_files) for r in ls.daily_order_counts(spark, layout).collect()}
    assert counts == {"2026-03-09": (1, 0), "2026-03-05": (0, 1), "2026-03-06": (1, 1), "2026-03-10": (1, 0)}
