"""End to end: a clean data folder passes every layer and publishes every table."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketlake.plans import layers
from basketlake.sources import tables

# Made-up clean extracts: two customers with three orders each and one delivered file.
ORDERS = {
    "order_id": [1, 2, 3, 4, 5, 6],
    "user_id": [1, 1, 1, 2, 2, 2],
    "eval_set": ["prior", "prior", "train", "prior", "prior", "test"],
    "order_number": [1, 2, 3, 1, 2, 3],
    "order_dow": [0, 3, 1, 6, 2, 4],
    "order_hour_of_day": [8, 10, 12, 23, 9, 15],
    "days_since_prior_order": [None, 7.0, 3.0, None, 10.0, 5.0],
}
PRIOR = {"order_id": [1, 1, 2, 4, 5, 5], "product_id": [1, 2, 1, 2, 2, 3],
         "add_to_cart_order": [1, 2, 1, 1, 1, 2], "reordered": [0, 0, 1, 0, 1, 0]}
TRAIN = {"order_id": [3], "product_id": [1], "add_to_cart_order": [1], "reordered": [1]}
PRODUCTS = {"product_id": [1, 2, 3], "product_name": ["apples", "pears", "plums"],
            "aisle_id": [1, 1, 1], "department_id": [1, 1, 1]}
HEADER = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order"
LANDING = {
    "file_path": ["landing/2026-03-01/drop_1/orders.csv"] * 2,
    "line_number": [1, 2],
    "line": [HEADER, "7,3,prior,1,2,9,"],
    "landed_at": [dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)] * 2,
}
TYPES = {
    "order_id": pa.int64(), "user_id": pa.int64(), "product_id": pa.int64(), "aisle_id": pa.int64(),
    "order_number": pa.int32(), "order_dow": pa.int32(), "order_hour_of_day": pa.int32(),
    "add_to_cart_order": pa.int32(), "reordered": pa.int32(), "department_id": pa.int32(),
    "days_since_prior_order": pa.float64(), "line_number": pa.int64(),
    "landed_at": pa.timestamp("us", tz="UTC"),
}


def _write(folder, name, columns):
    arrays = {k: pa.array(v, TYPES.get(k, pa.string())) for k, v in columns.items()}
    pq.write_table(pa.table(arrays), str(folder / f"{name}.parquet"))


def _extracts(folder, landing=LANDING, orders=ORDERS):
    folder.mkdir()
    _write(folder, "shop_orders", orders)
    _write(folder, "order_products_prior", PRIOR)
    _write(folder, "order_products_train", TRAIN)
    _write(folder, "products", PRODUCTS)
    _write(folder, "aisles", {"aisle_id": [1], "aisle": ["fresh fruit"]})
    _write(folder, "departments", {"department_id": [1], "department": ["produce"]})
    _write(folder, "landing_lines", landing)
    return str(folder)


def _delivery(files):
    """Landed lines of several files, a day apart, in the order given."""
    rows = [
        (path, number, line, dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc))
        for day, (path, lines) in enumerate(files.items(), 1)
        for number, line in enumerate(lines, 1)
    ]
    return dict(zip(("file_path", "line_number", "line", "landed_at"), map(list, zip(*rows)), strict=True))


def _refresh(spark, folder):
    return {
        (r.layer, r.table_name): (r.failed_rules, r.published)
        for r in layers.lakehouse_full_refresh(spark, folder).collect()
    }


@pytest.fixture()
def lake(spark, tmp_path):
    """A lake root that all jobs of a test publish to."""
    root = str(tmp_path / "lake")
    spark.conf.set(tables.LAKE_ROOT_CONF, root)
    yield root
    spark.conf.unset(tables.LAKE_ROOT_CONF)


def test_clean_folder_publishes_every_layer(spark, tmp_path):
    rows = _refresh(spark, _extracts(tmp_path / "data"))
    assert rows[("bronze", "orders")] == (0, True)
    assert all(v == (0, True) for (layer, _), v in rows.items() if layer in ("silver", "gold"))
    assert len([k for k in rows if k[0] == "gold"]) == 5


def test_deliveries_reach_the_marts(spark, tmp_path, lake):
    landing = _delivery({
        "landing/d1/drop_1/orders.csv": [HEADER, "2,1,prior,2,3,11,7"],
        "landing/d2/drop_2/orders.csv": [HEADER, "2,1,prior,2,5,22,7"],
        "landing/d2/drop_2/order_products__prior.csv": [
            "order_id,product_id,add_to_cart_order,reordered", "2,3,1,0", "2,2,2,1",
        ],
        "landing/d2/drop_2/products.csv": [
            "product_id,product_name,aisle_id,department_id", '3,"plums, ripe",1,1',
        ],
    })
    rows = _refresh(spark, _extracts(tmp_path / "data", landing))
    assert all(published for _, published in rows.values())
    volume = tables.read_table(spark, f"{lake}/gold/temporal_volume")
    buckets = {(r.order_dow, r.order_hour_of_day) for r in volume.collect()}
    assert (5, 22) in buckets and not buckets & {(3, 10), (3, 11)}
    products = tables.read_table(spark, f"{lake}/gold/product_performance").collect()
    assert {r.product_name: r.total_orders for r in products} == {"apples": 1, "pears": 4, "plums, ripe": 2}
    silver = layers.read_silver(spark, lake, "orders")
    assert silver.count() == 6 and silver.where("_ingestion_timestamp is null").isEmpty()
    assert {r[0] for r in silver.select("_source_file").distinct().collect()} == {
        "shop_orders.parquet", "orders.csv",
    }


def test_rejected_file_stops_the_refresh(spark, tmp_path):
    landing = _delivery({"landing/d1/drop_1/orders.csv": [HEADER, "7,3,prior,1,2"]})
    rows = _refresh(spark, _extracts(tmp_path / "data", landing))
    assert rows[("bronze", "orders")] == (1, True)
    assert {v for (layer, _), v in rows.items() if layer != "bronze"} == {(None, False)}


def test_failing_refresh_keeps_the_published_tables(spark, tmp_path, lake):
    assert layers.silver_refresh(spark, _extracts(tmp_path / "good")).where("not passed").isEmpty()
    assert layers.gold_refresh(spark, str(tmp_path / "good")).where("not published").isEmpty()
    broken = ORDERS | {"order_dow": [0, 3, 1, 6, 2, 7]}
    folder = _extracts(tmp_path / "broken", orders=broken)
    assert not layers.silver_refresh(spark, folder).where("not passed").isEmpty()
    kept = {r.mart for r in layers.gold_refresh(spark, folder).where("not published").collect()}
    assert kept == {"temporal_volume"}
    for table in (
        layers.read_silver(spark, lake, "orders"),
        tables.read_table(spark, f"{lake}/gold/temporal_volume"),
    ):
        assert table.count() == 6 and table.where("order_dow = 7").isEmpty()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
