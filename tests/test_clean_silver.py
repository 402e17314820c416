"""Dirty rows are set aside with every reason; what is published refers only to kept rows."""

from __future__ import annotations

import pytest

from basketlake.operators import quality
from basketlake.plans import clean_silver, layers
from basketlake.sources import tables

LINEAGE = "_ingestion_timestamp timestamp, _source_file string"


@pytest.fixture
def candidates(spark):
    """Made-up silver candidates with a few dirty rows."""
    orders = [
        (1, 10, "prior", 1, 0, 8, None),
        (1, 10, "prior", 1, 0, 8, None),
        (2, 10, "prior", 2, 7, 8, 40.0),
        (3, 10, "prior", 3, 1, 8, 5.0),
        (3, 10, "prior", 3, 1, 9, 5.0),
        (4, 10, "train", 4, 1, 8, 5.0),
    ]
    catalog = [(7, "tea", 1, "drinks", 1, "pantry"), (8, "oil", 2, None, 1, "pantry")]
    lines = [
        (1, 7, 1, 0, "prior"),
        (1, 7, 1, 0, "prior"),
        (1, 8, 2, 0, "prior"),
        (2, 7, 1, 1, "prior"),
        (4, 7, 1, 1, "train"),
        (4, None, 0, 1, "train"),
        (4, None, 3, 1, "train"),
    ]

    def table(rows, schema):
        return spark.createDataFrame([(*r, None, "file.csv") for r in rows], f"{schema}, {LINEAGE}")

    return {
        "orders": table(
            orders,
            "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
            "order_hour_of_day int, days_since_prior_order double",
        ),
        "product_catalog": table(
            catalog,
            "product_id long, product_name string, aisle_id long, aisle string, department_id int, department string",
        ),
        "order_products": table(
            lines, "order_id long, product_id long, add_to_cart_order int, reordered int, source_set string"
        ),
    }


def test_reasons_and_published_rows(spark, tmp_path, candidates):
    lake = str(tmp_path / "lake")
    judged = clean_silver.judge_silver(candidates, str(tmp_path / "judged"))
    clean_silver.publish_clean_silver(spark, judged, lake)

    held = tables.read_table(spark, f"{lake}/quarantine", part="order_products")
    assert sorted((r.order_id, r.product_id or 0, r.add_to_cart_order, r.reasons) for r in held.collect()) == [
        (1, 8, 2, ["lines_catalog_fk"]),
        (2, 7, 1, ["lines_orders_fk"]),
        (4, 0, 0, ["add_to_cart_min", "lines_catalog_fk", "required", "unique_line_key"]),
        (4, 0, 3, ["lines_catalog_fk", "required", "unique_line_key"]),
    ]
    held = tables.read_table(spark, f"{lake}/quarantine", part="orders")
    assert sorted((r.order_id, r.reasons) for r in held.collect()) == [
        (2, ["days_since_prior_range", "order_dow_range"]),
        (3, ["duplicate_order_id"]),
        (3, ["duplicate_order_id"]),
    ]
    published = {
        name: sorted(r[0] for r in layers.read_silver(spark, lake, name).collect())
        for name in layers.SILVER_CONTRACTS
    }
    assert published == {
        "orders": [1, 4],
        "order_products_prior": [1],
        "order_products_train": [4],
        "order_products": [1, 4],
        "product_catalog": [7],
    }


def test_a_failed_check_keeps_the_previous_tables(spark, tmp_path, candidates, monkeypatch):
    lake = str(tmp_path / "lake")
    judged = clean_silver.judge_silver(candidates, str(tmp_path / "judged"))
    clean_silver.publish_clean_silver(spark, judged, lake)
    monkeypatch.setattr(clean_silver, "kept_rows", lambda rows: rows.drop("reasons"))
    with pytest.raises(quality.DataQualityError):
        clean_silver.publish_clean_silver(spark, judged, lake)
    assert layers.read_silver(spark, lake, "orders").count() == 2


def test_lines_are_moved_once(spark, tmp_path, candidates, monkeypatch):
    monkeypatch.setattr(clean_silver, "parts_for", lambda rows: 8)  # as for a large table
    judged = clean_silver.judge_silver(candidates, str(tmp_path))
    missing = tables.read_table(spark, f"{tmp_path}/missing_products")
    lines = clean_silver.judged_lines(candidates["order_products"], judged["orders"], missing)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    # One move of the lines and one of the kept order ids.
    assert plan.count("- Exchange ") == 2
