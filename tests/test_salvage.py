"""Good lines of rejected deliveries join the bronze tables once; bad lines keep a reason."""

from __future__ import annotations

import datetime as dt

from basketlake.plans import bronze, salvage
from basketlake.sources.contracts import AISLES

ARRIVED = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "file_path string, line_number long, line string, landed_at timestamp"


def _path(drop):
    return f"landing/2026-03-01/{drop}/aisles.csv"


def _files(spark, **files):
    """Made-up aisle deliveries, by drop."""
    rows = [
        (_path(drop), number, line, ARRIVED)
        for drop, lines in files.items()
        for number, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, SCHEMA)


GOOD = ["aisle_id,aisle", "1,tea"]
MIXED = ["aisle_id,aisle", '2,"rice, ""long"""\r', "x,beans", "3,oil,extra", " ", "4,"]
UPPER = ["AISLE_ID,aisle", "5,salt"]
SWAPPED = ["aisle,aisle_id", "sugar,6"]


def _aisles(spark, lake):
    rows = salvage.bronze_rows(spark, lake, AISLES)
    assert rows.where("_source_file <> 'aisles.csv' or _ingestion_timestamp is null").isEmpty()
    return sorted((r.aisle_id, r.aisle) for r in rows.collect())


def test_lines_are_recovered_once(spark, tmp_path):
    lake = str(tmp_path)
    first = _files(spark, a=GOOD, b=MIXED)
    every = _files(spark, a=GOOD, b=MIXED, c=UPPER, d=SWAPPED)
    bronze.land_bronze(spark, every, lake)
    assert salvage.salvage_rejected_files(spark, first, lake) == 4
    assert salvage.salvage_rejected_files(spark, every, lake) == 2
    assert salvage.salvage_rejected_files(spark, every.union(every), lake) == 0
    held = salvage.salvaged_lines(spark, lake, salvage.QUARANTINE_PART)
    assert sorted((r.file_path, r.line_number, r.reason, r.fields, r.line) for r in held.collect()) == [
        (_path("b"), 3, "not_numeric", None, "x,beans"),
        (_path("b"), 4, "field_count", None, "3,oil,extra"),
        (_path("d"), 2, "header", None, "sugar,6"),
    ]
    assert _aisles(spark, lake) == [("1", "tea"), ("2", 'rice, "long"'), ("4", None), ("5", "salt")]


def test_a_corrected_file_replaces_its_recovered_lines(spark, tmp_path):
    lake = str(tmp_path)
    salvage.salvage_rejected_files(spark, _files(spark, b=MIXED), lake)
    bronze.land_bronze(spark, _files(spark, b=["aisle_id,aisle", "2,rice", "3,oil"]), lake)
    assert _aisles(spark, lake) == [("2", "rice"), ("3", "oil")]
