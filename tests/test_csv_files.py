"""Strict CSV reads and the file audit on small made-up delivery folders."""

from __future__ import annotations

import pytest

from basketlake.sources import csv_files
from basketlake.sources.contracts import AISLES, DEPARTMENTS, PRODUCTS

def _write(folder, name, text):
    (folder / name).write_text(text, encoding="utf-8")


def test_audit_reports_each_file_of_a_partial_drop(spark, tmp_path):
    # A made-up drop: no departments, a byte-order mark, a blank line, an upper-case name.
    _write(tmp_path, "aisles.csv", "\ufeffaisle_id,aisle\n1,tea\n\n2,coffee\n")
    _write(tmp_path, "products.csv", "PRODUCT_ID,product_name,aisle_id,department_id\n7,Oolong,1,3\n")
    drop = (AISLES, PRODUCTS, DEPARTMENTS)
    found = {r.file_name: r for r in csv_files.audit_files(spark, str(tmp_path), drop).collect()}
    assert (found["aisles.csv"].header_ok, found["aisles.csv"].data_lines) == (True, 3)
    assert (found["products.csv"].present, found["products.csv"].header_ok) == (True, False)
    assert (found["departments.csv"].present, found["departments.csv"].data_lines) == (False, None)
    for problem, contracts in (("missing", (AISLES, DEPARTMENTS)), ("header", (AISLES, PRODUCTS))):
        with pytest.raises(csv_files.RawDataValidationError, match=problem):
            csv_files.validate_files(spark, str(tmp_path), contracts=contracts)


def test_strict_read_keeps_quoted_text(spark, tmp_path):
    # Made-up catalog lines with quoting, blank lines and a byte-order mark.
    _write(
        tmp_path,
        "products.csv",
        '\ufeffproduct_id,product_name,aisle_id,department_id\n'
        '1,"Tray 9"" x 13"", Foil",3,4\n'
        "\n"
        '2,Crème brûlée 抹茶,,7\n'
        '3,"",5,6\n',
    )
    rows = [tuple(r) for r in csv_files.read_raw_csv(spark, str(tmp_path), PRODUCTS).collect()]
    assert rows == [
        ("1", 'Tray 9" x 13", Foil', "3", "4"),
        ("2", "Crème brûlée 抹茶", None, "7"),
        ("3", None, "5", "6"),
    ]


def test_ragged_line_fails_whole_read(spark, tmp_path):
    _write(tmp_path, "aisles.csv", "aisle_id,aisle\n1,fresh fruit\n2,frozen,extra\n")
    df = csv_files.read_raw_csv(spark, str(tmp_path), AISLES)
    with pytest.raises(Exception):
        df.collect()


def test_ingest_file_lands_text_with_lineage(spark, tmp_path):
    from basketlake.operators.quality import DataQualityError
    from basketlake.plans import bronze
    from basketlake.sources import tables

    _write(tmp_path, "aisles.csv", "aisle_id,aisle\n1,fresh fruit\n2, frozen \n")
    lake = str(tmp_path / "lake")
    assert bronze.ingest_file(spark, str(tmp_path), AISLES, lake) == ("aisles.csv", "aisles")
    rows = tables.read_table(spark, f"{lake}/bronze/aisles").collect()
    assert sorted((r.aisle_id, r.aisle, r._source_file) for r in rows) == [
        ("1", "fresh fruit", "aisles.csv"),
        ("2", " frozen ", "aisles.csv"),
    ]
    _write(tmp_path, "aisles.csv", "aisle_id,aisle\n1.,fresh fruit\n")
    with pytest.raises(DataQualityError, match="numeric_text_aisle_id"):
        bronze.ingest_file(spark, str(tmp_path), AISLES, lake)
    assert len(tables.read_table(spark, f"{lake}/bronze/aisles").collect()) == 2
