"""Landing checks against a brute-force reading of the same lines with Python's csv."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest

from basketlake.functions import csv_record
from basketlake.plans import bronze
from basketlake.sources import landing
from basketlake.sources.contracts import SOURCE_CONTRACTS
from basketlake.sources.extracts import Extracts

CONTRACTS = {c.file_name: c for c in SOURCE_CONTRACTS}
NUMERIC = re.compile(r"^\d+(\.\d+)?$")


def _files(data_dir):
    lines = pd.read_parquet(os.path.join(data_dir, "landing_lines.parquet"))
    lines = lines.drop_duplicates(["file_path", "line_number"]).sort_values(
        ["file_path", "line_number"]
    )
    for path, group in lines.groupby("file_path"):
        texts = [re.sub("\r$", "", t) for t in group["line"]]
        numbers = list(group["line_number"])
        if numbers and numbers[0] == 1:
            texts[0] = texts[0].removeprefix("\ufeff")
        yield path, list(zip(numbers, texts))


def _fields(text):
    return [v if v != "" else None for v in next(csv.reader([text]))]


def _brute_force(data_dir, check_numeric=True):
    status, numeric_bad, rows = {}, set(), {}
    for path, lines in _files(data_dir):
        name = path.rsplit("/", 1)[1]
        contract = CONTRACTS[name]
        header = next((t for n, t in lines if n == 1), None)
        ok = header == ",".join(contract.columns)
        data = [(n, t) for n, t in lines if n > 1 and t.strip() != ""]
        kept = []
        for n, t in data:
            fields = _fields(t)
            if len(fields) != len(contract.columns):
                ok = False
            for i, col in enumerate(contract.columns):
                if col in contract.numeric_columns and i < len(fields):
                    v = fields[i]
                    if v is not None and not NUMERIC.match(v):
                        numeric_bad.add((path, n, col, v))
                        if check_numeric:
                            ok = False
            kept.append(tuple(fields))
        status[path] = ("loaded" if ok else "rejected", len(data))
        rows[path] = kept if ok else []
    return status, numeric_bad, rows


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_file_status_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected, _, _ = _brute_force(data_dir)
    got = {
        r.file_path: (r.status, r.data_rows)
        for r in bronze.bronze_refresh(spark, data_dir).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_numeric_text_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, expected, _ = _brute_force(data_dir)
    got = {tuple(r) for r in bronze.check_numeric_text(spark, data_dir).collect()}
    assert got == expected


def test_numeric_text_on_larger_volume(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    _, expected, _ = _brute_force(data_dir)
    got = {tuple(r) for r in bronze.check_numeric_text(spark, data_dir).collect()}
    assert got == expected and expected


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_strict_product_scan_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, _, rows = _brute_force(data_dir, check_numeric=False)
    expected = sorted(
        (path, *r) for path, kept in rows.items() if path.endswith("/products.csv") for r in kept
    )
    got = sorted(tuple(r) for r in bronze.csv_strict_scan(spark, data_dir).collect())
    assert got == expected


def test_csv_record_edge_cases(spark):
    # Made-up product lines exercising quoting rules.
    quotes = '""' * 20_000
    cases = {
        '1,"Tray 9"" x 13"", Foil",3,4': (["1", 'Tray 9" x 13", Foil', "3", "4"], True),
        "1,,3,": (["1", None, "3", None], True),
        '1,"",3,4': (["1", None, "3", "4"], True),
        "1,Crème brûlée 抹茶,3,4": (["1", "Crème brûlée 抹茶", "3", "4"], True),
        "  7 ,x,y , z": (["  7 ", "x", "y ", " z"], True),
        '1,5" pan,3,4': (["1", '5" pan', "3", "4"], True),
        f'1,"{quotes}",3,4': (["1", '"' * 20_000, "3", "4"], True),
        "1,x,3": (["1", "x", "3", None], False),
        "1,x,3,4,5": (["1", "x", "3", "4"], False),
        "1,x,3,4" + "," * 25_000: (["1", "x", "3", "4"], False),
        f'1,"{"a," * 25_000}",3,4': (["1", "a," * 25_000, "3", "4"], True),
        "," * 4_000_001: (None, False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    rows = df.select("line", csv_record("line", 4).alias("r")).collect()
    assert {r.line: (r.r.fields, r.r.complete) for r in rows} == cases


def test_patterns_cover_the_whole_text(spark):
    from basketlake.functions import is_numeric_text, strip_line_end

    df = spark.createDataFrame([("12",), ("12\n",), ("12\u2028",), ("12\r\r",)], "t string")
    rows = df.select(is_numeric_text("t"), strip_line_end("t")).collect()
    assert [r[0] for r in rows] == [True, False, False, False]
    assert rows[3][1] == "12\r"


def test_delivered_lines_and_products_are_typed(spark, sf_small):
    typed = bronze.order_lines_typed(spark, sf_small)
    assert dict(typed.dtypes)["product_id"] == "bigint" and dict(typed.dtypes)["reordered"] == "int"
    _, _, rows = _brute_force(sf_small, check_numeric=True)
    lines = sum(len(kept) for path, kept in rows.items() if "/order_products__" in path)
    assert typed.count() == lines
    products = [r for path, kept in rows.items() if path.endswith("/products.csv") for r in kept]
    assert bronze.products_typed(spark, sf_small).count() == len(products)


def test_a_very_wide_line_rejects_only_its_file(spark):
    # Made-up deliveries; one line has far more commas than any contract allows.
    header = ",".join(CONTRACTS["products.csv"].columns)
    files = {"d/drop_1/products.csv": [header, "1,x,1,1", "," * 30_000], "d/drop_2/products.csv": [header, "2,y,1,1"]}
    rows = [
        (path, n, line, dt.datetime(2026, 3, 1)) for path, lines in files.items() for n, line in enumerate(lines, 1)
    ]
    landed = spark.createDataFrame(rows, "file_path string, line_number long, line string, landed_at timestamp")
    lines = landing.delivered_lines(landed)
    accepted = {r.file_path: r.accepted for r in landing.file_verdicts(lines).collect()}
    assert accepted == {"d/drop_1/products.csv": False, "d/drop_2/products.csv": True}
    found = {(r.table_name, r.rule): (r.files, r.violations) for r in landing.raw_violations(lines).collect()}
    assert found.pop(("products", "field_count")) == (2, 1)
    assert set(found.values()) == {(0, 0), (2, 0)} and len(found) == 17


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_files_break_a_raw_rule_exactly_if_rejected(spark, request, folder):
    landed = Extracts(spark, request.getfixturevalue(folder)).landing_lines
    for path in [r.file_path for r in landed.select("file_path").distinct().limit(12).collect()]:
        lines = landing.delivered_lines(landed.where(landed.file_path == path))
        broken = any(r.violations for r in landing.raw_violations(lines).collect())
        assert landing.file_verdicts(lines).first().accepted != broken
