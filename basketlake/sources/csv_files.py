"""Delivered CSV files on disk: strict all-text reads and a source-contract audit.

For deliveries that arrive as files rather than as landed lines. Reads use the header
for names, no type inference, ``FAILFAST``, ``"`` as quote and escape (a doubled quote
is one quote), and stop an unescaped quote at the closing quote. Because an explicit
schema would silently accept swapped columns, and ``FAILFAST`` only sees the columns a
query touches, the header is compared with the contract explicitly and the whole-width
write of a bronze table is what parses every field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.sources.contracts import SOURCE_CONTRACTS, SourceContract

STRICT_CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE",
    "multiLine": "false",
    "encoding": "UTF-8",
}


class RawDataValidationError(ValueError):
    """A delivered file is missing or does not match its source contract."""


def _path(folder: str, contract: SourceContract) -> str:
    return f"{folder.rstrip('/')}/{contract.file_name}"


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file's header (byte-order mark removed)."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    return first[0][0].removeprefix("\ufeff").rstrip("\r").split(",")


def read_raw_csv(spark: SparkSession, folder: str, contract: SourceContract) -> DataFrame:
    """Read one delivered file as all-text columns after checking its header."""
    path = _path(folder, contract)
    header = read_header(spark, path)
    if header != list(contract.columns):
        raise RawDataValidationError(
            f"{contract.file_name}: header {header} differs from {list(contract.columns)}"
        )
    return spark.read.options(**STRICT_CSV_OPTIONS).schema(contract.text_schema).csv(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def audit_files(
    spark: SparkSession,
    folder: str,
    contracts: tuple[SourceContract, ...] = SOURCE_CONTRACTS,
    expected_rows: dict[str, int] | None = None,
) -> DataFrame:
    """One status row per contract: present, header as contracted, physical data lines.

    Physical lines after the header are counted with one text scan over all present
    files (blank lines included, as they are in the files). ``expected_rows`` maps file
    names to contracted counts; when given, ``rows_ok`` compares them.
    """
    present = {c.file_name: _exists(spark, _path(folder, c)) for c in contracts}
    paths = [_path(folder, c) for c in contracts if present[c.file_name]]
    counts = {}
    if paths:
        per_file = (
            spark.read.text(paths)
            .select(F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("file_name"))
            .groupBy("file_name")
            .agg((F.count(F.lit(1)) - 1).alias("data_lines"))
        )
        counts = {r.file_name: r.data_lines for r in per_file.collect()}
    rows = []
    for c in contracts:
        name = c.file_name
        if not present[name]:
            rows.append((name, False, None, None, None))
            continue
        header_ok = read_header(spark, _path(folder, c)) == list(c.columns)
        lines = int(counts.get(name, 0))
        expected = (expected_rows or {}).get(name)
        rows.append((name, True, header_ok, lines, None if expected is None else lines == expected))
    return spark.createDataFrame(
        rows, "file_name string, present boolean, header_ok boolean, data_lines bigint, rows_ok boolean"
    )


def validate_files(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    """:func:`audit_files`, raising :class:`RawDataValidationError` on the first problem."""
    report = audit_files(spark, folder, **kwargs)
    for r in report.collect():
        if not r.present:
            raise RawDataValidationError(f"{r.file_name}: missing")
        if not r.header_ok:
            raise RawDataValidationError(f"{r.file_name}: header differs from the contract")
        if r.rows_ok is False:
            raise RawDataValidationError(f"{r.file_name}: unexpected row count {r.data_lines}")
    return report
