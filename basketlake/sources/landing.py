"""Delivered CSV files, rebuilt from their landed text lines and checked against the
source contracts.

``landing_lines`` holds one row per physical line of a delivered file
(``file_path, line_number, line, landed_at``). Rather than writing the files out and
reading them back, the lines are parsed where they are, with built-in expressions:
a file is its distinct lines in ``line_number`` order, line 1 is the header, blank
lines are skipped, a trailing carriage return and a leading byte-order mark are not
content. Per-file verdicts are aggregations grouped by ``file_path`` (partially
aggregated map-side, so one very large file does not land whole in one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions import (
    csv_record,
    is_blank,
    is_numeric_text,
    strip_byte_order_mark,
    strip_line_end,
)
from basketlake.sources.contracts import SOURCE_CONTRACTS, SourceContract

LOADED = "loaded"
REJECTED = "rejected"
RAW_RULES = ("columns", "field_count", "numeric_text")


def _by_file_name(file_name: Column, pick) -> Column:
    """CASE over the six contracts keyed by file name; NULL for unknown files."""
    expr = None
    for contract in SOURCE_CONTRACTS:
        cond = file_name == contract.file_name
        value = pick(contract)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def delivered_lines(landing: DataFrame) -> DataFrame:
    """Distinct landed lines with their file name, drop, cleaned text and parsed fields.

    Columns: ``file_path, drop_path, file_name, line_number, landed_at, text, blank``, and
    for non-blank lines after the header ``fields array<string>``, ``width_ok`` (field count
    equals the contract's) and ``numeric_ok`` (numeric columns hold plain decimal text).
    Landed rows equal in ``(file_path, line_number)`` are copies and count once. Jobs that
    read the lines several times persist them, so that each line is parsed once.
    """
    lines = landing.select("file_path", "line_number", "line", "landed_at").dropDuplicates(
        ["file_path", "line_number"]
    )
    text = strip_line_end("line")
    text = F.when(F.col("line_number") == 1, strip_byte_order_mark(text)).otherwise(text)
    cleaned = lines.select(
        "file_path",
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("drop_path"),
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        "line_number",
        "landed_at",
        text.alias("text"),
    ).withColumn("blank", is_blank("text"))
    record = F.when(_is_data(), _record(F.col("file_name")))
    return (
        cleaned.withColumn("record", record)
        .select(
            *cleaned.columns,
            F.col("record.fields").alias("fields"),
            F.when(_is_data(), F.coalesce("record.complete", F.lit(False))).alias("width_ok"),
        )
        .withColumn(
            "numeric_ok",
            F.when(
                _is_data(),
                F.coalesce(_numeric_fields_ok(F.col("file_name"), F.col("fields")), F.lit(True)),
            ),
        )
    )


def _is_data() -> Column:
    return (F.col("line_number") > 1) & ~F.col("blank")


def expected_header(file_name: Column) -> Column:
    return _by_file_name(file_name, lambda c: F.lit(c.header))


def table_name_of(file_name: Column) -> Column:
    """Bronze table name: file name without ``.csv``, ``__`` turned into ``_``."""
    return F.regexp_replace(F.regexp_replace(file_name, r"\.csv$", ""), "__", "_")


def _record(file_name: Column) -> Column:
    """The parsed line, as wide as the contract of its file."""
    record = F.lit(None)
    for width in {len(c.columns) for c in SOURCE_CONTRACTS}:
        names = [c.file_name for c in SOURCE_CONTRACTS if len(c.columns) == width]
        record = F.when(file_name.isin(names), csv_record("text", width)).otherwise(record)
    return record


def _numeric_fields_ok(file_name: Column, fields: Column) -> Column:
    """True when every non-empty numeric field of the contract is plain decimal text."""

    def check(contract: SourceContract) -> Column:
        ok = F.lit(True)
        for i, col in enumerate(contract.columns):
            if col in contract.numeric_columns:
                value = F.get(fields, i)
                ok = ok & (value.isNull() | is_numeric_text(value))
        return ok

    return _by_file_name(file_name, check)


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header."""
    return lines.where(_is_data())


def file_verdicts(lines: DataFrame, *, check_numeric: bool = True) -> DataFrame:
    """One row per delivered file with its contract verdict.

    Columns: ``file_path, drop_path, file_name, table_name, landed_at, header_ok,
    header_usable, data_rows, accepted``. A file is rejected when its header differs from
    the contract (names, order, case; ``header_usable`` ignores case), when a data line has the wrong field count, or
    (with ``check_numeric``) when a numeric field is not plain decimal text.
    """
    files = lines.groupBy("file_path", "drop_path", "file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.max(F.when(F.col("line_number") == 1, F.col("text"))).alias("header"),
    )
    data = data_lines(lines)
    bad = ~F.col("width_ok")
    if check_numeric:
        bad = bad | ~F.col("numeric_ok")
    # Grouped by name too, so that jobs on one kind of file read no others.
    per_file = data.groupBy("file_path", "file_name").agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(bad).alias("bad_lines")
    )
    expected = expected_header(F.col("file_name"))
    header_ok = F.coalesce(F.col("header") == expected, F.lit(False))
    header_usable = F.coalesce(F.lower("header") == F.lower(expected), F.lit(False))
    joined = files.join(per_file, ["file_path", "file_name"], "left")
    return joined.select(
        "file_path",
        "drop_path",
        "file_name",
        table_name_of(F.col("file_name")).alias("table_name"),
        "landed_at",
        header_ok.alias("header_ok"),
        header_usable.alias("header_usable"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        (header_ok & (F.coalesce("bad_lines", F.lit(0)) == 0)).alias("accepted"),
    )


def rejected_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Data lines of rejected files, each with the reason that it cannot be used.

    Columns: ``file_path, table_name, line_number, reason, fields, line``. ``reason`` is
    ``header`` for all lines of a file whose header names other columns (another case is
    harmless), else ``field_count`` or ``not_numeric``; it is NULL for a good line, which
    alone has ``fields``.
    """
    rejected = verdicts.where(~F.col("accepted")).select("file_path", "table_name", "header_usable")
    reason = (
        F.when(~F.col("header_usable"), F.lit("header"))
        .when(~F.col("width_ok"), F.lit("field_count"))
        .when(~F.col("numeric_ok"), F.lit("not_numeric"))
    )
    return data_lines(lines).join(rejected, "file_path").select(
        "file_path",
        "table_name",
        "line_number",
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("fields")).alias("fields"),
        F.col("text").alias("line"),
    )


def file_status(verdicts: DataFrame) -> DataFrame:
    """``file_path, table_name, status, data_rows`` from :func:`file_verdicts`."""
    return verdicts.select(
        "file_path",
        "table_name",
        F.when(F.col("accepted"), F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
        "data_rows",
    )


def accepted_rows(lines: DataFrame, verdicts: DataFrame, contract: SourceContract) -> DataFrame:
    """Data lines of accepted files of one contract, as text columns in header order.

    Adds ``file_path``, ``line_number`` and ``landed_at`` for lineage and ordering.
    """
    data = data_lines(lines.where(F.col("file_name") == contract.file_name))
    accepted = verdicts.where(F.col("accepted") & (F.col("file_name") == contract.file_name))
    kept = data.join(accepted.select("file_path"), "file_path", "left_semi")
    return kept.select(
        *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(contract.columns)],
        "file_path",
        "line_number",
        "landed_at",
    )


def with_lineage(rows: DataFrame, contract: SourceContract, load_time: Column | None = None):
    """Text columns plus ``_ingestion_timestamp`` (load time) and ``_source_file``."""
    stamp = load_time if load_time is not None else F.current_timestamp()
    return rows.select(
        *contract.columns,
        stamp.cast("timestamp").alias("_ingestion_timestamp"),
        F.lit(contract.file_name).alias("_source_file"),
    )


def numeric_text_violations(lines: DataFrame) -> DataFrame:
    """Numeric fields of data lines that are not plain non-negative decimal text.

    Columns are named by contract position (not by the delivered header); fields
    beyond the contract's width are ignored. Every file is inspected, accepted or not.
    """
    data = data_lines(lines)
    per_column = []
    for contract in SOURCE_CONTRACTS:
        named = [
            F.struct(F.lit(c).alias("column_name"), F.get(F.col("fields"), i).alias("value"))
            for i, c in enumerate(contract.columns)
            if c in contract.numeric_columns
        ]
        per_column.append((contract.file_name, F.array(*named)))
    cells = _by_file_name(F.col("file_name"), lambda c: dict(per_column)[c.file_name])
    exploded = data.select("file_path", "line_number", F.inline(cells))
    return exploded.where(F.col("value").isNotNull() & ~is_numeric_text("value"))


def raw_violations(lines: DataFrame) -> DataFrame:
    """``table_name, rule, files, violations`` of the raw source contracts.

    Every contract has a row for each rule, also if no such file was delivered: ``columns``
    counts files with another header, ``field_count`` non-blank data lines of another width
    and ``numeric_text`` data lines with a numeric field that is not plain decimal text. A
    file is rejected exactly if it breaks one of them.
    """
    first = F.when(F.col("line_number") == 1, F.col("text"))
    per_file = lines.groupBy("file_path", "file_name").agg(
        F.max(first).alias("header"),
        F.count_if(~F.col("width_ok")).alias("field_count"),
        F.count_if(~F.col("numeric_ok")).alias("numeric_text"),
    )
    same_header = F.col("header").eqNullSafe(expected_header(F.col("file_name")))
    per_name = per_file.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~same_header).alias("columns"),
        F.sum("field_count").alias("field_count"),
        F.sum("numeric_text").alias("numeric_text"),
    )
    contracts = lines.sparkSession.createDataFrame(
        [(c.file_name, c.table_name) for c in SOURCE_CONTRACTS], "file_name string, table_name string"
    )
    rules = [F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in RAW_RULES]
    return (
        contracts.join(per_name, "file_name", "left")
        .fillna(0)
        .select("table_name", "files", F.inline(F.array(*rules)))
        .select("table_name", "rule", "files", "violations")
    )
