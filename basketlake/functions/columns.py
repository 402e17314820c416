"""Column expressions shared by the conforming, checking and landing code.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and gives the same answer whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain non-negative decimal number: digits, optionally a dot and more digits.
NUMERIC_TEXT_PATTERN = r"^\d+(\.\d+)?\z"

# Integer part of decimal text, with an optional sign: "3.9" -> "3", "007" -> "007".
_INTEGER_PART_PATTERN = r"^([+-]?\d+)(\.\d*)?\z"

# Options of Spark's CSV parser for single delivered lines.
_LINE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "quote": '"',
    "escape": '"',
    "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE",
}
# The parser makes room for this many fields beforehand and fails on lines with more.
# Lines with as many commas go to a parser with more room, the widest to none.
_USUAL_FIELDS = 20_000
_MOST_FIELDS = 4_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_integral(text: Column | str, type_name: str) -> Column:
    """Cast decimal text to an integral type by truncating the fractional part.

    ``"3.0"`` and ``"3.9"`` give 3 and ``"007"`` gives 7. NULL, text that is not a
    decimal number, and values that do not fit ``type_name`` give NULL. ``try_cast``
    keeps the result independent of ``spark.sql.ansi.enabled``.
    """
    digits = F.regexp_extract(_col(text), _INTEGER_PART_PATTERN, 1)
    return F.when(digits != "", digits).try_cast(type_name)


def lenient_long(text: Column | str) -> Column:
    return lenient_integral(text, "bigint")


def lenient_int(text: Column | str) -> Column:
    return lenient_integral(text, "int")


def lenient_double(text: Column | str) -> Column:
    """Double value of decimal text; NULL for NULL or unparsable text."""
    return _col(text).try_cast("double")


def is_numeric_text(text: Column | str) -> Column:
    """True when the text is a plain non-negative decimal number (NULL stays NULL)."""
    return _col(text).rlike(NUMERIC_TEXT_PATTERN)


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return from a text line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def strip_byte_order_mark(line: Column | str) -> Column:
    """Drop one leading UTF-8 byte-order mark."""
    return F.regexp_replace(_col(line), "^\ufeff", "")


def is_blank(line: Column | str) -> Column:
    """True for lines holding nothing but white space, as CSV readers skip them."""
    return _col(line).rlike(r"^\s*$")


def csv_record(line: Column | str, width: int) -> Column:
    """Parse one CSV line into ``struct<fields array<string>, complete boolean>``.

    Comma separated, ``"`` quoting, ``""`` inside quotes is one quote character. An
    empty field, quoted or not, becomes NULL. Text outside quotes is kept as written.
    ``fields`` always has ``width`` entries; ``complete`` is false for lines with fewer or
    more fields. Lines with more than 4,000,000 commas have no fields and are not complete.
    """
    names = [f"_{i}" for i in range(width)]
    schema = ", ".join(f"{name} string" for name in [*names, "_malformed"])
    text = _col(line)
    commas = F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))

    def parsed_with(fields: int) -> Column:
        return F.from_csv(text, schema, _LINE_OPTIONS | {"maxColumns": str(fields + 1)})

    # Most lines are too short to have that many commas, which spares counting them.
    usual = (F.length(text) < _USUAL_FIELDS) | (commas < _USUAL_FIELDS)
    parsed = F.when(usual, parsed_with(_USUAL_FIELDS)).when(
        commas < _MOST_FIELDS, parsed_with(_MOST_FIELDS)
    )

    def record(row: Column) -> Column:
        fields = F.array(*[F.nullif(row[name], F.lit("")) for name in names])
        complete = row.isNotNull() & row["_malformed"].isNull()
        return F.struct(F.when(row.isNotNull(), fields).alias("fields"), complete.alias("complete"))

    # The lambda binds the parsed row, so each line is parsed once.
    return F.get(F.transform(F.array(parsed), record), F.lit(0))
