"""Declarative data-quality checks that return DataFrames.

A *row rule* is a named boolean column that is true on a **bad** row; a NULL result
passes, so range rules rely on the matching NULL rule. All row rules of a table are
counted in one aggregation, i.e. one scan, whatever their number. Key rules count
key values held by more than one row; foreign-key rules count child rows with no
parent (a NULL child key is always an orphan).

Reports have the columns ``rule string, violations bigint``. :func:`enforce` turns a
report into an exception that lists every failed rule with a few ordered sample rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "rule string, violations bigint"


@dataclass(frozen=True)
class RowRule:
    """A named predicate that is true on rows breaking the rule."""

    name: str
    violated: Callable[[], Column]


@dataclass(frozen=True)
class KeyRule:
    """Key columns that must identify a row: violations = repeated key values."""

    name: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class TableContract:
    """Expected columns, row rules and unique keys of one table."""

    table_name: str
    columns: tuple[str, ...]
    row_rules: Callable[[], list[RowRule]]
    key_rules: tuple[KeyRule, ...] = field(default_factory=tuple)


class DataQualityError(ValueError):
    """Raised when a table breaks its contract; carries the failed rules."""

    def __init__(self, table_name: str, failures: list[tuple[str, int]], samples=None):
        self.table_name = table_name
        self.failures = failures
        self.samples = samples or {}
        lines = [f"{table_name}: {len(failures)} rule(s) failed"]
        for rule, count in failures:
            lines.append(f"  {rule}: {count} violation(s)")
            for row in self.samples.get(rule, []):
                lines.append(f"    e.g. {row}")
        super().__init__("\n".join(lines))


def null_rule(column: str) -> RowRule:
    return RowRule(f"null_{column}", lambda: F.col(column).isNull())


def any_null_rule(name: str, columns: Sequence[str]) -> RowRule:
    def violated() -> Column:
        cond = F.lit(False)
        for c in columns:
            cond = cond | F.col(c).isNull()
        return cond

    return RowRule(name, violated)


def outside_rule(name: str, column: str, low, high) -> RowRule:
    """Value outside ``[low, high]``; NaN counts as outside."""

    def violated() -> Column:
        c = F.col(column)
        return F.isnan(c.cast("double")) | ~c.between(low, high)

    return RowRule(name, violated)


def at_most_rule(name: str, column: str, bound) -> RowRule:
    """Value ``<= bound`` breaks the rule (e.g. counts that must be positive)."""
    return RowRule(name, lambda: F.col(column) <= bound)


def below_rule(name: str, column: str, bound) -> RowRule:
    """Value ``< bound`` breaks the rule."""
    return RowRule(name, lambda: F.col(column) < bound)


def not_in_rule(name: str, column: str, allowed: Sequence) -> RowRule:
    return RowRule(name, lambda: ~F.col(column).isin(*allowed))


def row_rule_counts(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Violations per row rule, all rules counted in a single aggregation."""
    if not rules:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    counts = df.agg(
        *[F.count_if(rule.violated()).alias(f"r{i}") for i, rule in enumerate(rules)]
    )
    pairs = [
        F.struct(F.lit(rule.name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
        for i, rule in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*pairs)))


def repeated_key_count(df: DataFrame, keys: Sequence[str], rule_name: str) -> DataFrame:
    """Number of key values (NULLs equal) held by more than one row, as a report row."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(rule_name).alias("rule"), "violations"
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row ``count``."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    )


def orphan_rows(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key matches no parent row; a NULL child key is an orphan.

    The missing keys are found first, from one row per key. They are few as a rule, so the
    child rows need not be sorted by a key that very many of them may share.
    """
    missing = _without_parent(child.select(*keys).distinct(), parent, keys)
    missing = missing.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return child.join(missing, same, "left_semi")


def _without_parent(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    return child.join(parent.select(*keys).distinct(), list(keys), "left_anti")


def orphan_count(
    child: DataFrame, parent: DataFrame, keys: Sequence[str], rule_name: str
) -> DataFrame:
    """Child rows without a parent, as a report row.

    Child rows are first counted per key (partially aggregated map-side), so the anti
    join carries one row per key value instead of one per child row; a hot key such
    as a product in most baskets collapses before any shuffle.
    """
    per_key = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (
        _without_parent(per_key, parent, keys)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit(rule_name).alias("rule"), "violations")
    )


def violating_rows(df: DataFrame, rules: Sequence[RowRule], columns: Sequence[str]) -> DataFrame:
    """One row per (input row, broken rule): the rule name then the row's columns.

    Evaluated in one scan: each row carries the array of rules it breaks, exploded.
    """
    flagged = F.filter(
        F.array(*[F.when(rule.violated(), F.lit(rule.name)) for rule in rules]),
        lambda r: r.isNotNull(),
    )
    return df.select(F.explode(flagged).alias("rule"), *columns)


def broken_rule_names(rules: Sequence[RowRule]) -> Column:
    """Array of the names of the rules a row breaks (NULL predicates pass)."""
    return F.filter(
        F.array(*[F.when(rule.violated(), F.lit(rule.name)) for rule in rules]),
        lambda r: r.isNotNull(),
    )


def column_check(table_name: str, df: DataFrame, expected: Sequence[str]) -> dict:
    """Compare column names, order and case with ``expected`` (schema only, no job)."""
    return {
        "table_name": table_name,
        "actual": ",".join(df.columns),
        "matches": list(df.columns) == list(expected),
    }


def require_columns(df: DataFrame, expected: Sequence[str], table_name: str) -> None:
    """Raise :class:`DataQualityError` unless the column names, order and case match."""
    if list(df.columns) != list(expected):
        raise DataQualityError(
            table_name,
            [("columns", 1)],
            {"columns": [{"actual": list(df.columns), "expected": list(expected)}]},
        )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count per column (NaN is not NULL), all columns in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls"))
        for i, c in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*pairs)))


def _counts_by_key(df: DataFrame, rules: Sequence[RowRule], key_rule: KeyRule) -> DataFrame:
    per_key = df.groupBy(*[F.col(k).alias(f"_{k}") for k in key_rule.keys]).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(rule.violated()).alias(f"r{i}") for i, rule in enumerate(rules)],
    )
    totals = [F.sum(f"r{i}") for i in range(len(rules))] + [F.count_if(F.col("n") > 1)]
    names = [rule.name for rule in rules] + [key_rule.name]
    counts = per_key.agg(*[total.alias(f"t{i}") for i, total in enumerate(totals)])
    pairs = [
        F.struct(F.lit(name).alias("rule"), F.coalesce(f"t{i}", F.lit(0)).cast("bigint").alias("violations"))
        for i, name in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*pairs)))


def evaluate(df: DataFrame, contract: TableContract) -> DataFrame:
    """Report of every row rule and every key rule of ``contract``.

    With a single key rule, all rules are counted in one pass over the rows of each key, so a
    table that is still to be computed is computed once.
    """
    if len(contract.key_rules) == 1:
        return _counts_by_key(df, contract.row_rules(), contract.key_rules[0])
    report = row_rule_counts(df, contract.row_rules())
    for key_rule in contract.key_rules:
        report = report.unionByName(repeated_key_count(df, key_rule.keys, key_rule.name))
    return report


def with_table_name(report: DataFrame, table_name: str) -> DataFrame:
    return report.select(F.lit(table_name).alias("table_name"), "rule", "violations")


def failures(report: DataFrame) -> list[tuple[str, int]]:
    """The failed rules of a (small, one row per rule) report."""
    return [
        (r["rule"], int(r["violations"]))
        for r in report.where(F.col("violations") > 0).orderBy("rule").collect()
    ]


def enforce(
    df: DataFrame,
    contract: TableContract,
    report: DataFrame | None = None,
    *,
    sample_size: int = 5,
) -> None:
    """Raise :class:`DataQualityError` listing every failed rule of ``contract``.

    Samples are taken only after a failure, ordered by the table's columns so that
    repeated runs show the same rows.
    """
    report = report if report is not None else evaluate(df, contract)
    failed = failures(report)
    if not failed:
        return
    samples = {}
    rules = {r.name: r for r in contract.row_rules()}
    order = [F.col(c).asc_nulls_first() for c in df.columns[:3]]
    for name, _ in failed:
        if name in rules:
            rows = df.where(rules[name].violated()).orderBy(*order).limit(sample_size)
        else:
            key = next(k for k in contract.key_rules if k.name == name)
            rows = duplicate_keys(df, key.keys).orderBy(*key.keys).limit(sample_size)
        samples[name] = [r.asDict() for r in rows.collect()]
    raise DataQualityError(contract.table_name, failed, samples)
