"""Conforming transforms: typed orders and lines, the tagged line union, the catalog.

All functions are pure DataFrame -> DataFrame transformations: no I/O and no actions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.functions import lenient_double, lenient_int, lenient_long

LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_file")
LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")
CATALOG_COLUMNS = (
    "product_id",
    "product_name",
    "aisle_id",
    "aisle",
    "department_id",
    "department",
)

# Split tags of the combined order-lines table.
PRIOR_SPLIT = "prior"
TRAIN_SPLIT = "train"


def _lineage(df: DataFrame) -> list:
    return [F.col(c) for c in LINEAGE_COLUMNS if c in df.columns]


_LENIENT = {"bigint": lenient_long, "int": lenient_int, "double": lenient_double}


def _typed(df: DataFrame, column: str, type_name: str) -> Column:
    """Lenient cast of a text column; a column that is already typed is cast exactly."""
    if isinstance(df.schema[column].dataType, T.StringType) and type_name != "string":
        return _LENIENT[type_name](column).alias(column)
    return F.col(column).cast(type_name).alias(column)


def typed_orders(bronze_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast bronze order text to typed columns, keeping ``eval_set`` and lineage as is.

    Integral columns take the integer part of their decimal text (``3.9`` -> 3);
    values that do not fit give NULL. No trimming, filtering or de-duplication.
    Columns named in ``keep`` are carried through unchanged after the lineage.
    """
    types = [
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("eval_set", "string"),
        ("order_number", "int"),
        ("order_dow", "int"),
        ("order_hour_of_day", "int"),
        ("days_since_prior_order", "double"),
    ]
    return bronze_orders.select(
        *[_typed(bronze_orders, c, t) for c, t in types], *_lineage(bronze_orders), *keep
    )


def typed_order_lines(bronze_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast bronze order-line text to typed columns, keeping lineage (and ``keep``)."""
    types = [
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("add_to_cart_order", "int"),
        ("reordered", "int"),
    ]
    return bronze_lines.select(
        *[_typed(bronze_lines, c, t) for c, t in types], *_lineage(bronze_lines), *keep
    )


def typed_products(bronze_products: DataFrame) -> DataFrame:
    """Cast bronze product text to typed columns, keeping lineage."""
    types = [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("aisle_id", "bigint"),
        ("department_id", "int"),
    ]
    return bronze_products.select(
        *[_typed(bronze_products, c, t) for c, t in types], *_lineage(bronze_products)
    )


def typed_like(rows: DataFrame, table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivered text cast to the columns and types of ``table``, lineage and ``keep`` last."""
    fields = [f for f in table.schema if f.name not in LINEAGE_COLUMNS]
    return rows.select(
        *[_typed(rows, f.name, f.dataType.simpleString()) for f in fields], *_lineage(rows), *keep
    )


def merge_delivered(
    table: DataFrame, delivered: DataFrame, key: str, place: tuple[str, ...]
) -> DataFrame:
    """``table`` with every delivered key replaced by its newest delivered rows.

    ``place`` names columns of ``delivered`` that tell which rows are newest. All rows
    tied for the newest place stay: placed by file, a basket keeps all of its lines.
    Rows without a key are all kept.
    """
    newest = delivered.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(*place)).alias("_newest"))
    latest = delivered.join(
        newest,
        (delivered[key] == newest["_key"]) & (F.struct(*place) == newest["_newest"]),
        "left_semi",
    ).unionByName(delivered.where(delivered[key].isNull()))
    kept = table.join(newest, table[key] == newest["_key"], "left_anti")
    return kept.unionByName(latest.select(*table.columns))


def tag_split(lines: DataFrame, split: str) -> DataFrame:
    """Append ``source_set`` after the four line columns, lineage last."""
    rest = [c for c in lines.columns if c not in LINE_COLUMNS]
    return lines.select(*LINE_COLUMNS, F.lit(split).alias("source_set"), *rest)


def order_lines_union(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """All prior and train lines in one table tagged by ``source_set``; repeats kept."""
    return tag_split(prior_lines, PRIOR_SPLIT).unionByName(tag_split(train_lines, TRAIN_SPLIT))


def with_name(rows: DataFrame, lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name`` of ``lookup`` to every row by ``key``.

    A key listed twice gives one row for each match; an unknown or NULL key gives NULL.
    """
    names = lookup.select(F.col(key).alias("_lookup_key"), name)
    return rows.join(names, rows[key] == names["_lookup_key"], "left").drop("_lookup_key")


def product_catalog(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """The product dimension: every product with its aisle and department names."""
    named = typed_products(products)
    for lookup, key, name in (
        (aisles, "aisle_id", "aisle"),
        (departments, "department_id", "department"),
    ):
        named = with_name(named, lookup, key, name)
    return named.select(*CATALOG_COLUMNS, *_lineage(named))


def split_counts(order_lines: DataFrame) -> DataFrame:
    """Rows of the combined line table per ``source_set``; a split without lines has 0."""
    splits = (PRIOR_SPLIT, TRAIN_SPLIT)
    counts = order_lines.agg(*[F.count_if(F.col("source_set") == s).alias(s) for s in splits])
    rows = [F.struct(F.lit(s).alias("source_set"), F.col(s).alias("rows")) for s in splits]
    return counts.select(F.inline(F.array(*rows)))


def resolved(rows: DataFrame, lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Add the other columns of ``lookup`` by ``key``, and whether it was found as ``_<name>``.

    A key is found if exactly one distinct row of ``lookup`` has it, so no row of ``rows`` is
    dropped or multiplied; otherwise the added columns are NULL.
    """
    others = [c for c in lookup.columns if c != key]
    single = (
        lookup.distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in others])
        .where(F.col("_rows") == 1)
        .select(key, *others, F.lit(True).alias(f"_{name}"))
    )
    return rows.join(single, key, "left")


def order_line_facts(
    lines: DataFrame, orders: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Every order line with the attributes of its order, product, aisle and department.

    ``unresolved`` names the lookups that failed, in alphabetical order.
    """
    facts = resolved(lines, orders, "order_id", "order")
    facts = resolved(facts, products, "product_id", "product")
    facts = resolved(facts, aisles, "aisle_id", "aisle")
    facts = resolved(facts, departments, "department_id", "department")
    names = ("aisle", "department", "order", "product")
    failed = F.array(*[F.when(F.col(f"_{n}").isNull(), F.lit(n)) for n in names])
    return facts.select(
        *lines.columns,
        *[c for c in orders.columns if c != "order_id"],
        "product_name",
        "aisle_id",
        "aisle",
        "department_id",
        "department",
        F.array_compact(failed).alias("unresolved"),
    )
