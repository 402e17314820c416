"""Source contracts of the six delivered grocery extracts.

A contract names the delivered file, its header columns in order, and which columns
must hold plain decimal text. The conformed (typed) column types live here too, so
that the landing, conforming and checking code all read the same definition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceContract:
    """One delivered CSV file: name, header columns, numeric columns, typed schema."""

    file_name: str
    columns: tuple[str, ...]
    text_columns: tuple[str, ...]
    typed: tuple[tuple[str, T.DataType], ...]
    grain: str

    @property
    def table_name(self) -> str:
        return table_name_for(self.file_name)

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.text_columns)

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    @property
    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])

    @property
    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t) for c, t in self.typed])


def table_name_for(file_name: str) -> str:
    """``order_products__prior.csv`` -> ``order_products_prior``."""
    stem = file_name[: -len(".csv")] if file_name.endswith(".csv") else file_name
    return stem.replace("__", "_")


_ORDER_COLUMNS = (
    ("order_id", T.LongType()),
    ("user_id", T.LongType()),
    ("eval_set", T.StringType()),
    ("order_number", T.IntegerType()),
    ("order_dow", T.IntegerType()),
    ("order_hour_of_day", T.IntegerType()),
    ("days_since_prior_order", T.DoubleType()),
)
_LINE_COLUMNS = (
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("add_to_cart_order", T.IntegerType()),
    ("reordered", T.IntegerType()),
)


def _contract(file_name, typed, text_columns, grain) -> SourceContract:
    return SourceContract(
        file_name=file_name,
        columns=tuple(c for c, _ in typed),
        text_columns=tuple(text_columns),
        typed=tuple(typed),
        grain=grain,
    )


ORDERS = _contract("orders.csv", _ORDER_COLUMNS, ["eval_set"], "one row per order_id")
PRIOR_LINES = _contract(
    "order_products__prior.csv", _LINE_COLUMNS, [], "one row per (order_id, product_id)"
)
TRAIN_LINES = _contract(
    "order_products__train.csv", _LINE_COLUMNS, [], "one row per (order_id, product_id)"
)
PRODUCTS = _contract(
    "products.csv",
    (
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("aisle_id", T.LongType()),
        ("department_id", T.IntegerType()),
    ),
    ["product_name"],
    "one row per product_id",
)
AISLES = _contract(
    "aisles.csv",
    (("aisle_id", T.LongType()), ("aisle", T.StringType())),
    ["aisle"],
    "one row per aisle_id",
)
DEPARTMENTS = _contract(
    "departments.csv",
    (("department_id", T.IntegerType()), ("department", T.StringType())),
    ["department"],
    "one row per department_id",
)

SOURCE_CONTRACTS: tuple[SourceContract, ...] = (
    ORDERS,
    PRIOR_LINES,
    TRAIN_LINES,
    PRODUCTS,
    AISLES,
    DEPARTMENTS,
)


def contract_for_file(file_name: str) -> SourceContract:
    """Look a contract up by its delivered file name."""
    for contract in SOURCE_CONTRACTS:
        if contract.file_name == file_name:
            return contract
    raise KeyError(f"no source contract for {file_name!r}")
