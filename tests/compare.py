"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

EXTRACTS = (
    "shop_orders",
    "order_products_prior",
    "order_products_train",
    "products",
    "aisles",
    "departments",
    "landing_lines",
)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACTS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return ("0null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("1nan",)
        return ("2num", float(f"{value:.9g}"))
    if isinstance(value, bool):
        return ("3bool", value)
    if isinstance(value, int):
        return ("2num", float(value)) if abs(value) < 2**53 else ("2num", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("4ts", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("5seq", tuple(_norm(v) for v in value))
    if hasattr(value, "asDict"):
        return ("6row", tuple(_norm(v) for v in value))
    return ("7str", str(value))


def normalised_rows(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df, drop=("_ingestion_timestamp",)):
    cols = [c for c in df.columns if c not in drop]
    return cols, df.select(*cols).collect()


def duck_rows(con, sql, drop=("_ingestion_timestamp",)):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    rows = rel.fetchall()
    keep = [i for i, c in enumerate(rel.columns) if c not in drop]
    return cols, [tuple(r[i] for i in keep) for r in rows]


def assert_same(df, con, sql, drop=("_ingestion_timestamp",)):
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = duck_rows(con, sql, drop)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left, right = normalised_rows(s_rows), normalised_rows(d_rows)
    if left != right:
        left_set, right_set = set(left), set(right)
        missing = [r for r in right if r not in left_set][:5]
        extra = [r for r in left if r not in right_set][:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} duckdb rows; "
            f"only in duckdb: {missing}; only in spark: {extra}"
        )
