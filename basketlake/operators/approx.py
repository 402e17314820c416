"""Approximate aggregates with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``, and heavy hitters use the
frequent-items summary behind ``DataFrame.freqItems`` followed by an exact recount of
the few candidates, so reported counts are exact while memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Percentiles reported for basket sizes.
BASKET_SIZE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_per_key(
    df: DataFrame, key: str, column: str, *, rsd: float = 0.03, alias: str = "approx_distinct"
) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per ``key`` (never below 1).

    Rows are moved to their key first. A task then holds one sketch for each of its own
    keys, not one for nearly every key that its part of the input happens to mention.
    """
    est = F.approx_count_distinct(column, rsd).alias("_est")
    return df.select(key, column).repartition(key).groupBy(key).agg(est).select(
        key, F.greatest(F.col("_est"), F.lit(1)).cast("bigint").alias(alias)
    )


def approx_quantiles(
    values: DataFrame,
    column: str,
    probabilities: Sequence[float] = BASKET_SIZE_PROBABILITIES,
    *,
    accuracy: int = 10_000,
) -> DataFrame:
    """``p, <column>`` rows: observed values whose rank is within ``1/accuracy`` of p*N."""
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    q = values.agg(F.percentile_approx(column, ps, accuracy).alias("q"))
    return q.select(F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias(column)))).select(
        F.col("p").cast("double").alias("p"), F.col(column).cast("bigint").alias(column)
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float, *, slack: float = 0.9):
    """Values of ``column`` held by at least ``min_share`` of the rows, with exact counts.

    Candidates come from the frequent-items summary at ``slack * min_share`` support
    (no false negatives, a bounded number of candidates); their rows are then counted
    exactly against the broadcast candidate list. Output: ``<column>, lines, share``.
    """
    support = min_share * slack
    candidates = (
        df.freqItems([column], support)
        .select(F.explode(F.col(f"{column}_freqItems")).alias(column))
        .where(F.col(column).isNotNull())
        .distinct()
    )
    total = df.select(F.count(F.lit(1))).scalar()
    counted = (
        df.select(column)
        .join(F.broadcast(candidates), column, "left_semi")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counted.select(
        column, "lines", (F.col("lines") / total).alias("share")
    ).where(F.col("lines") >= F.lit(min_share) * total)


def approx_column_cardinality(name: str, df: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct non-NULL values per column, one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(df.columns)
    ]
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("approx_distinct"))
            for i, c in enumerate(df.columns)
        ]
    )
    return df.agg(*aggs).select(
        F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"), F.inline(cells)
    ).select("table_name", "column_name", "rows", "approx_distinct")
