"""Publish the silver tables although the extracts are dirty.

Every row is judged: rows that break a rule are set aside in quarantine tables with all
their reasons, and the others are published together. Orders and the catalog are judged
first, since a line is only kept if its order and product are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.functions.parts import parts_for
from basketlake.operators import conform, quality
from basketlake.operators import table_contracts as tc
from basketlake.plans import layers
from basketlake.plans.maintenance import DUPLICATE_ORDER_ID
from basketlake.sources import tables
from basketlake.sources.extracts import EXTRACT_CONTRACTS, Extracts

KEPT = "kept"
LINE_KEY = ("order_id", "product_id", "source_set")


def judged_rows(
    rows: DataFrame, contract: quality.TableContract, key: tuple[str, ...], key_reason: str, parts: int
) -> DataFrame:
    """Distinct rows with the sorted array ``reasons`` of what speaks against each.

    Reasons are the broken row rules, and ``key_reason`` where several distinct rows share
    ``key`` (NULLs are equal). Rows that differ only in lineage are one row; the newest
    lineage stays. Rows are moved once, to ``parts`` partitions by the first column of ``key``,
    and stay there.
    """
    others = [c for c in contract.columns if c not in key]
    distinct = rows.repartition(parts, key[0]).groupBy(*key, *others).agg(
        *[F.max(c).alias(c) for c in conform.LINEAGE_COLUMNS]
    )
    sharing = F.count(F.lit(1)).over(Window.partitionBy(*key))
    reasons = F.concat(
        quality.broken_rule_names(contract.row_rules()),
        F.when(sharing > 1, F.array(F.lit(key_reason))).otherwise(F.array().cast("array<string>")),
    )
    return distinct.select(
        *contract.columns, *conform.LINEAGE_COLUMNS, F.array_sort(reasons).alias("reasons")
    )


def with_reason(judged: DataFrame, applies: Column, reason: str) -> DataFrame:
    """Add ``reason`` to the rows where ``applies`` is true."""
    reasons = F.when(applies, F.array_sort(F.array_append("reasons", F.lit(reason)))).otherwise(
        F.col("reasons")
    )
    return judged.withColumn("reasons", reasons)


def judged_lines(lines: DataFrame, orders: DataFrame, missing_products: DataFrame) -> DataFrame:
    """Combined lines with their reasons, also where the order or product is not kept.

    ``orders`` are judged, and ``missing_products`` are the product ids that lines have but no
    kept catalog row has. These are few as a rule, so the lines need not be moved to them.
    """
    parts = parts_for(lines)
    judged = judged_rows(lines, tc.SILVER_COMBINED_LINES, LINE_KEY, "unique_line_key", parts)
    columns = judged.columns
    known = kept_rows(orders).select(F.col("order_id").alias("_order")).repartition(parts, "_order")
    judged = judged.join(known.hint("merge"), F.col("order_id") == F.col("_order"), "left")
    judged = with_reason(judged, F.col("_order").isNull(), "lines_orders_fk")
    missing = missing_products.select(F.col("product_id").alias("_missing"))
    judged = judged.join(missing, F.col("product_id") == F.col("_missing"), "left")
    without = F.col("product_id").isNull() | F.col("_missing").isNotNull()
    return with_reason(judged, without, "lines_catalog_fk").select(*columns)


def kept_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.size("reasons") == 0).drop("reasons")


def judge_silver(candidates: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Judge orders, catalog and combined lines; the results are stored under ``folder``."""
    spark = candidates["orders"].sparkSession

    def store(name: str, judged: DataFrame) -> DataFrame:
        location = f"{folder}/{name}"
        tables.write_table(judged, location)
        return tables.read_table(spark, location)

    def judged_by(name: str, contract: quality.TableContract, key: str, key_reason: str) -> DataFrame:
        return judged_rows(candidates[name], contract, (key,), key_reason, parts_for(candidates[name]))

    parents = {
        "orders": judged_by("orders", tc.SILVER_ORDERS, "order_id", DUPLICATE_ORDER_ID),
        "product_catalog": judged_by("product_catalog", tc.SILVER_CATALOG, "product_id", "unique_product_id"),
    }
    done = tables.run_concurrently({n: (lambda n=n, d=d: store(n, d)) for n, d in parents.items()})
    lines = candidates["order_products"]
    sold = lines.select("product_id").where("product_id is not null").distinct()
    missing = sold.join(kept_rows(done["product_catalog"]), "product_id", "left_anti")
    # Once they are stored, Spark knows how few they are and sends them to the lines.
    missing = store("missing_products", missing)
    return done | {"order_products": store("order_products", judged_lines(lines, done["orders"], missing))}


def publish_clean_silver(spark: SparkSession, judged: dict[str, DataFrame], lake: str) -> None:
    """Quarantine the rows with reasons and publish the others, lines also per split.

    The kept rows pass through the same checks as any silver refresh. If they fail, or the
    run stops, the previous silver tables stay.
    """
    held = tables.new_candidate(spark, f"{lake}/quarantine")
    complete = False
    try:
        tables.run_concurrently(
            {
                name: (lambda n=name, d=rows: d.where(F.size("reasons") > 0).write.parquet(f"{held.path}/{n}"))
                for name, rows in judged.items()
            }
        )
        complete = True
    finally:
        tables.conclude(spark, held, accepted=complete)
    kept = {name: kept_rows(rows) for name, rows in judged.items()}
    for split in (conform.PRIOR_SPLIT, conform.TRAIN_SPLIT):
        lines = kept["order_products"].where(F.col("source_set") == split)
        kept[f"order_products_{split}"] = lines.drop("source_set")
    report = layers.refresh_silver(spark, kept, lake)
    failed = [(f"{table}.{rule}", n) for table, rule, n in report if n]
    if failed:
        raise quality.DataQualityError("silver", failed)


def reason_counts(judged: dict[str, DataFrame]) -> DataFrame:
    """``table_name, reason, rows``: distinct rows per reason, and those kept (also if 0)."""
    parts = []
    for name, rows in judged.items():
        reasons = rows.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
            F.count(F.lit(1)).alias("rows")
        )
        kept = rows.agg(F.count_if(F.size("reasons") == 0).alias("rows"))
        both = reasons.unionByName(kept.select(F.lit(KEPT).alias("reason"), "rows"))
        parts.append(both.select(F.lit(name).alias("table_name"), "reason", "rows"))
    return reduce(DataFrame.unionByName, parts)


def silver_clean_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean rows of all silver tables and count what was set aside, by reason."""
    ex = Extracts(spark, data_dir)
    candidates = layers.silver_candidates({n: ex.with_lineage(n) for n in EXTRACT_CONTRACTS})
    judged = judge_silver(candidates, tables.new_run_folder(spark, "judged"))
    publish_clean_silver(spark, judged, tables.job_folder(spark, "clean-silver"))
    return reason_counts(judged)
