"""Layer jobs: publish checked tables, refresh silver and gold, and refresh every layer.

Publishing follows one pattern: write the candidate to a new, invisible version while
counting every row rule in the same pass (``DataFrame.observe``), check keys and
relationships on the staged files, and only then commit. A failing candidate is removed;
it and a job that dies midway leave the previous version as the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake.operators import conform, quality
from basketlake.operators import table_contracts as tc
from basketlake.plans.bronze import land_bronze
from basketlake.plans.gold import catalog_of, shared_marts
from basketlake.sources import landing, tables
from basketlake.sources.contracts import PRIOR_LINES, SOURCE_CONTRACTS, TRAIN_LINES
from basketlake.sources.extracts import (
    AISLES_TABLE,
    DEPARTMENTS_TABLE,
    EXTRACT_CONTRACTS,
    ORDERS_TABLE,
    PRIOR_LINES_TABLE,
    PRODUCTS_TABLE,
    TRAIN_LINES_TABLE,
    Extracts,
)

REPORT_SCHEMA = "table_name string, rule string, violations bigint"
PROMOTED = "promoted"
KEPT_PREVIOUS = "kept_previous"
ROW_COUNT_METRIC = "__rows"


def run_timestamp() -> Column:
    """One build time for a whole run, fixed when the run starts."""
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def stage_with_rules(
    df: DataFrame, path: str, contract: quality.TableContract
) -> tuple[DataFrame, int, list[tuple[str, int]]]:
    """Write ``df`` to the new folder ``path``, counting its row rules during the write.

    Returns the staged data read back, its number of rows, and ``(rule, violations)`` for
    the row rules followed by the key rules, which are checked on the staged files.
    """
    rules = contract.row_rules()
    observation = Observation(f"rules_{contract.table_name}")
    metrics = [F.count(F.lit(1)).alias(ROW_COUNT_METRIC)] + [
        F.count_if(rule.violated()).alias(rule.name) for rule in rules
    ]
    df.observe(observation, *metrics).write.mode("errorifexists").parquet(path)
    observed = observation.get
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    counts = [(rule.name, int(observed[rule.name])) for rule in rules]
    for key_rule in contract.key_rules:
        repeated = quality.repeated_key_count(staged, key_rule.keys, key_rule.name)
        counts.append((key_rule.name, int(repeated.first()["violations"])))
    return staged, int(observed[ROW_COUNT_METRIC]), counts


def publish_validated(
    df: DataFrame, location: str, contract: quality.TableContract
) -> tuple[bool, int, list[tuple[str, int]]]:
    """Replace the table at ``location`` by ``df`` only if no rule has a violation.

    Returns whether it was replaced, the rows of ``df`` and ``(rule, violations)``.
    """
    spark = df.sparkSession
    candidate = tables.new_candidate(spark, location)
    passed = False
    try:
        _, rows, counts = stage_with_rules(df, candidate.path, contract)
        passed = all(violations == 0 for _, violations in counts)
    finally:
        tables.conclude(spark, candidate, accepted=passed)
    return passed, rows, counts


def publish_validated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders extract only if every order rule and order_id uniqueness pass."""
    location = tables.layer_table(tables.lake_root(spark), "silver", "orders")
    orders = Extracts(spark, data_dir).orders
    passed, _, counts = publish_validated(orders, location, tc.ORDERS_FOR_PUBLISH)
    outcome = PROMOTED if passed else KEPT_PREVIOUS
    return spark.createDataFrame(
        [(r, v, outcome) for r, v in counts], "rule string, violations bigint, outcome string"
    )


def read_published(spark: SparkSession, lake: str, layer: str, table: str) -> DataFrame:
    """Read a published table, knowing only the lake root, the layer and its name.

    A table may be published on its own or with its whole layer; the last commit counts.
    """
    alone = tables.layer_table(lake, layer, table)
    together = f"{lake.rstrip('/')}/{layer}"
    found = [(s.committed_at, s.folder) for s in tables.snapshots(spark, alone)[-1:]]
    found += [(s.committed_at, f"{s.folder}/{table}") for s in tables.snapshots(spark, together)[-1:]]
    if not found:
        raise LookupError(f"{table} was never published in layer {layer} of {lake}")
    return spark.read.parquet(max(found)[1])


def table_overwrite_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored table that has another schema with the orders extract; read back."""
    location = f"{tables.new_run_folder(spark, 'roundtrip')}/orders"
    orders = Extracts(spark, data_dir).orders
    older = orders.groupBy("eval_set").agg(F.count(F.lit(1)).alias("orders"))
    tables.write_table(older, location)
    tables.write_table(orders, location)
    return tables.read_table(spark, location)


def silver_candidates(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five silver tables, conformed from the six sources by extract name."""
    prior = conform.typed_order_lines(sources[PRIOR_LINES_TABLE])
    train = conform.typed_order_lines(sources[TRAIN_LINES_TABLE])
    return {
        "orders": conform.typed_orders(sources[ORDERS_TABLE]),
        "order_products_prior": prior,
        "order_products_train": train,
        "order_products": conform.order_lines_union(prior, train),
        "product_catalog": conform.product_catalog(
            sources[PRODUCTS_TABLE], sources[AISLES_TABLE], sources[DEPARTMENTS_TABLE]
        ),
    }


SILVER_CONTRACTS = {
    "orders": tc.SILVER_ORDERS,
    "order_products_prior": tc.SILVER_PRIOR_LINES,
    "order_products_train": tc.SILVER_TRAIN_LINES,
    "order_products": tc.SILVER_COMBINED_LINES,
    "product_catalog": tc.SILVER_CATALOG,
}


def read_silver(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """A published silver table; all five come from the same refresh."""
    return tables.read_table(spark, f"{lake}/silver", part=table)


def refresh_silver(
    spark: SparkSession, candidates: dict[str, DataFrame], lake: str
) -> list[tuple[str, str, int]]:
    """Stage all five silver tables, check rules and relationships, publish all or none.

    The tables are parts of one version, so a single commit publishes them together.
    Returns ``(table_name, rule, violations)`` rows; relationships are reported under
    the table name ``relationships`` and are checked on the staged files.
    """
    layer = tables.new_candidate(spark, f"{lake}/silver")
    passed = False
    try:
        results = tables.run_concurrently(
            {
                name: (
                    lambda n=name, d=df: stage_with_rules(d, f"{layer.path}/{n}", SILVER_CONTRACTS[n])
                )
                for name, df in candidates.items()
            }
        )
        report = [(name, r, v) for name, (_, _, counts) in results.items() for r, v in counts]
        audit = tc.relationship_audit(
            *[results[name][0] for name in ("orders", "order_products", "product_catalog")]
        )
        report += [("relationships", r.rule, int(r.violations)) for r in audit.collect()]
        passed = all(violations == 0 for _, _, violations in report)
    finally:
        tables.conclude(spark, layer, accepted=passed)
    return report


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and check the silver tables; publish them only if every rule passes.

    Every silver row keeps the load time and file name of its source.
    """
    ex = Extracts(spark, data_dir)
    sources = {name: ex.with_lineage(name) for name in EXTRACT_CONTRACTS}
    report = refresh_silver(spark, silver_candidates(sources), tables.job_folder(spark, "silver"))
    return spark.createDataFrame(report, REPORT_SCHEMA).withColumn(
        "passed", F.col("violations") == 0
    )


def refresh_gold(
    marts: dict[str, DataFrame], lake: str
) -> list[tuple[str, int, int, bool]]:
    """Stage, check and publish each mart on its own; ``(mart, rows, failed, published)``."""

    def publish(name: str, df: DataFrame):
        passed, rows, counts = publish_validated(df, f"{lake}/gold/{name}", tc.GOLD_CONTRACTS[name])
        return name, rows, sum(violations > 0 for _, violations in counts), passed

    done = tables.run_concurrently(
        {name: (lambda n=name, d=df: publish(n, d)) for name, df in marts.items()}
    )
    return [done[name] for name in marts]


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five marts, check each, and publish each one that passes."""
    ex = Extracts(spark, data_dir)
    with shared_marts(ex.orders, ex.prior_lines, catalog_of(ex), run_timestamp()) as marts:
        report = refresh_gold(marts, tables.job_folder(spark, "gold"))
    return spark.createDataFrame(
        report, "mart string, rows bigint, failed_rules int, published boolean"
    )


def merged_sources(ex: Extracts, file_status: DataFrame) -> dict[str, DataFrame]:
    """The six extracts with accepted deliveries merged in, by extract name.

    The first column of each source is what a delivery replaces: an order, product, aisle
    or department by its newest row, and a basket by all its lines in the newest file.
    """
    lines = landing.delivered_lines(ex.landing_lines)
    verdicts = file_status.select(
        "file_path",
        F.substring_index("file_path", "/", -1).alias("file_name"),
        (F.col("status") == landing.LOADED).alias("accepted"),
    )
    stamp = run_timestamp()
    merged = {}
    for name, contract in EXTRACT_CONTRACTS.items():
        table = ex.with_lineage(name)
        place = ("landed_at", "file_path")
        if contract not in (PRIOR_LINES, TRAIN_LINES):
            place += ("line_number",)
        rows = landing.accepted_rows(lines, verdicts, contract).withColumns(
            {"_ingestion_timestamp": stamp, "_source_file": F.lit(contract.file_name)}
        )
        delivered = conform.typed_like(rows, table, keep=place)
        merged[name] = conform.merge_delivered(table, delivered, contract.columns[0], place)
    return merged


def lakehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, then silver, then gold; nothing past the first failing layer is published.

    One row per table and layer. ``failed_rules`` counts broken rules, for bronze the
    files that their source contract rejects; it is NULL where a layer was not reached.
    Bronze publishes the rows of accepted files. Any rejected file ends the refresh there.
    Otherwise silver takes the extracts with all deliveries merged in, and gold is built
    from the published silver tables if every silver rule and relationship holds.
    """
    lake = tables.job_folder(spark, "lakehouse")
    ex = Extracts(spark, data_dir)
    status = land_bronze(spark, ex.landing_lines, lake)
    rejected = {
        r.table_name: r["count"]
        for r in status.where(F.col("status") != landing.LOADED).groupBy("table_name").count().collect()
    }
    rows = [("bronze", c.table_name, rejected.get(c.table_name, 0), True) for c in SOURCE_CONTRACTS]
    silver_tables = [*SILVER_CONTRACTS, "relationships"]
    passed = not rejected
    if passed:
        report = refresh_silver(spark, silver_candidates(merged_sources(ex, status)), lake)
        passed = all(violations == 0 for _, _, violations in report)
        for name in silver_tables:
            failed = sum(table == name and violations > 0 for table, _, violations in report)
            rows.append(("silver", name, failed, passed))
    else:
        rows += [("silver", name, None, False) for name in silver_tables]
    if passed:
        silver = [
            read_silver(spark, lake, name)
            for name in ("orders", "order_products_prior", "product_catalog")
        ]
        with shared_marts(*silver, run_timestamp()) as marts:
            for mart, _, failed, published in refresh_gold(marts, lake):
                rows.append(("gold", mart, failed, published))
    else:
        rows += [("gold", mart, None, False) for mart in tc.GOLD_CONTRACTS]
    return spark.createDataFrame(
        rows, "layer string, table_name string, failed_rules int, published boolean"
    )
