"""Bronze jobs: land delivered CSV files as all-text tables with lineage.

Every delivered file is checked against its source contract as a whole: a file with
a wrong header, a line with the wrong number of fields, or a numeric field that is
not plain decimal text is rejected and lands no row. Accepted rows keep their text
exactly (no trimming, no casting; an empty field is NULL) and gain
``_ingestion_timestamp`` (one load time per run) and ``_source_file`` (the file name).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators import conform, quality, table_contracts
from basketlake.sources import csv_files, landing, tables
from basketlake.sources.contracts import (
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    SOURCE_CONTRACTS,
    TRAIN_LINES,
    SourceContract,
)
from basketlake.sources.extracts import Extracts

FILE_STATUS_TABLE = "_file_status"


def load_time_literal() -> Column:
    """One load time for a whole run, fixed when the run starts."""
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def bronze_location(lake: str, table_name: str) -> str:
    return f"{lake.rstrip('/')}/bronze/{table_name}"


def land_bronze(spark: SparkSession, landing_df: DataFrame, lake: str) -> DataFrame:
    """Land every delivered file into the six bronze tables under ``lake``.

    Returns the per-file status table as stored (``file_path, table_name, status,
    data_rows``). Each table is replaced as a whole; a failed write leaves the
    previous version in place.
    """
    lines = landing.delivered_lines(landing_df).persist(StorageLevel.MEMORY_AND_DISK)
    verdicts = landing.file_verdicts(lines)
    try:
        verdicts.persist(StorageLevel.MEMORY_AND_DISK)
        stamp = load_time_literal()

        def land(contract):
            rows = landing.accepted_rows(lines, verdicts, contract)
            return lambda: tables.write_table(
                landing.with_lineage(rows, contract, stamp),
                bronze_location(lake, contract.table_name),
            )

        tables.run_concurrently({c.table_name: land(c) for c in SOURCE_CONTRACTS})
        tables.write_table(
            landing.file_status(verdicts), bronze_location(lake, FILE_STATUS_TABLE)
        )
    finally:
        verdicts.unpersist()
        lines.unpersist()
    return tables.read_table(spark, bronze_location(lake, FILE_STATUS_TABLE))


def ingest_file(
    spark: SparkSession, folder: str, contract: SourceContract, lake: str
) -> tuple[str, str]:
    """Land one delivered CSV file from disk: strict read, contract check, lineage, write.

    The file must have the contracted header and plain decimal text in its numeric
    columns, otherwise :class:`~basketlake.operators.quality.DataQualityError` is raised
    and nothing is written. Returns ``(file name, bronze table name)``.
    """
    raw = csv_files.read_raw_csv(spark, folder, contract)
    quality.enforce(raw, table_contracts.raw_contract(contract))
    stamped = landing.with_lineage(raw, contract, load_time_literal())
    tables.write_table(stamped, bronze_location(lake, contract.table_name))
    return contract.file_name, contract.table_name


def bronze_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all delivered files of a data folder; one status row per file."""
    lake = tables.job_folder(spark, "bronze")
    return land_bronze(spark, Extracts(spark, data_dir).landing_lines, lake)


def bronze_orders_rows(landing_df: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Rows of accepted ``orders.csv`` files as bronze text columns plus lineage."""
    lines = landing.delivered_lines(landing_df)
    verdicts = landing.file_verdicts(lines)
    rows = landing.accepted_rows(lines, verdicts, ORDERS)
    return landing.with_lineage(rows, ORDERS, load_time)


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze orders table from accepted order files and read it back."""
    lake = tables.job_folder(spark, "bronze-orders")
    rows = bronze_orders_rows(Extracts(spark, data_dir).landing_lines, load_time_literal())
    location = bronze_location(lake, ORDERS.table_name)
    tables.write_table(rows, location)
    return tables.read_table(spark, location)


def orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze order text conformed to typed orders with lenient casts, lineage kept."""
    rows = bronze_orders_rows(Extracts(spark, data_dir).landing_lines, load_time_literal())
    return conform.typed_orders(rows)


def _delivered_text(spark: SparkSession, data_dir: str, *contracts: SourceContract) -> DataFrame:
    """Bronze text rows of all accepted files of the given sources, with lineage."""
    lines = landing.delivered_lines(Extracts(spark, data_dir).landing_lines)
    verdicts = landing.file_verdicts(lines)
    parts = [
        landing.with_lineage(landing.accepted_rows(lines, verdicts, c), c, load_time_literal())
        for c in contracts
    ]
    return reduce(DataFrame.unionByName, parts)


def order_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze order-line text conformed to typed lines; ``_source_file`` tells the split."""
    return conform.typed_order_lines(_delivered_text(spark, data_dir, PRIOR_LINES, TRAIN_LINES))


def products_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze product text conformed to typed products, names kept as written."""
    return conform.typed_products(_delivered_text(spark, data_dir, PRODUCTS))


def csv_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed ``products.csv`` deliveries as text columns.

    A file contributes nothing if its header differs from the contract or any of its
    non-blank lines has another field count. Quoted names keep commas, doubled quotes
    and non-ASCII letters exactly as written.
    """
    lines = landing.delivered_lines(Extracts(spark, data_dir).landing_lines)
    verdicts = landing.file_verdicts(lines, check_numeric=False)
    rows = landing.accepted_rows(lines, verdicts, PRODUCTS)
    return rows.select("file_path", *PRODUCTS.columns)


def source_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop and source file: present, header as contracted, physical data lines.

    Every drop is expected to deliver all six files; absent files get a row with
    NULL header and line count. Blank lines count as physical lines here.
    """
    lines = landing.delivered_lines(Extracts(spark, data_dir).landing_lines)
    files = lines.groupBy("drop_path", "file_name").agg(
        F.count_if(F.col("line_number") > 1).cast("bigint").alias("data_lines"),
        F.max(
            F.when(
                F.col("line_number") == 1,
                F.col("text") == landing.expected_header(F.col("file_name")),
            )
        ).alias("header_ok"),
    )
    names = F.array(*[F.lit(c.file_name) for c in SOURCE_CONTRACTS])
    expected = lines.select("drop_path").distinct().select(
        "drop_path", F.explode(names).alias("file_name")
    )
    joined = expected.join(files, ["drop_path", "file_name"], "left")
    present = F.col("data_lines").isNotNull()
    return joined.select(
        "drop_path",
        "file_name",
        present.alias("present"),
        F.when(present, F.coalesce("header_ok", F.lit(False))).alias("header_ok"),
        "data_lines",
    )


def check_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields of delivered lines whose text is not a plain decimal number."""
    lines = landing.delivered_lines(Extracts(spark, data_dir).landing_lines)
    return landing.numeric_text_violations(lines)


def contract_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often deliveries break the raw source contract, per bronze table and rule."""
    return landing.raw_violations(landing.delivered_lines(Extracts(spark, data_dir).landing_lines))


def file_delays(landing_df: DataFrame) -> DataFrame:
    """Per delivered file: its drop, arrival and hours after the drop's first arrival."""
    files = landing_df.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    files = files.withColumn("drop_path", F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1))
    first = files.groupBy("drop_path").agg(F.min("landed_at").alias("first_arrival"))
    delay = (
        F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("first_arrival"))
    ) / F.lit(3_600_000_000.0)
    return files.join(first, "drop_path").select(
        "file_path", "drop_path", "landed_at", delay.alias("delay_hours")
    )


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived more than 24 hours after the first file of their drop."""
    delays = file_delays(Extracts(spark, data_dir).landing_lines)
    return delays.where(F.col("delay_hours") > 24)


def delivery_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file name: files, late files and arrival delay within their drops.

    The delay of a file is the hours after the first file of its drop; a file more
    than 24 hours behind is late. Used to size the streaming watermark per source.
    """
    delays = file_delays(Extracts(spark, data_dir).landing_lines).withColumn(
        "file_name", F.regexp_extract("file_path", r"([^/]*)$", 1)
    )
    return delays.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("delay_hours") > 24).alias("late_files"),
        F.avg("delay_hours").alias("mean_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
