"""Rescue the good lines of rejected deliveries and hold back the bad ones with reasons.

Bronze rejects a delivered file as a whole if a single line breaks its contract. Here the
lines of such files are sorted into two parts of an append-only table beside the bronze
tables: recovered lines, which :func:`bronze_rows` adds to what was landed, and
quarantined lines with the reason to tell the supplier.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.plans.bronze import FILE_STATUS_TABLE, bronze_location, load_time_literal
from basketlake.sources import landing, tables
from basketlake.sources.contracts import SourceContract
from basketlake.sources.extracts import Extracts

SALVAGE_TABLE = "_salvage"
RECOVERED_PART = "recovered"
QUARANTINE_PART = "quarantine"
LINE_COLUMNS = ("file_path", "table_name", "line_number", "reason", "fields", "line")
SALVAGE_SCHEMA = (
    "file_path string, table_name string, line_number bigint, reason string, "
    "fields array<string>, line string, _ingestion_timestamp timestamp"
)


def salvaged_lines(spark: SparkSession, lake: str, part: str) -> DataFrame:
    """All recovered or all quarantined lines under ``lake``."""
    return tables.read_batches(
        spark, bronze_location(lake, SALVAGE_TABLE), SALVAGE_SCHEMA, part=part
    )


def salvage_rejected_files(spark: SparkSession, landing_df: DataFrame, lake: str) -> int:
    """Add the lines of rejected files that are not stored yet; return their number.

    Recovered and quarantined lines are committed together. A run that stops midway leaves
    nothing behind, and a repeated run adds nothing.
    """
    lines = landing.delivered_lines(landing_df).persist(StorageLevel.MEMORY_AND_DISK)
    known = salvaged_lines(spark, lake, RECOVERED_PART).unionByName(
        salvaged_lines(spark, lake, QUARANTINE_PART)
    )
    rejected = landing.rejected_lines(lines, landing.file_verdicts(lines))
    added = (
        rejected.join(known.select("file_path", "line_number"), ["file_path", "line_number"], "left_anti")
        .select(*LINE_COLUMNS, load_time_literal().alias("_ingestion_timestamp"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        count = added.count()
        if count:
            tables.append_parts(
                {
                    RECOVERED_PART: added.where("reason is null"),
                    QUARANTINE_PART: added.where("reason is not null"),
                },
                bronze_location(lake, SALVAGE_TABLE),
            )
    finally:
        added.unpersist()
        lines.unpersist()
    return count


def bronze_rows(spark: SparkSession, lake: str, contract: SourceContract) -> DataFrame:
    """A bronze table with the recovered lines of rejected files, lineage included.

    Lines of a file that has since been accepted as a whole are not added again.
    """
    status = tables.read_table(spark, bronze_location(lake, FILE_STATUS_TABLE))
    loaded = status.where(F.col("status") == landing.LOADED).select("file_path")
    recovered = (
        salvaged_lines(spark, lake, RECOVERED_PART)
        .where(F.col("table_name") == contract.table_name)
        .join(loaded, "file_path", "left_anti")
        .select(
            *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(contract.columns)],
            "_ingestion_timestamp",
        )
    )
    stamped = landing.with_lineage(recovered, contract, F.col("_ingestion_timestamp"))
    return tables.read_table(spark, bronze_location(lake, contract.table_name)).unionByName(stamped)


def landing_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines of all rejected files; good ones have fields, others a reason."""
    lake = tables.job_folder(spark, "salvage")
    salvage_rejected_files(spark, Extracts(spark, data_dir).landing_lines, lake)
    parts = [salvaged_lines(spark, lake, part) for part in (RECOVERED_PART, QUARANTINE_PART)]
    return parts[0].unionByName(parts[1]).select(*LINE_COLUMNS)
