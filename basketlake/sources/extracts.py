"""Reading the typed extracts that stand in for the bronze and silver layers.

A data folder holds one Parquet table per extract: ``shop_orders``,
``order_products_prior``, ``order_products_train``, ``products``, ``aisles``,
``departments`` and ``landing_lines`` (raw CSV text lines of later deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.sources import contracts as sc

ORDERS_TABLE = "shop_orders"
PRIOR_LINES_TABLE = "order_products_prior"
TRAIN_LINES_TABLE = "order_products_train"
PRODUCTS_TABLE = "products"
AISLES_TABLE = "aisles"
DEPARTMENTS_TABLE = "departments"
LANDING_TABLE = "landing_lines"

# Extract table -> the source contract whose columns it carries.
EXTRACT_CONTRACTS = {
    ORDERS_TABLE: sc.ORDERS,
    PRIOR_LINES_TABLE: sc.PRIOR_LINES,
    TRAIN_LINES_TABLE: sc.TRAIN_LINES,
    PRODUCTS_TABLE: sc.PRODUCTS,
    AISLES_TABLE: sc.AISLES,
    DEPARTMENTS_TABLE: sc.DEPARTMENTS,
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Extracts:
    """Lazy accessors for the extracts of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.data_dir, name)

    def with_lineage(self, name: str) -> DataFrame:
        """An extract with the time its file was written and the file's name."""
        return self.table(name).select(
            "*",
            F.col("_metadata.file_modification_time").alias("_ingestion_timestamp"),
            F.col("_metadata.file_name").alias("_source_file"),
        )

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS_TABLE)

    @property
    def prior_lines(self) -> DataFrame:
        return self.table(PRIOR_LINES_TABLE)

    @property
    def train_lines(self) -> DataFrame:
        return self.table(TRAIN_LINES_TABLE)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS_TABLE)

    @property
    def aisles(self) -> DataFrame:
        return self.table(AISLES_TABLE)

    @property
    def departments(self) -> DataFrame:
        return self.table(DEPARTMENTS_TABLE)

    @property
    def landing_lines(self) -> DataFrame:
        return self.table(LANDING_TABLE)
