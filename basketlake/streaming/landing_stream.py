"""Structured Streaming over delivered CSV files.

Delivered files arrive in an *incoming* folder, one Parquet file per delivered CSV file
holding its lines (``file_path, line_number, line, landed_at``), in arrival order. Two
kinds of streaming query run over it:

* **Ingest** (:func:`start_ingest`): a ``foreachBatch`` query, one delivered file per
  trigger, that applies the bronze source contracts to each whole file, appends accepted
  rows to the six bronze tables and records every file's status. Each output is committed
  under the micro-batch id, so a batch replayed after a failure adds nothing. Accepted
  order and line rows are also handed on, typed, to a *landed* zone as complete
  ``batch=<id>`` folders (written aside, then renamed into place).
* **Aggregations** over the landed zone, with state in Spark's state store and progress
  in checkpoints: weekday-hour order counts, latest version per order, line counts per
  product and split, and orders per delivery day behind an event-time watermark.

Every query uses ``Trigger.AvailableNow``: it processes what has arrived and stops, so a
scheduler can run it repeatedly; progress is durable across stops and restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlake.operators import conform
from basketlake.sources import landing, tables
from basketlake.sources.contracts import ORDERS, PRIOR_LINES, SOURCE_CONTRACTS, TRAIN_LINES

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
LANDED_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
        T.StructField("source_set", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
STATUS_TABLE = "_file_status"
# Event-time lateness allowed for daily order counts: three days, and one second more so
# that a file exactly three days behind the newest day still counts (day granularity).
DAILY_WATERMARK_DELAY = "3 days 1 second"


class Layout:
    """Folders of one streaming lakehouse under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def bronze(self, table_name: str) -> str:
        return f"{self.root}/bronze/{table_name}"

    @property
    def status(self) -> str:
        return self.bronze(STATUS_TABLE)

    @property
    def landed_orders(self) -> str:
        return f"{self.root}/landed/orders"

    @property
    def landed_lines(self) -> str:
        return f"{self.root}/landed/order_lines"

    @property
    def landed_order_files(self) -> str:
        return f"{self.root}/landed/order_files"

    def result(self, name: str) -> str:
        return f"{self.root}/results/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def delivery_stream(spark: SparkSession, incoming: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame of delivered lines, whole files per micro-batch, oldest first."""
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(incoming)
    )


def newest_order_day(spark: SparkSession, layout: Layout, up_to: int) -> dt.date | None:
    """The newest delivery day of the order files accepted up to that batch."""
    statuses = tables.read_batches(spark, layout.status, STATUS_SCHEMA, up_to=up_to)
    accepted = statuses.where((F.col("table_name") == "orders") & (F.col("status") == landing.LOADED))
    return accepted.agg(F.max(event_day("file_path"))).first()[0]


def files_in_time(files: DataFrame, newest: dt.date | None) -> DataFrame:
    """Files of one batch whose day is at most three days older than any that arrived before.

    ``newest`` is the newest day of earlier batches. Each file is judged by its own place in
    the order of arrival, so the outcome does not depend on how files fall into batches.
    """
    # One row per delivered file of the batch.
    before = Window.orderBy("landed_at", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    day = event_day("file_path")
    ahead = F.greatest(F.max(day).over(before), F.lit(newest).cast("date"))
    late = F.coalesce(day < F.date_sub(ahead, 3), F.lit(False))
    return files.withColumn("_late", late).where(~F.col("_late")).drop("_late")


def ingest_batch(layout: Layout, batch: DataFrame, batch_id: int) -> None:
    """Land one micro-batch of delivered files: bronze rows, statuses, landed rows.

    The bronze tables and the two landed zones are independent, so they are written
    as concurrent jobs; the status table is written last, so a batch with status rows
    is complete.
    """
    number = batch_id + 1
    lines = landing.delivered_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        verdicts = landing.file_verdicts(lines).persist(StorageLevel.MEMORY_AND_DISK)
        stamp = F.current_timestamp()
        writes = {}
        for contract in SOURCE_CONTRACTS:
            rows = landing.with_lineage(
                landing.accepted_rows(lines, verdicts, contract), contract, stamp
            )
            location = layout.bronze(contract.table_name)
            writes[contract.table_name] = (
                lambda r=rows, loc=location: tables.commit_batch_once(r, loc, number)
            )
        orders = conform.typed_orders(
            landing.accepted_rows(lines, verdicts, ORDERS),
            keep=("file_path", "line_number", "landed_at"),
        )
        order_lines = None
        for contract, split in ((PRIOR_LINES, "prior"), (TRAIN_LINES, "train")):
            typed = conform.tag_split(
                conform.typed_order_lines(
                    landing.accepted_rows(lines, verdicts, contract),
                    keep=("file_path", "landed_at"),
                ),
                split,
            )
            order_lines = typed if order_lines is None else order_lines.unionByName(typed)

        def hand_on(rows: DataFrame, zone: str):
            if not rows.isEmpty():
                tables.publish_folder_once(rows.repartition("file_path"), f"{zone}/batch={number}")

        writes["landed_orders"] = lambda: hand_on(orders, layout.landed_orders)
        writes["landed_lines"] = lambda: hand_on(order_lines, layout.landed_lines)
        order_files = verdicts.where(F.col("accepted") & (F.col("file_name") == ORDERS.file_name))
        in_time = files_in_time(order_files, newest_order_day(batch.sparkSession, layout, number - 1))
        writes["landed_order_files"] = lambda: hand_on(
            in_time.select(*LANDED_FILES_SCHEMA.fieldNames()), layout.landed_order_files
        )
        tables.run_concurrently(writes)
        status = landing.file_status(verdicts).join(
            verdicts.select("file_path", "landed_at"), "file_path"
        )
        tables.commit_batch_once(status, layout.status, number)
        verdicts.unpersist()
    finally:
        lines.unpersist()


def start_ingest(
    spark: SparkSession, incoming: str, layout: Layout, files_per_trigger: int = 1
) -> StreamingQuery:
    """Start the ingest query over ``incoming``; it stops once caught up."""
    return (
        delivery_stream(spark, incoming, files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(layout, df, batch_id))
        .option("checkpointLocation", layout.checkpoint("ingest"))
        .trigger(availableNow=True)
        .start()
    )


def file_statuses(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row per landed file: ``file_path, table_name, status, data_rows``."""
    return tables.read_batches(spark, layout.status, STATUS_SCHEMA).select(
        "file_path", "table_name", "status", "data_rows"
    )


def _landed(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of a landed zone; without ``files_per_trigger``, all that has arrived at once."""
    tables.ensure_folder(spark, folder)
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _replace_result(location: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_table(batch, location)

    return write


def store_updates(location: str):
    """foreachBatch sink appending the keys a batch updated, once per batch id.

    Update-mode aggregations emit the new state of every key a batch touched. Each
    batch is stored as its own committed part tagged with the batch id (a replayed
    batch finds its part and adds nothing); readers keep the newest row per key. A
    batch therefore costs what it changed, not the size of the result table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.commit_batch_once(batch.withColumn("_batch", F.lit(batch_id)), location, batch_id + 1)

    return write


def latest_rows(spark: SparkSession, location: str, keys: list[str], schema: T.StructType):
    """Newest stored row per key of an append-updates table (NULL keys are one group)."""
    stored = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
    parts = tables.read_batches(spark, location, stored)
    values = [c for c in schema.fieldNames() if c not in keys and c != "_batch"]
    newest = parts.groupBy(*keys).agg(F.max(F.struct("_batch", *values)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_temporal_volume(spark: SparkSession, layout: Layout) -> StreamingQuery:
    """Weekday-hour order counts over landed orders (complete output, state in the store)."""
    counts = (
        _landed(spark, layout.landed_orders, LANDED_ORDERS_SCHEMA)
        .where(F.col("eval_set").isin("prior", "train", "test"))
        .groupBy("order_dow", "order_hour_of_day")
        .agg(F.count("order_id").alias("order_count"))
    )
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_replace_result(layout.result("temporal_volume")))
        .option("checkpointLocation", layout.checkpoint("temporal_volume"))
        .trigger(availableNow=True)
        .start()
    )


LATEST_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("versions", T.LongType()),
    ]
)


def start_orders_latest(spark: SparkSession, layout: Layout) -> StreamingQuery:
    """Latest delivered version per order id, upserted into a table per micro-batch.

    The state store keeps, per order id, the greatest ``(landed_at, file_path,
    line_number)`` version and the number of versions seen; update mode emits only the
    order ids a batch touched, which are merged into the stored table.
    """
    cols = list(ORDERS.columns)
    latest = (
        _landed(spark, layout.landed_orders, LANDED_ORDERS_SCHEMA)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max(F.struct("landed_at", "file_path", "line_number", *cols)).alias("v"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select(*[F.col(f"v.{c}").alias(c) for c in cols], F.col("v.file_path"), "versions")
    )
    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(store_updates(layout.result("orders_latest")))
        .option("checkpointLocation", layout.checkpoint("orders_latest"))
        .trigger(availableNow=True)
        .start()
    )


PRODUCT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("source_set", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)
PRODUCT_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("source_set", T.StringType()),
        T.StructField("orders", T.LongType()),
    ]
)


def start_product_line_counts(spark: SparkSession, layout: Layout) -> list[StreamingQuery]:
    """Running line counts and distinct-order counts per (product, split).

    Distinct counts are not a streaming aggregate, so a second query first drops
    repeated (product, split, order) rows with a stateful de-duplication and then counts.
    """
    lines = _landed(spark, layout.landed_lines, LANDED_LINES_SCHEMA)
    line_counts = lines.groupBy("product_id", "source_set").agg(F.count(F.lit(1)).alias("lines"))
    order_counts = (
        lines.where(F.col("order_id").isNotNull())
        .dropDuplicates(["product_id", "source_set", "order_id"])
        .groupBy("product_id", "source_set")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return [
        line_counts.writeStream.outputMode("update")
        .foreachBatch(store_updates(layout.result("product_lines")))
        .option("checkpointLocation", layout.checkpoint("product_lines"))
        .trigger(availableNow=True)
        .start(),
        order_counts.writeStream.outputMode("update")
        .foreachBatch(store_updates(layout.result("product_orders")))
        .option("checkpointLocation", layout.checkpoint("product_orders"))
        .trigger(availableNow=True)
        .start(),
    ]


DAILY_SCHEMA = T.StructType(
    [T.StructField("event_day", T.DateType()), T.StructField("orders", T.LongType())]
)


def event_day(file_path) -> F.Column:
    """The ``<day>`` folder of a delivery path ``landing/<day>/drop_<n>/<file>``."""
    return F.to_date(F.regexp_extract(file_path, r"^landing/([^/]+)/", 1))


def start_daily_order_counts(spark: SparkSession, layout: Layout) -> StreamingQuery:
    """Orders delivered per drop day behind an event-time watermark.

    The watermark trails the newest delivery day by three days, and the state of a day is
    removed once the watermark passes it. Ingest has left out the files that were late when
    they arrived (:func:`files_in_time`), so all files that have landed are taken at once.
    Every accepted file counts with its data rows, so one that holds only a header moves the
    watermark too. Counts are upserted per micro-batch.
    """
    daily = (
        _landed(spark, layout.landed_order_files, LANDED_FILES_SCHEMA)
        .withColumn("event_day", event_day(F.col("file_path")))
        .withColumn("event_time", F.col("event_day").cast("timestamp"))
        .withWatermark("event_time", DAILY_WATERMARK_DELAY)
        .groupBy("event_time", "event_day")
        .agg(F.sum("data_rows").alias("orders"))
        .select("event_day", "orders")
    )
    return (
        daily.writeStream.outputMode("update")
        .foreachBatch(store_updates(layout.result("daily_orders")))
        .option("checkpointLocation", layout.checkpoint("daily_orders"))
        .trigger(availableNow=True)
        .start()
    )


def late_order_files(spark: SparkSession, layout: Layout) -> DataFrame:
    """Accepted order files whose day trailed the newest earlier day by over three days.

    Applies the same rule as the watermark of :func:`start_daily_order_counts` to the
    file statuses, in arrival order: ``event_day, late_files``.
    """
    statuses = tables.read_batches(spark, layout.status, STATUS_SCHEMA)
    files = statuses.where(
        (F.col("table_name") == "orders") & (F.col("status") == landing.LOADED)
    ).select("file_path", "landed_at", event_day(F.col("file_path")).alias("event_day"))
    arrival = F.struct("landed_at", "file_path")
    # One row per delivery day: when the first file arrived that is over three days newer.
    newer = Window.orderBy(F.unix_date("event_day")).rangeBetween(4, Window.unboundedFollowing)
    overtaken = (
        files.where(F.col("event_day").isNotNull())
        .groupBy("event_day")
        .agg(F.min(arrival).alias("first"))
        .select("event_day", F.min("first").over(newer).alias("overtaken"))
    )
    late = files.join(overtaken, "event_day").where(arrival > F.col("overtaken"))
    return late.groupBy("event_day").agg(F.count(F.lit(1)).alias("late_files"))


def daily_order_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """``event_day, orders, late_files, closed`` of every delivery day seen so far.

    The count of a closed day is final: the newest day is over three days ahead, so whatever
    still arrives for it is late. Other days may grow.
    """
    counts = latest_rows(spark, layout.result("daily_orders"), ["event_day"], DAILY_SCHEMA)
    days = counts.join(late_order_files(spark, layout), "event_day", "full")
    newest = days.agg(F.max("event_day").alias("newest"))
    return days.join(F.broadcast(newest)).select(
        "event_day",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("late_files", F.lit(0)).cast("bigint").alias("late_files"),
        (F.col("event_day") < F.date_sub("newest", 3)).alias("closed"),
    )


ORDER_BASKETS_SCHEMA = T.StructType(
    [
        T.StructField("drop_path", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("products", T.ArrayType(T.LongType())),
        T.StructField("lines", T.LongType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)


def start_order_baskets(spark: SparkSession, layout: Layout) -> StreamingQuery:
    """Delivered orders completed with the products of their drop, whichever arrives first.

    Order rows and line rows become one stream, and the state of each order in a drop is a
    combination of both that does not depend on their order: the last row of the order, the
    distinct products, the number of lines and the latest arrival. State is kept for
    good, since lines may come any number of days late. Lines whose order has not arrived yet
    wait in the result table without an order row; :func:`order_baskets` leaves them out.
    """
    drop = F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("drop_path")
    order = F.struct("line_number", "user_id", "order_number").alias("order")
    orders = _landed(spark, layout.landed_orders, LANDED_ORDERS_SCHEMA).select(
        drop, "order_id", "landed_at", order, F.lit(None).cast("bigint").alias("product_id"), F.lit(0).alias("line")
    )
    lines = _landed(spark, layout.landed_lines, LANDED_LINES_SCHEMA).select(
        drop,
        "order_id",
        "landed_at",
        F.lit(None).cast("struct<line_number:bigint,user_id:bigint,order_number:int>").alias("order"),
        "product_id",
        F.lit(1).alias("line"),
    )
    baskets = (
        orders.unionByName(lines)
        .where(F.col("order_id").isNotNull())
        .groupBy("drop_path", "order_id")
        .agg(
            F.max("order").alias("order"),
            F.sort_array(F.collect_set("product_id")).alias("products"),
            F.sum("line").alias("lines"),
            F.max("landed_at").alias("completed_at"),
        )
    )
    return (
        baskets.writeStream.outputMode("update")
        .foreachBatch(store_updates(layout.result("order_baskets")))
        .option("checkpointLocation", layout.checkpoint("order_baskets"))
        .trigger(availableNow=True)
        .start()
    )


def order_baskets(spark: SparkSession, layout: Layout) -> DataFrame:
    """Orders with their products as far as both have arrived."""
    stored = T.StructType(
        [
            *ORDER_BASKETS_SCHEMA.fields[:2],
            T.StructField("order", T.StructType([LANDED_ORDERS_SCHEMA[c] for c in ("line_number", "user_id", "order_number")])),
            *ORDER_BASKETS_SCHEMA.fields[4:],
        ]
    )
    rows = latest_rows(spark, layout.result("order_baskets"), ["drop_path", "order_id"], stored)
    rows = rows.where(F.col("order").isNotNull())
    return rows.select("*", "order.*").select(*ORDER_BASKETS_SCHEMA.fieldNames())


AGGREGATIONS = (
    start_temporal_volume,
    start_orders_latest,
    start_product_line_counts,
    start_daily_order_counts,
    start_order_baskets,
)


def run_all(
    spark: SparkSession,
    incoming: str,
    layout: Layout,
    files_per_trigger: int = 1,
    aggregations=AGGREGATIONS,
) -> None:
    """Run the ingest query, then the given aggregations, each until caught up.

    More files per trigger raise throughput and do not change any result.
    """
    _run(start_ingest(spark, incoming, layout, files_per_trigger))
    for start in aggregations:
        started = start(spark, layout)
        for query in started if isinstance(started, list) else [started]:
            _run(query)


# Result tables kept as appended updates, with their keys.
UPDATE_KEYS = {
    "orders_latest": ["order_id"],
    "product_lines": ["product_id", "source_set"],
    "product_orders": ["product_id", "source_set"],
    "daily_orders": ["event_day"],
}


def result(spark: SparkSession, layout: Layout, name: str, schema) -> DataFrame:
    """Current content of a streaming result table (empty before the first batch)."""
    if name in UPDATE_KEYS:
        return latest_rows(spark, layout.result(name), UPDATE_KEYS[name], _struct(spark, schema))
    if tables.current_version_path(spark, layout.result(name)) is None:
        return spark.createDataFrame([], schema)
    return tables.read_table(spark, layout.result(name))


def _struct(spark: SparkSession, schema) -> T.StructType:
    if isinstance(schema, T.StructType):
        return T.StructType(list(schema.fields))
    return spark.createDataFrame([], schema).schema
