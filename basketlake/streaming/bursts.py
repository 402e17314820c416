"""Watch delivered files arrive and report drops that fell silent before they were complete.

A burst is a run of arrivals in one drop folder without a silence of ``SILENCE`` between
them. The stream keeps one row of state per file, its latest arrival, and stores what each
micro-batch changed. Bursts are session windows over these arrivals, so a file read late
joins the bursts that it connects, and neither the order of reading nor a stop in between
changes the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlake.sources.contracts import ORDERS, PRIOR_LINES, TRAIN_LINES
from basketlake.streaming.landing_stream import Layout, delivery_stream, latest_rows, store_updates

SILENCE = dt.timedelta(minutes=15)
# Session windows join at touching ends, but a silence of exactly this length ends a burst.
_GAP = f"{SILENCE // dt.timedelta(microseconds=1) - 1} microseconds"
#: Files without which the orders of a drop cannot be used.
ORDER_FILES = tuple(sorted(c.file_name for c in (ORDERS, PRIOR_LINES, TRAIN_LINES)))
ARRIVAL_KEYS = ["drop_path", "file_name"]
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("drop_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def start_arrivals(
    spark: SparkSession, incoming: str, layout: Layout, files_per_trigger: int = 1000
) -> StreamingQuery:
    """Keep the latest arrival of every delivered file, accepted by bronze or not."""
    arrivals = (
        delivery_stream(spark, incoming, files_per_trigger)
        .where("landed_at is not null")
        .groupBy(
            F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("drop_path"),
            F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        )
        .agg(F.max("landed_at").alias("landed_at"))
    )
    return (
        arrivals.writeStream.outputMode("update")
        .foreachBatch(store_updates(layout.result("arrivals")))
        .option("checkpointLocation", layout.checkpoint("arrivals"))
        .trigger(availableNow=True)
        .start()
    )


def bursts(arrivals: DataFrame) -> DataFrame:
    """``drop_path, burst_start, burst_end, files, missing`` from one arrival per file.

    ``missing`` names the order files that had not arrived in the drop by the end of the
    burst, in this one or an earlier one.
    """
    here = {f"here_{i}": F.max(F.col("file_name") == name) for i, name in enumerate(ORDER_FILES)}
    found = arrivals.groupBy("drop_path", F.session_window("landed_at", _GAP)).agg(
        F.min("landed_at").alias("burst_start"),
        F.max("landed_at").alias("burst_end"),
        F.count(F.lit(1)).alias("files"),
        *[flag.alias(c) for c, flag in here.items()],
    )
    so_far = Window.partitionBy("drop_path").orderBy("burst_start").rowsBetween(Window.unboundedPreceding, 0)
    absent = [
        F.when(~F.max(c).over(so_far), F.lit(name)) for c, name in zip(here, ORDER_FILES, strict=True)
    ]
    return found.select(
        "drop_path", "burst_start", "burst_end", "files", F.array_compact(F.array(*absent)).alias("missing")
    )


def delivery_bursts(spark: SparkSession, layout: Layout, as_of: dt.datetime | None = None) -> DataFrame:
    """Bursts whose silence had lasted 15 minutes at ``as_of`` (now, if not given)."""
    arrivals = latest_rows(spark, layout.result("arrivals"), ARRIVAL_KEYS, ARRIVAL_SCHEMA)
    moment = F.current_timestamp() if as_of is None else F.lit(as_of)
    return bursts(arrivals).where(F.col("burst_end") + F.lit(SILENCE) <= moment)
