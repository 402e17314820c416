"""Versions of rows over time, built from dated changes, and lookups as of a moment.

A version is valid from ``valid_from`` (NULL: since ever) until just before ``valid_to``
(NULL: still). Changes of one key at one moment are reduced to one before versions are
ordered, so the window over a key holds its changes in time, not all its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _last_of_each_moment(changes: DataFrame, key: str, place: Sequence[str]) -> DataFrame:
    """``key, at, row``: of the rows that share a moment, the one with the largest place."""
    values = [c for c in changes.columns if c != key and c not in place]
    latest = changes.groupBy(key, F.col(place[0]).alias("at")).agg(
        F.max(F.struct(*place[1:], F.struct(*values).alias("row"))).alias("last")
    )
    return latest.select(key, "at", F.col("last.row").alias("row"))


def versions(changes: DataFrame, key: str, place: Sequence[str]) -> DataFrame:
    """One row per version: the columns of ``changes`` but ``place``, and its validity.

    ``place[0]`` is the time of a change (NULL: the first state) and the others break ties.
    A change that repeats the values before it starts no version; a return to earlier
    values does. ``is_current`` marks the last version.
    """
    values = [c for c in changes.columns if c != key and c not in place]
    in_time = Window.partitionBy(key).orderBy(F.asc_nulls_first("at"))
    changed = _last_of_each_moment(changes, key, place).withColumns(
        {"before": F.lag("row").over(in_time), "first": F.row_number().over(in_time) == 1}
    )
    kept = changed.where(F.col("first") | ~F.col("row").eqNullSafe(F.col("before")))
    return kept.select(
        key,
        *[F.col("row")[c].alias(c) for c in values],
        F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"),
        F.lead("at").over(in_time).isNull().alias("is_current"),
    )


def replaced_by_updates(
    base: DataFrame, updates: DataFrame, key: str, place: Sequence[str]
) -> DataFrame:
    """Every row that a table held over time, as updates replaced all rows of their key.

    ``base`` is the table at first, where a key may have several rows. Columns are those
    of ``base`` with ``valid_from`` and ``valid_to``.
    """
    delivered = versions(updates.select(*base.columns, *place), key, place).drop("is_current")
    first = delivered.groupBy(key).agg(F.min("valid_from").alias("valid_to"))
    since_ever = base.join(first, key, "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    return since_ever.select(*base.columns, "valid_from", "valid_to").unionByName(delivered)


def as_of(states: DataFrame, moment: dt.datetime) -> DataFrame:
    """Rows that were valid at ``moment``, without their validity."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    over = F.coalesce(F.col("valid_to") <= F.lit(moment), F.lit(False))
    return states.where(begun & ~over).drop("valid_from", "valid_to", "is_current")
