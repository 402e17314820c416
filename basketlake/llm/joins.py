"""Joins whose keys may be very unevenly used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key counts as common if more than one in this many rows has it, so there are fewer
#: common keys than this.
COMMON_SHARE = 10_000


def join_counted(
    rows: DataFrame, table: DataFrame, keys: list[str], *, uses: str, total: int
) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which holds each key once.

    ``uses`` is the column of ``table`` that says how many of the ``total`` rows have the
    key. The few common keys are broadcast, so that their rows stay where they are; all
    others are shuffled. The result lacks ``uses``.
    """
    common = F.col(uses) * F.lit(COMMON_SHARE) > F.lit(total)
    hot = F.broadcast(table.where(common).drop(uses))
    rest = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(rest.join(table.where(~common).drop(uses), keys))
