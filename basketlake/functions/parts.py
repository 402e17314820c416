"""Spreading large tables over tasks so that each task has a bounded number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups.
ROWS_PER_PART = 500_000


def parts_for(rows: DataFrame, per_part: int = ROWS_PER_PART) -> int:
    """Number of partitions that ``rows`` need, so that none grows with the table.

    ``rows`` are counted, which reads little of a stored table: give the table itself.
    """
    return rows.count() // per_part + 1
