"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.storage import settled


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first()
    )


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("root"))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable. Each round hangs the larger
    neighbours of a node, then the smaller ones, below its smallest neighbour, until
    only stars remain; the number of rounds grows with the logarithm of the longest
    path. Self-links and repeated links do no harm.
    """
    stars = settled(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .where("node > parent")
        .distinct()
    )
    before = _fingerprint(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        large = (
            both.join(_nearest(both), "node")
            .where("parent > node")
            .select(F.col("parent").alias("node"), F.least("node", "root").alias("parent"))
            .distinct()
        )
        small = large.join(_nearest(large), "node")
        stars = settled(
            small.select("node", F.col("root").alias("parent"))
            .unionByName(small.select(F.col("parent").alias("node"), F.col("root").alias("parent")))
            .where("node > parent")
            .distinct()
        )
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("parent").alias("node")).distinct()
    return stars.select("node", F.col("parent").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
