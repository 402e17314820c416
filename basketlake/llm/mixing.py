"""Mix documents from a tree of sources to target weights.

The token budget goes down the tree level by level in proportion to weights. A node never
gets more than its documents can give in the allowed number of epochs; what it cannot use
goes to its siblings, and only what a whole family cannot use goes to its parent's
siblings. Each leaf then takes whole epochs and a prefix of one more epoch, in an order
fixed by a seed.

The end of that prefix is found from sums over 4,096 slices of the order, so a leaf with
most of the documents is never sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.joins import join_counted
from basketlake.llm.storage import settled

SLICE_BITS = 12
#: Stands in ``weights`` for every value of a level that is not listed.
OTHERS = "*"


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    known = weights.get(level)
    if not known:
        return F.lit(1.0)
    pairs = [F.lit(x) for name, weight in known.items() for x in (name, float(weight))]
    others = F.lit(float(known.get(OTHERS, 0)))
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.coalesce(level, F.lit(""))), others)


def _sibling_weight(level: str, family: Sequence[str], weights: Mapping[str, Mapping[str, float]]) -> Column:
    """Weight of a node; values without an entry share that of ``OTHERS`` by their capacity."""
    known = weights.get(level)
    if not known:
        return F.lit(1.0)
    capacity = F.when(~F.col(level).isin(list(known)), F.col("capacity"))
    together = F.sum(capacity).over(Window.partitionBy(*(family or [F.lit(0)])))
    share = F.coalesce(F.try_divide(capacity, together), F.lit(0.0))
    weight = _weight(level, weights)
    return F.when(capacity.isNull(), weight).otherwise(weight * share)


def share_out(nodes: DataFrame, family: Sequence[str]) -> DataFrame:
    """Add ``budget`` to siblings that share ``total`` by ``weight``, each up to ``capacity``.

    Siblings are rows with equal ``family`` columns. Those whose capacity is reached at the
    final level of tokens per weight are full; the rest share what remains.
    """
    siblings = Window.partitionBy(*(family or [F.lit(0)]))
    ordered = siblings.orderBy("fill", "name")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    needed = F.coalesce(F.sum("capacity").over(before), F.lit(0.0)) + F.col("fill") * F.sum("weight").over(onward)
    full = F.col("full")
    left = F.col("total") - F.sum(F.when(full, F.col("capacity")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(siblings)
    return (
        nodes.withColumn("fill", F.coalesce(F.try_divide("capacity", "weight"), F.lit(0.0)))
        .withColumn("full", needed <= F.col("total"))
        .withColumn(
            "budget",
            F.when(full, F.col("capacity")).otherwise(
                F.greatest(left, F.lit(0.0)) * F.col("weight") / F.nullif(open_weight, F.lit(0.0))
            ),
        )
        .drop("fill", "full")
    )


def leaf_budgets(
    supply: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Tokens to take from each leaf; ``supply`` has one row for each leaf with ``tokens``."""
    open_leaves = supply
    for level in levels:
        open_leaves = open_leaves.where(_weight(level, weights) > 0)
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    shared = open_leaves.withColumn("total", budget_share * total)
    for depth, level in enumerate(levels):
        family, path = list(levels[:depth]), list(levels[: depth + 1])
        nodes = shared.groupBy(*path).agg(
            (F.sum("tokens") * float(max_epochs)).alias("capacity"), F.first("total").alias("total")
        )
        nodes = nodes.withColumn("weight", _sibling_weight(level, family, weights)).withColumn("name", F.col(level))
        found = share_out(nodes, family).select(*[F.col(p).alias(f"_{p}") for p in path], "budget")
        same = F.lit(True)
        for p in path:
            same = same & F.col(p).eqNullSafe(F.col(f"_{p}"))
        shared = shared.drop("total").join(found, same).select(
            *supply.columns, F.col("budget").alias("total")
        )
    return shared.withColumnRenamed("total", "budget")


def mixed_documents(
    documents: DataFrame,
    levels: Mapping[str, Column],
    *,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 17,
) -> DataFrame:
    """``document`` (the whole row), the ``levels``, ``n_tokens`` and ``uses`` for every row.

    ``levels`` names the tree from the top down with an expression over ``documents`` for
    each level. ``weights`` gives the weight of values by level; levels without an entry
    weigh all values alike. Each value missing from an entry gets the weight of ``OTHERS``
    there, which such siblings share by their tokens, or nothing without one. The budget is
    ``budget_share`` times all tokens, where four bytes of text count as a token.
    ``uses`` says in how many epochs a document takes part, from 0 to ``max_epochs``.

    A missing level value is a value of its own (written ``""`` in ``weights``); a missing
    text has no tokens. Rows with the same doc_id are taken or left together. Columns of
    ``documents`` may have any names. An empty table gives an empty result.
    """
    weights = weights or {}
    names = list(levels)
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0))
    inner = {name: F.coalesce(value.cast("string"), F.lit("")) for name, value in levels.items()}
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("doc_id").alias("_key"),
        F.ceil(size / 4).cast("bigint").alias("n_tokens"),
        *[value.alias(name) for name, value in inner.items()],
    )
    light = settled(rows.drop("document"))
    leaves = settled(
        light.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("n_rows"))
    )
    supply = leaves.drop("n_rows")
    plan = settled(
        leaf_budgets(supply, names, weights, budget_share, max_epochs)
        .where("tokens > 0")
        .withColumn("epochs", F.least(F.floor(F.col("budget") / F.col("tokens")), F.lit(max_epochs)))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    )

    place = F.xxhash64(F.lit(seed), "epochs", "_key")
    slice_no = F.shiftrightunsigned("place", 64 - SLICE_BITS)
    # The order runs by slice and then by place, which orders unsigned hashes.
    placed = light.join(plan, names).withColumn("place", place).withColumn("slice", slice_no)
    slices = placed.groupBy(*names, "slice").agg(
        F.sum("n_tokens").alias("slice_tokens"), F.first("rest").alias("rest")
    )
    running = Window.partitionBy(*names).orderBy("slice")
    border = (
        slices.withColumn("reached", F.sum("slice_tokens").over(running))
        .withColumn("earlier", F.col("reached") - F.col("slice_tokens"))
        .where("earlier < rest and reached >= rest")
        .select(*names, "slice", "earlier")
    )
    inside = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_place = Window.partitionBy(*names, "place")
    ends = (
        placed.join(border, [*names, "slice"])
        .withColumn(
            "ahead",
            F.col("earlier") + F.sum("n_tokens").over(inside) - F.sum("n_tokens").over(same_place),
        )
        .where("ahead < rest")
        .groupBy(*names)
        .agg(F.max("slice").alias("last_slice"), F.max("place").alias("last_place"))
    )
    cuts = settled(plan.join(ends, names, "left").select(*names, "epochs", "last_slice", "last_place"))

    joined = join_counted(
        rows, leaves.drop("tokens").join(cuts, names, "left"), names, uses="n_rows", total=light.count()
    )
    joined = joined.withColumn("place", place).withColumn("slice", slice_no)
    in_prefix = (F.col("slice") < F.col("last_slice")) | (
        (F.col("slice") == F.col("last_slice")) & (F.col("place") <= F.col("last_place"))
    )
    uses = F.coalesce(F.col("epochs") + F.coalesce(in_prefix, F.lit(False)).cast("int"), F.lit(0))
    return joined.select("document", *names, "n_tokens", uses.cast("int").alias("uses"))
