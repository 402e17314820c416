"""Prefix trie of branched conversations, without writing the branches out.

A branch takes its first turns from the base conversation of its family and goes on with
its own. Every turn is known by a reference, 120 bits of the SHA-256 digest of its role and
text; texts themselves are never moved. A sequence of turns has a product: the combined
hashes of its turns, each with its depth. Products of neighbouring stretches combine to
that of the whole, so the product of a base's head is computed once and combined with those
of each branch's own turns. Conversations with equal products share a node.

That these nodes are right is then proved: if all members of every node have the same last
reference and the same product one turn earlier, then by induction over the depth their
turns are equal. Should any node fail, all products are made anew with another seed.

A conversation owns the nodes of which it is the smallest member; these are the last ones
on its path. Sums over subtrees are therefore sums over members of what each owns from
there on, which needs no walk through the tree. The turns of a conversation are kept in
blocks, so that a very long one is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.joins import join_counted
from basketlake.llm.storage import settled

#: Conversations of a family: ids with the same multiple of this below them.
FAMILY = 20
#: A branch takes fewer turns than this from its base.
HEADS = 4
#: Consecutive turn numbers that are handled together.
BLOCK = 256
#: Width of the id ranges in which the ids of equal conversations are gathered.
ID_RANGE = 1_000

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "product_a", "product_b"]
REFERENCE = ["ref_a", "ref_b"]
_EMPTY = hashlib.sha256(b"").hexdigest()


def _running(rows: DataFrame, order: list[Column], *, later: bool = False, **values: tuple) -> DataFrame:
    """Add running totals over the rows of a conversation up to each row.

    Each value is ``(column, aggregate, combine)``. Rows are totalled inside their block;
    the total of all earlier blocks (``later``: of all later ones) is combined with that.
    """
    whole = Window.unboundedPreceding
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(whole, 0)
    across = Window.partitionBy("conv_id").orderBy(F.desc("block") if later else F.asc("block"))
    across = across.rowsBetween(whole, -1)
    blocks = rows.groupBy("conv_id", "block").agg(
        *[aggregate(column).alias(name) for name, (column, aggregate, _) in values.items()]
    )
    before = blocks.select(
        "conv_id",
        "block",
        *[
            F.coalesce(aggregate(name).over(across), F.lit(0)).alias(f"{name}_before")
            for name, (_, aggregate, _) in values.items()
        ],
    )
    totals = rows.withColumns(
        {name: aggregate(column).over(inside) for name, (column, aggregate, _) in values.items()}
    ).join(before, ["conv_id", "block"])
    combined = {n: combine(F.col(n), F.col(f"{n}_before")) for n, (_, _, combine) in values.items()}
    return totals.withColumns(combined).drop(*[f"{name}_before" for name in values])


def _sum(column: Column) -> tuple:
    return column, F.sum, Column.__add__


def _product(column: Column) -> tuple:
    return column, F.bit_xor, Column.bitwiseXOR


def _turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, block, position`` (from 1), reference and words of every turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    turns = (
        conversations.where("conv_id is not null")
        .select(
            F.col("conv_id").cast("bigint"),
            F.col("turn").cast("bigint"),
            role.alias("role"),
            F.substring(text, 1, 40).alias("start"),
            digest.alias("digest"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
        )
        .withColumns(
            {
                "block": F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))),
                "ref_a": F.conv(F.substring("digest", 1, 15), 16, 10).cast("bigint"),
                "ref_b": F.conv(F.substring("digest", 16, 15), 16, 10).cast("bigint"),
            }
        )
        .drop("digest")
    )
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("start"), *map(F.asc, REFERENCE)]
    numbered = _running(turns, order, position=_sum(F.lit(1)))
    return numbered.select("conv_id", "block", "position", *REFERENCE, "words")


def _factors(seed: int) -> list[Column]:
    """The two hashes with which a turn at some depth enters a product."""
    return [F.xxhash64(F.lit(2 * seed + k), "depth", *REFERENCE) for k in range(2)]


def _members(turns: DataFrame, seed: int, family: int, heads: int) -> DataFrame:
    """One row for every depth of every branch: its node, last turn and product before that."""
    a, b = _factors(seed)
    head_turns = turns.where(F.col("position") < heads).withColumn("depth", F.col("position"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    bases = (
        head_turns.where(F.col("conv_id") % family == 0)
        .select(
            F.col("conv_id").alias("base"),
            F.struct(
                "depth",
                F.bit_xor(a).over(so_far).alias("product_a"),
                F.bit_xor(b).over(so_far).alias("product_b"),
                *REFERENCE,
                "words",
            ).alias("turn"),
        )
        .groupBy("base")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    )
    branches = (
        turns.groupBy("conv_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("head", F.crc32(F.col("conv_id").cast("string")) % heads)
        .withColumn("base", F.col("conv_id") - F.col("conv_id") % family)
        .join(bases, "base", "left")
        .withColumn("taken", F.expr("if(turns is null, array(), slice(turns, 1, int(head)))"))
        .select(
            "conv_id",
            "head",
            "taken",
            (F.size("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("length"),
        )
    )
    first_block = F.lit(-1).cast("bigint").alias("block")
    roots = branches.select(
        "conv_id",
        first_block,
        "length",
        *[F.lit(0).cast("bigint").alias(c) for c in [*NODE, *REFERENCE, "words"]],
    )
    taken = branches.select("conv_id", first_block, "length", F.inline("taken"))
    last = F.try_element_at("taken", F.lit(-1))
    plans = branches.select(
        "conv_id",
        "head",
        "length",
        F.size("taken").alias("n_taken"),
        *[F.coalesce(last[c], F.lit(0)).alias(f"taken_{c}") for c in NODE[1:]],
    )
    plans = turns.select("conv_id", "block").distinct().join(plans, "conv_id")
    own = (
        turns.join(plans, ["conv_id", "block"])
        .where("position > head")
        .withColumn("depth", F.col("position") - F.col("head") + F.col("n_taken"))
        .withColumns({"factor_a": a, "factor_b": b})
    )
    own = _running(
        own,
        [F.asc("depth")],
        product_a=_product(F.col("factor_a")),
        product_b=_product(F.col("factor_b")),
    )
    own = own.withColumns({c: F.col(c).bitwiseXOR(F.col(f"taken_{c}")) for c in NODE[1:]}).withColumn(
        "block", F.floor(F.col("depth") / BLOCK)
    )
    rows = roots.unionByName(taken).unionByName(own.select(*roots.columns))
    earlier = [F.when(F.col("depth") > 0, F.col(c).bitwiseXOR(f)) for c, f in zip(NODE[1:], (a, b), strict=True)]
    return rows.withColumns({"parent_a": earlier[0], "parent_b": earlier[1]})


def _nodes(members: DataFrame) -> DataFrame:
    """One row for each node, and whether its members are proved to be equal (``proved``)."""
    same = [*REFERENCE, "parent_a", "parent_b"]
    grouped = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"),
        F.max("length").alias("longest"),
        *[F.min(c).alias(c) for c in same],
        *[F.max(c).alias(f"max_{c}") for c in same],
    )
    proved = F.lit(True)
    for c in same:
        proved = proved & F.col(c).eqNullSafe(F.col(f"max_{c}"))
    return grouped.withColumn("proved", proved).drop(*REFERENCE, *[f"max_{c}" for c in same])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, whose rows follow each other in ascending order."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        values = [*[[x] for x in node], [digest.hexdigest()]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=[*NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for *key, ids in zip(*[batch[c].to_pylist() for c in [*NODE, "ids"]], strict=True):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append(row())
            node, digest = key, hashlib.sha256(ids.encode())
        yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
    if node is not None:
        yield row()


def _ends(members: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node.

    Ids are gathered in ranges of bounded width; the digest then reads the ranges in
    order and keeps none of them.
    """
    ranges = (
        members.where(F.col("depth") == F.col("length"))
        .withColumn("range", F.floor(F.col("conv_id") / ID_RANGE))
        .groupBy(*NODE, "range")
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    )
    ordered = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return ordered.select(*NODE, "ids").mapInArrow(
        _hash_ids, "depth bigint, product_a bigint, product_b bigint, ends_sha256 string"
    )


def conversation_trie(
    conversations: DataFrame, *, family: int = FAMILY, heads: int = HEADS
) -> DataFrame:
    """The trie of all branches, one row for each node, which is a distinct sequence of turns.

    Branch ``c`` consists of the first ``h`` turns of conversation ``c - c % family``, where
    ``h = crc32(c) % heads``, and of its own turns after its first ``h``. Columns:

    - ``conv_id``: smallest conversation that starts with these turns; ``depth``: their number
    - ``parent_conv_id``: that of the sequence without its last turn, null for the root
    - ``n_convs``: conversations that start with these turns; ``n_children``: nodes one deeper
    - ``n_leaves``: nodes without children from here on, itself included
    - ``saved_tokens``: words that need not be read again from here on if every node is read
      once rather than for each conversation
    - ``ends_sha256``: digest of the ids, joined by commas, of conversations that end here

    Only ``conv_id, turn, role`` and ``text`` are read. Turns are ordered by ``turn``, missing
    ones first, ties by role and by the start of the text; missing roles and texts are empty. Repeated
    rows are turns of their own. Rows without a conv_id are left out. An empty table gives
    an empty result.
    """
    turns = settled(_turns(conversations))
    seed = 0
    while True:
        members = settled(_members(turns, seed, family, heads))
        nodes = settled(_nodes(members))
        if nodes.where("not proved").isEmpty():
            break
        seed += 1

    owned = nodes.select(
        "conv_id",
        "depth",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        (F.col("longest") == F.col("depth")).cast("bigint").alias("leaf"),
    )
    onward = members.select("conv_id", "block", *NODE).join(owned, ["conv_id", "depth"], "left")
    onward = _running(
        onward.fillna(0, ["saved", "leaf"]),
        [F.desc("depth")],
        later=True,
        saved_tokens=_sum(F.col("saved")),
        n_leaves=_sum(F.col("leaf")),
    )
    subtrees = onward.groupBy(*NODE).agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves")
    )
    parent_node = [F.col("depth") - 1, F.col("parent_a"), F.col("parent_b")]
    below = nodes.where("depth > 0").select(
        *[c.alias(name) for c, name in zip(parent_node, NODE, strict=True)], F.col("conv_id").alias("child")
    )
    children = below.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    sized = settled(
        nodes.join(children, NODE, "left")
        .join(subtrees, NODE)
        .join(_ends(members), NODE, "left")
        .fillna(0, ["n_children"])
        .fillna(_EMPTY, ["ends_sha256"])
    )
    parents = join_counted(
        below,
        sized.where("n_children > 0").select(*NODE, "n_children", F.col("conv_id").alias("parent_conv_id")),
        NODE,
        uses="n_children",
        total=nodes.count(),
    ).select(F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), "parent_conv_id")
    return sized.join(parents, ["conv_id", "depth"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )
