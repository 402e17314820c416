"""Near-duplicate vectors, found by sorting along random hashes and comparing neighbours.

In each pass, vectors are sorted by a chain of random hashes. A hash turns the vector at
random and names the axis that it then points along most, so near vectors tend to agree
in many hashes in a row and to lie close together. Sorted vectors are cut into blocks, and
each block is compared with itself and with the one before it. A few passes with
other hashes find the pairs that one of them separates.

Vectors travel as 16-bit directions. They settle every pair but those within a rounding
error of the limit, for which the given vectors are read again. A pair that is compared in
several passes counts in the first. Pairs are never listed: tasks return, for each vector, the
number of its links and one vector that it hangs together with. Vectors of equal direction
are compared as one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.components import components
from basketlake.llm.joins import join_counted
from basketlake.llm.storage import settled, shared_folder

COSINE = 0.93
PASSES = 3
HASHES = 5
BLOCK = 2_048
#: Blocks that one group of rows holds, with the one before them.
TILE_BLOCKS = 8
SCALE = 32_767
_ROWS_AT_ONCE = 256


def _rotations(size: int) -> np.ndarray:
    """Random turns of the space, the same in every task: one for each pass and hash."""
    rng = np.random.default_rng(size)
    return np.stack(
        [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(PASSES * HASHES)]
    ).astype(np.float32)


def _keys(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Sort key of every vector in every pass: its hashes, the first in the highest digits."""
    keys = np.zeros((len(vectors), PASSES), np.int64)
    base = 2 * vectors.shape[1]
    hashes = min(HASHES, int(62 / np.log2(base)))
    rows = np.arange(len(vectors))
    for p in range(PASSES):
        for k in range(hashes):
            turned = vectors @ rotations[p * HASHES + k]
            axis = np.abs(turned).argmax(axis=1)
            keys[:, p] = keys[:, p] * base + 2 * axis + (turned[rows, axis] < 0)
    return keys


def _directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``vec_id, label, direction, keys``; the last two are missing if nothing can match."""
    rotations: dict[int, np.ndarray] = {}
    for batch in batches:
        arrays = batch["embedding"]
        labelled = batch["label"].is_valid().to_numpy(zero_copy_only=False)
        sizes = arrays.value_lengths().fill_null(0).to_numpy()
        values = arrays.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
        starts = np.cumsum(sizes) - sizes
        directions: list[bytes | None] = [None] * len(batch)
        keys: list[np.ndarray | None] = [None] * len(batch)
        for size in np.unique(sizes[labelled & (sizes > 0)]):
            rows = np.flatnonzero(labelled & (sizes == size))
            vectors = values[starts[rows][:, None] + np.arange(size)]
            with np.errstate(all="ignore"):
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            good = np.isfinite(vectors).all(axis=1)
            codes = np.rint(vectors[good] * SCALE).astype("<i2")
            if size not in rotations:
                rotations[size] = _rotations(size)
            places = _keys(codes.astype(np.float32), rotations[size])
            for i, row in enumerate(rows[good]):
                directions[row], keys[row] = codes[i].tobytes(), places[i]
        yield pa.RecordBatch.from_arrays(
            [
                batch["vec_id"],
                batch["label"],
                pa.array(directions, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            names=["vec_id", "label", "direction", "keys"],
        )


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``number`` in the given order; no task sorts more than a part of them."""
    inside = (1 << 33) - 1
    placed = settled(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("place", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    starts = starts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("place").bitwiseAND(F.lit(inside))
    return placed.join(F.broadcast(starts), "part").withColumn("number", number)


class _Block:
    """Vectors of one block as arrays."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["vec_id"].to_numpy()
        self.label = rows["label"].to_numpy()
        self.copies = rows["copies"].to_numpy().astype(np.float64)
        self.turn = rows["pass"].to_numpy()
        self.blocks = np.array(rows["blocks"].to_pylist(), np.int64).reshape(len(rows), PASSES)
        self.directions = rows["direction"].to_pylist()
        self.sizes = np.array([len(d) // 2 for d in self.directions])


def _joined(a: _Block, b: _Block) -> _Block:
    both = object.__new__(_Block)
    for name in ("ids", "label", "copies", "turn", "blocks", "sizes"):
        setattr(both, name, np.concatenate([getattr(a, name), getattr(b, name)]))
    both.directions = a.directions + b.directions
    return both


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Unite the groups of each pair; ``root`` names the smallest member of a group."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def _compare(rows: _Block, new: int, cosine: float) -> Iterator[tuple]:
    """Compare the last ``new`` rows with each other and with all before them.

    Yields columns ``vec_id, other, links, other_links, sure``.
    """
    n = len(rows.ids)
    links, root = np.zeros(n), np.arange(n)
    for size in np.unique(rows.sizes):
        of_size = np.flatnonzero(rows.sizes == size)
        codes = np.frombuffer(b"".join([rows.directions[k] for k in of_size]), "<i2")
        vectors = codes.reshape(len(of_size), size).astype(np.float32) / SCALE
        error = 2 * np.sqrt(size) / SCALE + size * 2.0**-22
        latest = np.flatnonzero(of_size >= n - new)
        for start in range(0, len(latest), _ROWS_AT_ONCE):
            some = latest[start : start + _ROWS_AT_ONCE]
            cosines = vectors[some] @ vectors.T
            i, j = np.nonzero(cosines >= cosine - error)
            sure = cosines[i, j] >= cosine + error
            i, j = of_size[some[i]], of_size[j]
            turn = rows.turn[i]
            keep = (j < i) & (rows.label[i] == rows.label[j]) & (turn == rows.turn[j])
            for p in range(PASSES - 1):
                met = np.abs(rows.blocks[i, p] - rows.blocks[j, p]) <= 1
                keep &= ~(met & (turn > p))
            i, j, sure = i[keep], j[keep], sure[keep]
            if not sure.all():
                a, b = i[~sure], j[~sure]
                yield rows.ids[a], rows.ids[b], rows.copies[b], rows.copies[a], np.zeros(len(a), bool)
            i, j = i[sure], j[sure]
            links += np.bincount(i, rows.copies[j], n) + np.bincount(j, rows.copies[i], n)
            root = _merge(root, i, j)
    found = np.flatnonzero(links)
    yield rows.ids[found], rows.ids[root[found]], links[found], np.zeros(len(found)), np.ones(len(found), bool)


def _links(cosine: float) -> Callable:
    def record(columns: tuple) -> pa.RecordBatch:
        ids, others, links, other_links, sure = columns
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids),
                pa.array(others),
                pa.array(links.astype(np.int64)),
                pa.array(other_links.astype(np.int64)),
                pa.array(sure),
            ],
            names=["vec_id", "other", "links", "other_links", "sure"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for (tile, number), rows in _blocks(batches):
            block = _Block(rows)
            adjacent = before is not None and before[0] == (tile, number - 1)
            if number // TILE_BLOCKS == tile:
                both = _joined(before[1], block) if adjacent else block
                yield from map(record, _compare(both, len(block.ids), cosine))
            before = (tile, number), block

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.Table]]:
    """Rows of each block in turn."""
    held, current = [], None
    for batch in batches:
        tiles, numbers = batch["tile"].to_numpy(), batch["block"].to_numpy()
        changes = np.flatnonzero(np.diff(tiles) | np.diff(numbers)) + 1
        for start, end in zip([0, *changes], [*changes, len(batch)], strict=True):
            if start == end:
                continue
            key = int(tiles[start]), int(numbers[start])
            if key != current and held:
                yield current, pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)


def _cosine(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def near_vectors(embeddings: DataFrame, *, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors of one label are linked if their cosine is at least ``cosine``. ``n_links``
    counts the others linked with a vector, ``component_id`` is the smallest vec_id that
    links lead to, and ``kept`` marks the vectors of that id. All links reported are real.
    A label of up to two blocks (4,096 vectors) is compared whole; in a larger one, a pair at the limit
    can be missed if all passes keep it apart.

    Only ``vec_id, embedding`` and ``label`` are read. Vectors without a label, missing or empty
    ones, those of length zero and those with a missing or non-finite component have no
    links; vectors of different sizes are not compared. Rows that repeat a vec_id count as one vector. Rows
    without a vec_id are left out. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    given = embeddings.where("vec_id is not null").select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>"),
        F.col("label").cast("bigint"),
    )
    coded = given.mapInArrow(
        _directions, "vec_id bigint, label bigint, direction binary, keys array<bigint>"
    )
    same = ["label", "size", "name_a", "name_b"]
    names = F.struct(
        F.when(F.col("keys").isNotNull(), F.col("label")).alias("label"),
        F.octet_length("direction").alias("size"),
        F.xxhash64("direction").alias("name_a"),
        F.xxhash64(F.lit(1), "direction").alias("name_b"),
        "keys",
    )
    vectors = settled(
        coded.groupBy("vec_id").agg(F.max(names).alias("name")).select("vec_id", "name.*")
    )
    linkable = vectors.where("label is not null")
    distinct = settled(
        linkable.groupBy(*same).agg(
            F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys")
        )
    )

    sorted_ = _numbered(
        distinct.select("first", "label", "size", F.posexplode("keys").alias("pass", "key")),
        ["pass", "size", "label", "key", "first"],
    )
    block = F.floor(F.col("number") / BLOCK)
    places = sorted_.groupBy("first").agg(
        F.array(*[F.max(F.when(F.col("pass") == p, block)) for p in range(PASSES)]).alias("blocks")
    )
    places = places.join(distinct.select("first", *same[2:], "copies"), "first")
    directions = coded.where("keys is not null").select("vec_id", "label", "direction")
    placed = (
        directions.join(places, F.col("vec_id") == F.col("first"))
        .where(F.xxhash64("direction") == F.col("name_a"))
        .dropDuplicates(["vec_id"])
        .select("vec_id", "label", "copies", "direction", "blocks", F.posexplode("blocks").alias("pass", "block"))
    )
    tile = F.floor(F.col("block") / TILE_BLOCKS)
    ends = F.col("block") % TILE_BLOCKS == TILE_BLOCKS - 1
    tiles = placed.withColumn(
        "tile", F.explode(F.when(ends, F.array(tile, tile + 1)).otherwise(F.array(tile)))
    )
    found = tiles.repartition("tile").sortWithinPartitions("tile", "block")
    folder = f"{shared_folder(spark)}/vector-links-{uuid.uuid4().hex[:12]}"
    found.mapInArrow(
        _links(cosine), "vec_id bigint, other bigint, links bigint, other_links bigint, sure boolean"
    ).write.parquet(folder)
    found = spark.read.parquet(folder)

    links = found.where("sure").select("vec_id", "other", "links")
    close = found.where("not sure")
    if not close.isEmpty():
        one = given.dropDuplicates(["vec_id"]).select("vec_id", "embedding")
        checked = (
            close.join(one, "vec_id")
            .join(one.select(F.col("vec_id").alias("other"), F.col("embedding").alias("second")), "other")
            .where(_cosine(F.col("embedding"), F.col("second")) >= cosine)
        )
        links = links.unionByName(checked.select("vec_id", "other", "links")).unionByName(
            checked.select(
                F.col("other").alias("vec_id"), F.col("vec_id").alias("other"), F.col("other_links").alias("links")
            )
        )
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    results = (
        distinct.join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), F.col("first") == F.col("vec_id"), "left")
        .drop("vec_id")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(
            *same,
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    linked = join_counted(linkable, results, same, uses="copies", total=vectors.count())
    alone = vectors.where("label is null").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return (
        linked.select(*alone.columns)
        .unionByName(alone)
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
