"""Exact Jaccard join of documents on word n-grams.

Two documents link when their sets of n-grams overlap by a given percentage of the
union. Linked documents share one of their first few n-grams in any fixed order
(prefix filter); the order used here puts long, and so rare, n-grams first. Documents
with a common n-gram there form a tile, in which only documents of similar size are
compared. A bitmap of the parity of hashed n-grams bounds each overlap from above: two
sets differ in at least as many elements as their bitmaps differ in bits. What passes
is decided by intersecting the sorted n-gram arrays.

Documents with equal sets are handled once. Tiles above ``TILE_ROWS`` rows are cut into
blocks that meet pairwise, so that no task holds an unbounded group, and no tile gives
out more links than it has rows: a document that is already connected is not compared
with others of its cluster again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.components import components
from basketlake.llm.storage import settled
from basketlake.llm.words import mix, text_slices, window_hashes, word_hashes

TILE_ROWS = 4096
MIN_BITS = 256

_U = np.uint64
_LONG = pa.int64()


def shingle_sets(
    batch: pa.RecordBatch, width: int, column: str = "text"
) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram ids of each row; shorter texts count as one n-gram.

    The top byte of an id falls with the n-gram's length, so long ones sort first.
    """
    hashes, lengths, first = word_hashes(batch.column(column))
    reach = np.concatenate([[0], np.cumsum(lengths)])
    ids = window_hashes(hashes, width)
    size = reach[width:] - reach[: len(reach) - width] if len(ids) else reach[:0]
    ids = ((255 - np.minimum(size, 255)).astype(_U) << _U(56)) | (ids >> _U(8))
    for start, stop in zip(first[:-1], first[1:], strict=True):
        if stop - start >= width:
            yield np.unique(ids[start : stop - width + 1])
        elif stop > start:
            whole = window_hashes(hashes[start:stop], int(stop - start)) >> _U(8)
            yield whole | _U((255 - min(int(reach[stop] - reach[start]), 255)) << 56)
        else:
            yield np.zeros(0, _U)


def parity_bits(ids: np.ndarray) -> np.ndarray:
    """Bitmap of a set, at least as many bits as elements: parity of the ids in each bit."""
    width = max(MIN_BITS, 1 << int(len(ids) - 1).bit_length())
    counts = np.bincount((ids & _U(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(_U)


def _signatures(width: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, names, bits, keys = [], [], [], []
            for ids in shingle_sets(batch, width):
                n = len(ids)
                sizes.append(n)
                names.append(int(np.bitwise_xor.reduce(mix(ids)).view(np.int64)) if n else 0)
                bits.append(parity_bits(ids).tobytes() if n else b"")
                keys.append(ids[: n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, _LONG),
                    pa.array(names, _LONG),
                    pa.array(bits, pa.binary()),
                    pa.array(keys, pa.list_(_LONG)),
                ],
                names=["doc_id", "n_shingles", "set_name", "bits", "keys"],
            )

    return run


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """The same parity bitmap at a smaller width."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def tile_links(
    sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int, exact: Callable | None = None
) -> Iterator[tuple[int, int]]:
    """Pairs (row, earlier row) that connect what may link in one tile.

    Rows come in order of size. Only rows that no cluster has taken yet are compared,
    by the bitmap bound and then by ``exact(row, rows)`` where it is given.
    """
    words = np.array([len(b) for b in bitmaps])
    tables: dict[int, tuple[int, np.ndarray]] = {}
    free = np.ones(len(sizes), dtype=bool)
    for seed in range(len(sizes)):
        if not free[seed]:
            continue
        free[seed] = False
        queue = [seed]
        while queue:
            row = queue.pop()
            n = int(sizes[row])
            low = int(np.searchsorted(sizes, -(-percent * n // 100)))
            high = int(np.searchsorted(sizes, 100 * n // percent, side="right"))
            rows = low + np.flatnonzero(free[low:high])
            if not len(rows):
                continue
            level = int(words[low])
            if level not in tables:
                begin, end = np.searchsorted(words, [level, 2 * level + 1])
                tables[level] = (int(begin), np.stack([_fold(b, level) for b in bitmaps[begin:end]]))
            begin, table = tables[level]
            apart = np.bitwise_count(table[rows - begin] ^ table[row - begin]).sum(axis=1)
            # |A & B| = (|A| + |B| - |A ^ B|) / 2, compared with percent of the union
            total = sizes[rows] + n
            rows = rows[100 * (total - apart) >= percent * (total + apart)]
            if exact is not None and len(rows):
                rows = rows[exact(row, rows)]
            free[rows] = False
            queue.extend(rows.tolist())
            for other in rows.tolist():
                yield other, seed


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same key, across batch borders."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if start == stop:
                continue
            if held and held[-1].column(key)[-1].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _links(percent: int, verify: bool) -> Callable:
    """Link the rows of each tile; columns tile, doc_id, n_shingles, bits[, ids]."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for table in _runs(batches, "tile"):
            if len(table) < 2:
                continue
            sizes = table["n_shingles"].to_numpy()
            order = np.argsort(sizes, kind="stable")
            docs = table["doc_id"].to_numpy()[order]
            bits = table["bits"].to_pylist()
            bitmaps = [np.frombuffer(bits[i], _U) for i in order]
            exact = None
            if verify:
                packed = table["ids"].to_pylist()
                exact = _intersections([np.frombuffer(packed[i], _U) for i in order], percent)
            for a, b in tile_links(sizes[order], bitmaps, percent, exact):
                left.append(docs[a])
                right.append(docs[b])
            if len(left) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(left, _LONG), pa.array(right, _LONG)], ["a", "b"])
                left, right = [], []
        yield pa.RecordBatch.from_arrays([pa.array(left, _LONG), pa.array(right, _LONG)], ["a", "b"])

    return run


def _intersections(sets: list[np.ndarray], percent: int) -> Callable:
    """Exact link test of one row against others by intersecting sorted arrays."""

    def test(row: int, rows: np.ndarray) -> np.ndarray:
        own = sets[row]
        out = np.zeros(len(rows), dtype=bool)
        for start in range(0, len(rows), 256):
            part = [sets[i] for i in rows[start : start + 256]]
            ends = np.cumsum([len(s) for s in part])
            ids = np.concatenate(part)
            at = np.minimum(np.searchsorted(own, ids), len(own) - 1)
            common = np.diff(np.concatenate([[0], np.cumsum(own[at] == ids)[ends - 1]]))
            union = len(own) + np.diff(np.concatenate([[0], ends])) - common
            out[start : start + 256] = 100 * common >= percent * union
        return out

    return test


def _tiled(rows: DataFrame, group: list[str], count: Column) -> DataFrame:
    """Add ``tile``: one for each group, or pairs of blocks where a group is large."""
    blocks = F.ceil(count / F.lit(TILE_ROWS)).cast("int")
    own = F.pmod(F.xxhash64("doc_id", F.lit("block")), "blocks").cast("int")
    return (
        rows.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("tile", F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other")))
        .drop("blocks", "own", "other", *group)
    )


def _linked(tiles: DataFrame, percent: int, verify: bool) -> DataFrame:
    dealt = tiles.repartition("tile").sortWithinPartitions("tile")
    return dealt.mapInArrow(_links(percent, verify), "a bigint, b bigint")


def _shingle_rows(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(batch, width))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("cluster"),
                    pa.array([len(s) for s in sets], _LONG),
                    pa.array([parity_bits(s).tobytes() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                names=["doc_id", "cluster", "n_shingles", "bits", "ids"],
            )

    return run


def similar_documents(documents: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Documents link when ``100 * |A & B| >= percent * |A | B|`` over their sets of
    ``words``-word n-grams (A-Z lower-cased). ``component_id`` is the smallest doc_id
    reachable by links, the row's own included.

    Only ``doc_id`` and ``text`` are read. A missing or blank text has no n-grams and
    links with nothing; a text with fewer than ``words`` words is one n-gram. Repeated
    rows come back repeated. Rows without a doc_id keep their size and get no component.
    An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = settled(
        texts.mapInArrow(
            _signatures(words, percent),
            "doc_id bigint, n_shingles bigint, set_name bigint, bits binary, keys array<bigint>",
        )
    )
    named = rows.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy("n_shingles", "set_name")

    keyed = classes.agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    same_key = Window.partitionBy("key")
    shared = (
        keyed.select("doc_id", F.explode("keys").alias("key"))
        .withColumn("members", F.count(F.lit(1)).over(same_key))
        .withColumn("group", F.bit_xor(F.xxhash64("doc_id")).over(same_key))
        .where("members > 1")
        .select("members", "group", "doc_id")
        .distinct()
    )
    marks = classes.agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits")).select(
        "doc_id", "n_shingles", "bits"
    )
    tiles = _tiled(shared.join(marks, "doc_id"), ["members", "group"], F.col("members"))
    clusters = settled(
        components(_linked(tiles, percent, verify=False)).withColumnRenamed("component", "cluster")
    )

    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    candidates = texts.join(clusters.withColumnRenamed("node", "doc_id").hint("shuffle_hash"), "doc_id")
    sets = candidates.mapInArrow(
        _shingle_rows(words),
        "doc_id bigint, cluster bigint, n_shingles bigint, bits binary, ids binary",
    ).where("n_shingles > 0")
    exact = _tiled(sets.join(sizes, "cluster"), ["cluster"], F.col("members")).drop("members")
    found = components(_linked(exact, percent, verify=True))

    labels = (
        classes.agg(F.min("doc_id").alias("node"))
        .join(found, "node", "left")
        .select("n_shingles", "set_name", F.coalesce("component", "node").alias("component"))
    )
    return rows.select("doc_id", "n_shingles", "set_name").join(
        labels, ["n_shingles", "set_name"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
