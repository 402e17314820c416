"""Remove long byte strings that already occur in an earlier document.

This is a suffix sort by prefix doubling that stops at the threshold. The name of a string
of ``2 * n`` bytes combines the names of its halves, the second at offset ``n``. Spark sorts
pairs of name and position at 16 bytes first; positions whose name is found in one document
only leave, and the others are sorted again by their names at the full 50 bytes.

Not every position has to be sorted at 16 bytes. Among the 16-byte strings inside a 50-byte
one, that with the smallest name stands for it; equal 50-byte strings have the same one.
Neighbouring positions mostly share it, so runs of them travel as one row. A run that an
earlier document holds as a whole is settled at once; only runs that others may hold in
part are sorted at 50 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketlake.llm.words import mix, stretch_hashes, text_bytes, text_slices

LENGTH = 50
FIRST = 16
SLICE = 1 << 20

_U = np.uint64
_SHORT = _U(16)


def _joined(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of strings made of the one at each position and the one ``offset`` further on."""
    count = max(0, len(names) - offset)
    return mix(names[:count] * _U(0x9E3779B97F4A7C15) + names[offset:])


def first_names(data: np.ndarray) -> np.ndarray:
    """Names of all 16-byte strings."""
    names = data.astype(_U) + _U(1)
    for offset in (1, 2, 4, 8):
        names = _joined(names, offset)
    return names


def full_names(names: np.ndarray) -> np.ndarray:
    """Names of all 50-byte strings from those of 16 bytes, by way of 32 bytes."""
    return _joined(_joined(names, FIRST), LENGTH - 2 * FIRST)


def _lowest(names: np.ndarray) -> np.ndarray:
    """Smallest 16-byte name inside each 50-byte string."""
    width, size = LENGTH - FIRST + 1, 1
    while 2 * size <= width:
        names = np.minimum(names[: max(0, len(names) - size)], names[size:])
        size *= 2
    rest = width - size
    return np.minimum(names[: max(0, len(names) - rest)], names[rest:])


def _runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same lowest name: name, row, first position and one past the last."""
    lowest = _lowest(first_names(data))
    at = np.arange(len(lowest))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(lowest)]
    inside = at + LENGTH <= bounds[row + 1]
    begins = inside.copy()
    begins[1:] &= (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(begins[1:] | ~inside[1:]) + 1, len(lowest))
    end = stops[np.searchsorted(stops, start, side="right")] if len(start) else start
    return lowest[start], row[start], start, end


def _contents(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """48-bit names of all the text under each run."""
    return (stretch_hashes(data, start, end + LENGTH - 1) >> _SHORT).view(np.int64)


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=SLICE):
        data, bounds = text_bytes(batch.column("text"))
        names, row, start, end = _runs(data, bounds)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array((names >> _SHORT).view(np.int64)),
                pa.array(_contents(data, start, end)),
                pa.array(batch.column("doc_id").to_numpy()[row]),
            ],
            names=["name", "content", "doc_id"],
        )


def _gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the given stretches one after another, and where each begins."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sizes)
    return data[at], offsets


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of runs that are known to repeat, and the text of runs that may repeat in part."""
    for batch in text_slices(batches, limit=SLICE):
        data, bounds = text_bytes(batch.column("text"))
        names, row, start, end = _runs(data, bounds)
        contents = _contents(data, start, end)
        whole, part = np.zeros(len(names), dtype=bool), np.zeros(len(names), dtype=bool)
        cuts = np.searchsorted(row, np.arange(len(bounds)))
        for i, marks in enumerate(batch.column("marks")):
            own = slice(cuts[i], cuts[i + 1])
            known = np.asarray(marks.values)
            whole[own] = np.isin(contents[own], known[known >= 0])
            part[own] = np.isin(contents[own], ~known[known < 0])
        docs = batch.column("doc_id").to_numpy()

        first = whole.copy()
        first[1:] &= ~whole[:-1] | (row[1:] != row[:-1]) | (start[1:] != end[:-1])
        begin = np.flatnonzero(first)
        covered = np.flatnonzero(whole)
        last = covered[np.append(np.searchsorted(covered, begin[1:]), len(covered)) - 1] if len(begin) else begin
        pieces, offsets = _gather(data, start[part], end[part] + LENGTH - 1)
        offsets = np.concatenate([np.zeros(len(begin), np.int64), offsets]).astype(np.int32)
        texts = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(pieces)]
        )
        rows = np.concatenate([row[begin], row[part]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([mix(docs[row[begin]].view(_U)), names[part]]).view(np.int64)),
                pa.array(docs[rows]),
                pa.array(np.concatenate([start[begin], start[part]]) - bounds[rows]),
                pa.array(np.concatenate([end[last] + LENGTH - 1 - bounds[row[begin]], np.zeros(part.sum(), np.int64)])),
                texts,
            ],
            names=["name", "doc_id", "start", "end", "text"],
        )


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans covered by strings that an earlier document holds; known spans pass through.

    Rows come sorted by name and document. Of a name that continues in the next batch,
    only its distinct strings are held.
    """
    held_names, held_docs, last = np.zeros(0, _U), np.zeros(0, np.int64), None
    for batch in text_slices(batches, limit=SLICE):
        groups, docs = batch.column("name").to_numpy(), batch.column("doc_id").to_numpy()
        data, bounds = text_bytes(batch.column("text"))
        names = full_names(first_names(data))
        row = np.repeat(np.arange(len(docs)), np.diff(bounds))[: len(names)]
        at = np.flatnonzero(np.arange(len(names)) + LENGTH <= bounds[row + 1])
        row, names = row[at], names[at]
        if groups[0] != last:
            held_names, held_docs = held_names[:0], held_docs[:0]
        every = np.concatenate([held_names, names])
        owner = np.concatenate([held_docs, docs[row]])
        distinct, inverse = np.unique(every, return_inverse=True)
        earliest = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(earliest, inverse, owner)
        gone = earliest[inverse[len(held_names) :]] < docs[row]
        last = groups[-1]
        open_rows = np.concatenate([np.ones(len(held_names), bool) & (groups[0] == last), groups[row] == last])
        kept = np.unique(inverse[open_rows])
        held_names, held_docs = distinct[kept], earliest[kept]

        at, row = at[gone], row[gone]
        first = np.ones(len(at), dtype=bool)
        first[1:] = (np.diff(at) != 1) | (np.diff(row) != 0)
        begin = np.flatnonzero(first)
        stop = np.append(begin[1:], len(at)) - 1 if len(at) else begin
        starts, ends = batch.column("start").to_numpy(), batch.column("end").to_numpy()
        offset = starts[row[begin]] - bounds[row[begin]]
        known = ends > 0
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([docs[row[begin]], docs[known]])),
                pa.array(np.concatenate([at[begin] + offset, starts[known]])),
                pa.array(np.concatenate([at[stop] + LENGTH + offset, ends[known]])),
            ],
            names=["doc_id", "start", "end"],
        )


def _cut(texts: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE):
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = text.as_py()
                kept, at, removed, count = [], 0, 0, 0
                if spans.is_valid:
                    start = np.asarray(spans.values.field(0))
                    order = np.argsort(start, kind="stable")
                    start, end = start[order], np.asarray(spans.values.field(1))[order]
                    reach = np.maximum.accumulate(end)
                    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                    last = np.append(first[1:], len(start)) - 1
                    for a, b in zip(start[first].tolist(), reach[last].tolist(), strict=True):
                        kept.append(data[at:a])
                        at, removed, count = b, removed + b - a, count + 1
                kept.append(data[at:])
                rest = b"".join(kept)
                digest = hashlib.sha256(rest).hexdigest()
                rows.append((len(data), removed, count, digest, rest if texts else None))
            sizes, removed, counts, digests, rests = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(rests, pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def without_repeats(documents: DataFrame, *, texts: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row.

    Every byte goes that lies in a 50-byte string which also starts in a document with a
    smaller doc_id. ``n_spans`` counts the stretches removed, ``kept`` holds the remaining
    bytes (missing if ``texts`` is false) and ``kept_sha256`` their digest.

    Only ``doc_id`` and ``text`` are read. A missing text is empty. Texts under 50 bytes and
    rows without a doc_id stay whole. Rows that repeat a doc_id are compared with smaller ids
    only, and each loses what any of them loses if their texts are equal; rows with one
    doc_id and different texts are not supported. An empty table gives an empty result.
    """
    # A plain column keeps both uses of the texts by doc_id equal, so they are shuffled once.
    doc_id = F.col("doc_id")
    if documents.schema["doc_id"].dataType != LongType():
        doc_id = doc_id.cast("bigint")
    rows = documents.select(
        doc_id, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    named = rows.where("doc_id is not null")
    same_run = Window.partitionBy("name", "content")
    same_name = (
        Window.partitionBy("name")
        .orderBy("content")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # A mark is the content's name where an earlier document holds the whole run, and its
    # complement where other documents may hold parts of it.
    marks = (
        named.mapInArrow(_positions, "name bigint, content bigint, doc_id bigint")
        .repartition("name")
        .withColumn("origin", F.min("doc_id").over(same_run))
        .withColumn("first", F.min("doc_id").over(same_name))
        .withColumn("last", F.max("doc_id").over(same_name))
        .withColumn("mixed", F.min("content").over(same_name) < F.max("content").over(same_name))
        .where("origin < doc_id or (mixed and first < last)")
        .groupBy("doc_id")
        .agg(
            F.collect_set(
                F.when(F.col("origin") < F.col("doc_id"), F.col("content")).otherwise(
                    F.bitwise_not("content")
                )
            ).alias("marks")
        )
    )
    spans = (
        named.join(marks.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "text", "marks")
        .mapInArrow(_shared_runs, "name bigint, doc_id bigint, start bigint, end bigint, text binary")
        .repartition("name")
        .sortWithinPartitions("name", "doc_id")
        .mapInArrow(_repeated_spans, "doc_id bigint, start bigint, end bigint")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    schema = (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )
    cut = named.join(spans.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "spans")
    whole = rows.where("doc_id is null").withColumn("spans", F.lit(None).cast(cut.schema["spans"].dataType))
    return cut.unionByName(whole).mapInArrow(_cut(texts), schema)
