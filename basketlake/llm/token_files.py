"""Write token ids in compact binary shards and read them back.

A shard is a byte string with a header, the number of ids of each document, an index of
block starts, and the ids in blocks of 256. Each block is stored as patched frame of
reference: the block's minimum is subtracted, the differences are packed at the width
that fits nine in ten of them, and the higher bits of the others go to an exception list.

Shards are rows of a Parquet table, so that writing is atomic on any store and survives
lost executors. Each holds a run of documents in ascending order of doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.llm.pieces import encoder, tokenizer_file

BLOCK = 256
LANES = 64
FITTING = 0.9
SHARD_IDS = 1 << 20
MAGIC = 0x31524F46
END_ID = 2

_U = np.uint64


def _widths(deltas: np.ndarray) -> np.ndarray:
    """Bits that fit ``FITTING`` of each row's values."""
    at = int(np.ceil(FITTING * BLOCK)) - 1
    return np.frexp(np.partition(deltas, at, axis=1)[:, at].astype(np.float64))[1]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 64 values below ``2**width`` into ``width`` words each."""
    out = np.zeros((len(values), width + 1), dtype=_U)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        out[:, word] |= values[:, lane] << _U(shift)
        if shift + width > 64:
            out[:, word + 1] |= values[:, lane] >> _U(64 - shift)
    return out[:, :width]


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(words), LANES), dtype=_U)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 64)
        out[:, lane] = words[:, word] >> _U(shift)
        if shift + width > 64:
            out[:, lane] |= words[:, word + 1] << _U(64 - shift)
    return out & _U((1 << width) - 1)


def pack_shard(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Binary form of the ids of consecutive documents, ``lengths`` ids each."""
    count = -(-len(ids) // BLOCK)
    padded = np.zeros(count * BLOCK, dtype=np.uint32)
    padded[: len(ids)] = ids
    if len(ids):
        padded[len(ids) :] = ids[-1]
    blocks = padded.reshape(count, BLOCK)
    lowest = blocks.min(axis=1) if count else np.zeros(0, np.uint32)
    deltas = blocks - lowest[:, None]
    widths = _widths(deltas) if count else np.zeros(0, np.int32)
    high = deltas >> widths[:, None].astype(np.uint32)
    outlier = np.flatnonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths * (BLOCK // LANES))])
    body = np.zeros(int(starts[-1]), dtype=_U)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        low = deltas[rows].astype(_U) & _U((1 << width) - 1)
        packed = _pack(low.reshape(-1, LANES), width).reshape(len(rows), -1)
        body[starts[rows][:, None] + np.arange(packed.shape[1])] = packed
    header = np.array([MAGIC, len(ids), len(lengths), len(outlier)], dtype="<u8")
    return b"".join(
        part.tobytes()
        for part in (
            header,
            lengths.astype("<u4"),
            lowest.astype("<u4"),
            widths.astype(np.uint8),
            starts.astype("<u4"),
            outlier.astype("<u4"),
            high.reshape(-1)[outlier].astype("<u4"),
            body.astype("<u8"),
        )
    )


def unpack_shard(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and document lengths of a shard."""
    magic, n_ids, n_docs, n_outliers = np.frombuffer(data, "<u8", 4).tolist()
    if magic != MAGIC:
        raise ValueError("not a token shard")
    at, count = 32, -(-n_ids // BLOCK)

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    lengths, lowest, widths = take("<u4", n_docs), take("<u4", count), take("u1", count)
    starts, outlier, high = take("<u4", count + 1), take("<u4", n_outliers), take("<u4", n_outliers)
    body = take("<u8", int(starts[-1]))
    deltas = np.zeros((count, BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        span = width * (BLOCK // LANES)
        words = body[starts[rows][:, None].astype(np.int64) + np.arange(span)]
        deltas[rows] = _unpack(words.reshape(-1, width), width).reshape(len(rows), BLOCK)
    deltas.reshape(-1)[outlier] |= high << widths[outlier // BLOCK].astype(np.uint32)
    return (deltas + lowest[:, None]).reshape(-1)[:n_ids], lengths


def _write(path: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        pieces = encoder(path)
        end = np.array([end_id], dtype="<u4").tobytes()
        docs: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def shard() -> pa.RecordBatch:
            lengths = np.array([len(x) // 4 for x in held])
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([len(ids)], pa.int64()),
                    pa.array([docs], pa.list_(pa.int64())),
                    pa.array([pack_shard(ids, lengths)], pa.binary()),
                ],
                names=["part", "number", "n_ids", "doc_ids", "shard"],
            )

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                docs.append(doc.as_py())
                held.append(pieces.encode(text.as_py() or "") + end)
                size += len(held[-1]) // 4
                if size >= SHARD_IDS:
                    yield shard()
                    number += 1
                    docs, held, size = [], [], 0
        if held:
            yield shard()

    return run


def write_tokens(
    documents: DataFrame, target: str, *, tokenizer: str | None = None, end_id: int = END_ID
) -> None:
    """Encode every text, add ``end_id``, and write the ids to the new folder ``target``.

    Documents are written in ascending order of ``doc_id``, rows without one first, and
    rows with equal doc_id in order of a hash of their text. A missing text is empty.
    Fails if ``target`` exists.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(
            _write(tokenizer_file(tokenizer), end_id),
            "part int, number int, n_ids bigint, doc_ids array<bigint>, shard binary",
        )
        .write.option("compression", "none")
        .parquet(target)
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = unpack_shard(row["shard"])
            ends = np.cumsum(lengths, dtype=np.int64)
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [
                zlib.crc32(data[4 * (e - n) : 4 * e])
                for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array([row["number"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["part", "number", "doc_id", "at", "n_tokens", "ids_crc32"],
            )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, read back from the shards.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of
    its ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(folder)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_number = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        shards.select("part", "number", F.sum("n_ids").over(by_number).alias("inside"))
        .join(parts.select("part", F.sum("ids").over(by_part).alias("earlier")), "part")
        .select("part", "number", (F.coalesce("inside", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("offset"))
    )
    rows = shards.select("part", "number", "doc_ids", "shard").mapInArrow(
        _read,
        "part int, number int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint",
    )
    return rows.join(offsets, ["part", "number"]).select(
        "doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
