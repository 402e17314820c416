"""Word hashes for whole Arrow columns of text, computed with numpy.

A word is a maximal run of bytes other than space and U+0009 to U+000D. The hash of a
word depends on its bytes only, so equal words get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept per process and grown on demand."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, _U(base))
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, one row at least.

    Missing texts become empty ones.
    """
    for batch in batches:
        i = batch.schema.get_field_index(column)
        texts = batch.column(i).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        batch = batch.set_column(i, column, texts)
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large_binary column without missing values, and where each row starts."""
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def stretch_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end."""
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(
    texts: pa.Array, lower: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte length of every word, and the first word of each row (one more at the end)."""
    data, bounds = text_bytes(texts)
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | cut[1:n]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(finishes) + 1
    return stretch_hashes(data, start, end), end - start, np.searchsorted(start, bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-dependent hash of every run of ``width`` consecutive words."""
    count = max(0, len(hashes) - width + 1)
    out = np.full(count, _U(width))
    for k in range(width):
        out = mix(out * _U(_BASE) + hashes[k : k + count])
    return out
