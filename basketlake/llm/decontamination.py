"""Find passages of benchmark items in training documents, tolerating changed words.

Spaced seeds: a window of 13 words is hashed three times, each time through a mask that
reads every third word and ignores the rest. Up to two changed words leave at least one
mask untouched, so an equal hash in a document and in an item marks every place where
such windows can match. The words around each hit are then compared one by one.

Benchmark items are taken in blocks of at most ``BLOCK_WORDS`` words, which bounds what
is broadcast; the documents are scanned once for each block and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.words import mix, text_slices, word_hashes

WINDOW = 13
MAX_CHANGED = 2
MASKS = ((0, 3, 6, 9, 12), (1, 4, 7, 10), (2, 5, 8, 11))
#: Items with fewer words are too common in prose and match whole lines only.
LINE_ITEM_WORDS = 5
BLOCK_WORDS = 1_000_000
FILTER_BITS = 22

_U = np.uint64
SCHEMA = (
    "doc_id bigint, item_id bigint, doc_word bigint, item_word bigint, "
    "n_words bigint, n_equal bigint, item_share double"
)


def seed_hashes(hashes: np.ndarray, mask: tuple[int, ...], span: int) -> np.ndarray:
    """Hash of the masked words of every window of ``span`` words."""
    count = max(0, len(hashes) - span + 1)
    out = np.full(count, _U(mask[0] + 1))
    for at in mask:
        out = mix(out * _U(0x9E3779B97F4A7C15) + hashes[at : at + count])
    return out


class Items:
    """Word hashes of benchmark items with a sorted table of their seeds.

    Items shorter than the window are one seed of their whole length and must match
    without a change; the shortest must also be a whole line.
    """

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.ids = np.array([i for i, _ in rows], dtype=np.int64)
        texts = pa.array([t for _, t in rows], pa.large_binary())
        self.words, _, self.first = word_hashes(texts)
        self.tables = {}
        sizes = np.diff(self.first)
        self.match_lines = bool(np.any((sizes > 0) & (sizes < LINE_ITEM_WORDS)))
        spans = {WINDOW: MASKS}
        for size in np.unique(sizes[(sizes > 0) & (sizes < WINDOW)]).tolist():
            spans[size] = (tuple(range(size)),)
        for span, masks in spans.items():
            fits = sizes >= WINDOW if span == WINDOW else sizes == span
            item = np.repeat(np.arange(len(sizes)), np.where(fits, sizes - span + 1, 0))
            if not len(item):
                continue
            before = np.concatenate([[0], np.cumsum(np.where(fits, sizes - span + 1, 0))])[:-1]
            at = self.first[item] + np.arange(len(item)) - before[item]
            for mask in masks:
                names = seed_hashes(self.words, mask, span)[at]
                order = np.argsort(names, kind="stable")
                present = np.zeros(1 << FILTER_BITS, dtype=bool)
                present[(names >> _U(64 - FILTER_BITS)).astype(np.int64)] = True
                self.tables[span, mask] = (names[order], at[order], item[order], present)

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each window length: document word, item word and item of equal seeds."""
        for (span, mask), (names, at, item, present) in self.tables.items():
            seeds = seed_hashes(hashes, mask, span)
            maybe = np.flatnonzero(present[(seeds >> _U(64 - FILTER_BITS)).astype(np.int64)])
            low = np.searchsorted(names, seeds[maybe])
            count = np.searchsorted(names, seeds[maybe], side="right") - low
            total = np.concatenate([[0], np.cumsum(count)])
            row = np.repeat(np.arange(len(maybe)), count)
            entry = low[row] + np.arange(total[-1]) - total[row]
            yield span, maybe[row], at[entry], item[entry]


def overlap(equal: np.ndarray, span: int, changed: int) -> tuple[int, int] | None:
    """Stretch with the most equal words, covered by windows with at most ``changed`` unequal.

    Windows hold ``span`` words. Those that neither overlap nor touch are stretches of their own.
    """
    if len(equal) < span:
        return None
    sums = np.concatenate([[0], np.cumsum(equal)])
    good = np.flatnonzero(sums[span:] - sums[:-span] >= span - changed)
    if not len(good):
        return None
    breaks = np.flatnonzero(np.diff(good) > span)
    starts = good[np.concatenate([[0], breaks + 1])]
    ends = good[np.concatenate([breaks, [len(good) - 1]])] + span
    best = int(np.argmax(sums[ends] - sums[starts]))
    return int(starts[best]), int(ends[best])


def line_starts(texts: pa.Array) -> np.ndarray:
    """First word of each line that has a word, over all texts, and the number of words."""
    lines = pc.split_pattern(texts, b"\n").flatten()
    return np.unique(word_hashes(lines)[2])


def are_lines(starts: np.ndarray, place: np.ndarray, span: int) -> np.ndarray:
    """Whether the ``span`` words from each place on are all words of one line."""
    line = np.searchsorted(starts, place)
    following = starts[np.minimum(line + 1, len(starts) - 1)]
    return (starts[line] == place) & (following == place + span)


def _scan(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        for batch in text_slices(batches):
            hashes, _, first = word_hashes(batch.column("text"))
            docs = batch.column("doc_id")
            found: dict[tuple[int, int], tuple] = {}
            starts = line_starts(batch.column("text")) if items.match_lines else None
            for span, place, word, item in items.hits(hashes):
                if span < LINE_ITEM_WORDS:
                    whole = are_lines(starts, place, span)
                    place, word, item = place[whole], word[whole], item[whole]
                row = np.searchsorted(first, place, side="right") - 1
                lines = np.stack([row, item, place - word], axis=1)[place + span <= first[row + 1]]
                for r, i, shift in np.unique(lines, axis=0).tolist() if len(lines) else ():
                    low = max(int(items.first[i]), int(first[r]) - shift)
                    high = min(int(items.first[i + 1]), int(first[r + 1]) - shift)
                    equal = items.words[low:high] == hashes[low + shift : high + shift]
                    stretch = overlap(equal, span, MAX_CHANGED if span == WINDOW else 0)
                    if stretch is None:
                        continue
                    a, b = stretch
                    n_equal = int(equal[a:b].sum())
                    size = int(items.first[i + 1] - items.first[i])
                    entry = (
                        low + a + shift - int(first[r]),
                        low + a - int(items.first[i]),
                        b - a,
                        n_equal,
                        n_equal / size,
                    )
                    if (r, i) not in found or (n_equal, -entry[0]) > (found[r, i][3], -found[r, i][0]):
                        found[r, i] = entry
            rows = sorted(found)
            columns = list(zip(*(found[k] for k in rows), strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    docs.take(pa.array([r for r, _ in rows], pa.int64())),
                    pa.array([int(items.ids[i]) for _, i in rows], pa.int64()),
                    *(pa.array(c, pa.int64()) for c in columns[:4]),
                    pa.array(columns[4], pa.float64()),
                ],
                names=[part.split()[0] for part in SCHEMA.split(", ")],
            )

    return run


def _item_blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int, bytes]]]:
    """Items in blocks of about ``limit`` words, fetched one partition at a time."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        text = row["text"].encode()
        words = len(text.split())
        if block and size + words > limit:
            yield block
            block, size = [], 0
        block.append((row["item_id"], text))
        size += words
    if block:
        yield block


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, *, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    A passage is 13 consecutive words of which at most two were changed (A-Z
    lower-cased), a whole item of 5 to 12 words, or a line that equals a shorter item.
    Returns where the passage with the most equal words starts in the document and in the
    item, its length, the number of equal words and their share of the item. Documents
    without a row are clean.

    Missing texts match nothing; items without an id or a word are ignored. Repeated rows
    come back repeated, empty tables give an empty result, and texts of any length are
    searched whole.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).dropna()
    context = documents.sparkSession.sparkContext
    scans = [
        texts.mapInArrow(_scan(context.broadcast(Items(block))), SCHEMA)
        for block in _item_blocks(items, block_words)
    ]
    if not scans:
        return documents.sparkSession.createDataFrame([], SCHEMA)
    return reduce(DataFrame.unionByName, scans)
