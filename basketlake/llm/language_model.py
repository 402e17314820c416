"""Score documents with a small bidirectional language model trained on the corpus.

The model predicts each word from the two words before and the two after it. The sum of
the log-probabilities of all words, each given its neighbours, is the masked
pseudo-likelihood of a text: odd texts get a low mean.

Word counts come from all documents. For training, every task runs stochastic gradient
steps over its own documents and the resulting weights are averaged by Spark; each
document is used in one of ``ROUNDS`` rounds.

The vocabulary holds every word that occurs ``MIN_COUNT`` times. Words are predicted
through their class first and then within the class, which keeps the work for each word
small. The most frequent words are members of a class themselves. The others hang below
``SLOTS`` members in binary trees: each turn starts from the word counts on both sides and
is shifted by the context. The weights of tree nodes and the vectors of these words are
found by hash in tables of fixed size, so the weights do not grow with the vocabulary. The
hash differs for each place in the window, so hardly any two words share all their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.storage import settled
from basketlake.llm.words import mix, text_slices, word_hashes

CLASSES = 36
WORDS = CLASSES * CLASSES
LENGTHS = 16
SLOTS = 256
OWN = WORDS - LENGTHS - SLOTS
MIN_COUNT = 5
HASHED = 1 << 12
NODES = 1 << 13
PARTS = 32
CONTEXT = (-2, -1, 1, 2)
SIZE = 16
BATCH = 8192
RATE = 0.1
ROUNDS = 2


class Vocabulary:
    """Words by hash, the most frequent first; rare words share one number for each length.

    ``kinds`` says how many rare words share each number; they are taken as equally likely.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, kinds: dict[int, int]):
        self.order = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.order]
        self.spread = np.zeros(WORDS)
        for length, count in kinds.items():
            self.spread[length - 1] = -np.log(count)
        below = counts[OWN:]
        self.depth = max(0, -(-len(below) // SLOTS) - 1).bit_length()
        self.odds = self._odds(below)

    def _odds(self, counts: np.ndarray) -> np.ndarray:
        """Log-odds of a right turn at each node of each slot's tree, from the word counts."""
        odds = np.zeros((SLOTS, 1 << self.depth), dtype=np.float32)
        leaves = np.zeros(SLOTS << self.depth)
        leaves[: len(counts)] = counts
        sums = leaves.reshape(-1, SLOTS).T
        for level in reversed(range(self.depth)):
            left, right = sums[:, ::2], sums[:, 1::2]
            odds[:, 1 << level : 2 << level] = np.log(right + 1e-9) - np.log(left + 1e-9)
            sums = left + right
        return odds

    def numbers(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each word, and its leaf in the tree below that number or -1."""
        rare = np.minimum(lengths, LENGTHS) - 1
        none = np.full(len(hashes), -1)
        if not len(self.hashes):
            return rare, none
        # Sorted hashes are found faster, as neighbours read the same part of the vocabulary.
        order, at = np.argsort(hashes), np.empty(len(hashes), dtype=np.int64)
        at[order] = np.searchsorted(self.hashes, hashes.take(order))
        at = np.minimum(at, len(self.hashes) - 1)
        known, rank = self.hashes[at] == hashes, self.order[at].astype(np.int64)
        leaf, slot = np.divmod(rank - OWN, SLOTS)
        number = np.where(rank < OWN, LENGTHS + SLOTS + rank, LENGTHS + slot)
        return np.where(known, number, rare), np.where(known & (rank >= OWN), leaf, none)

    def turns(self, slots: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the way to each leaf: rows of the nodes' weights, log-odds, and 1 or -1 for right or left."""
        level = np.arange(self.depth)
        node = (1 << level) + (leaves[:, None] >> (self.depth - level))
        side = (leaves[:, None] >> (self.depth - 1 - level)) & 1
        place = (slots[:, None] << self.depth) + node
        rows = (mix(place.astype(np.uint64)) % np.uint64(NODES)).astype(np.uint16)
        return rows, self.odds.ravel().take(place), (2 * side - 1).astype(np.float32)


class WindowModel:
    """Weights of the network: one table of word vectors for each place in the window."""

    def __init__(self, vocabulary: Vocabulary, flat: np.ndarray | None = None, seed: int = 3):
        self.vocabulary = vocabulary
        shapes = [
            (len(CONTEXT), WORDS + HASHED + 1, SIZE),
            (SIZE + 1, CLASSES),
            (CLASSES, SIZE + 1, CLASSES),
            (NODES, SIZE),
        ]
        total = sum(int(np.prod(s)) for s in shapes)
        if flat is None:
            flat = np.random.default_rng(seed).normal(0, 0.1, total).astype(np.float32)
        self.flat = flat.astype(np.float32)
        self.seen = np.full(total, 1e-2, dtype=np.float32)
        self.vectors, self.classes, self.members, self.nodes = self._views(self.flat, shapes)
        self.seen_vectors, self.seen_classes, self.seen_members, self.seen_nodes = self._views(self.seen, shapes)

    @staticmethod
    def _views(flat: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
        ends = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
        return [flat[a:b].reshape(s) for a, b, s in zip(ends[:-1], ends[1:], shapes, strict=True)]

    def run(
        self, words: np.ndarray, leaves: np.ndarray, around: np.ndarray, learn: bool = False
    ) -> np.ndarray:
        """Log-probability of each word given the words around it; adapts weights if asked.

        ``around`` has a row for each place in the window, as made by ``windows``.
        """
        group, member = np.divmod(words, CLASSES)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        group, member, leaves = group.take(order), member.take(order), leaves.take(order)
        around = around.take(order, axis=1)
        rows = np.arange(len(order))
        hidden = np.ones((len(order), SIZE + 1), dtype=np.float32)
        total = self.vectors[0].take(around[0], axis=0)
        for place in range(1, len(CONTEXT)):
            total += self.vectors[place].take(around[place], axis=0)
        hidden[:, :SIZE] = np.tanh(total, out=total)

        # Classes and members are rows here, as numpy adds up long rows much faster than short ones.
        by_class = _softmax(self.classes.T @ hidden.T)
        within = np.empty_like(by_class)
        bounds = np.searchsorted(group, np.arange(CLASSES + 1))
        spans = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
        for c, span in spans:
            within[:, span] = self.members[c].T @ hidden[span].T
        within = _softmax(within)
        logs = np.log(by_class[group, rows] + 1e-30) + np.log(within[member, rows] + 1e-30)
        deep = np.flatnonzero(leaves >= 0) if self.vocabulary.depth else rows[:0]
        if len(deep):
            slots = group.take(deep) * CLASSES + member.take(deep) - LENGTHS
            nodes, odds, side = self.vocabulary.turns(slots, leaves.take(deep))
            context, weights = total.take(deep, axis=0), self.nodes.take(nodes, axis=0)
            odds = side * (odds + np.matmul(weights, context[:, :, None])[:, :, 0])
            chance = 1 / (1 + np.exp(-np.maximum(odds, -80)))
            logs[deep] += np.log(chance).sum(axis=1)
        out = np.empty(len(order))
        out[order] = logs
        if learn:
            scale = len(order) ** 0.5
            by_class[group, rows] -= 1
            within[member, rows] -= 1
            back = by_class.T @ self.classes.T
            self._step(self.classes, self.seen_classes, (by_class @ hidden).T / scale)
            for c, span in spans:
                back[span] += within[:, span].T @ self.members[c].T
                slope = (within[:, span] @ hidden[span]).T / scale
                self._step(self.members[c], self.seen_members[c], slope)
            back = back[:, :SIZE]
            if len(deep):
                wrong = side * (chance - 1)
                back[deep] += np.matmul(wrong[:, None, :], weights)[:, 0]
                self._step_rows(self.nodes, self.seen_nodes, nodes.ravel(), context / scale, wrong.ravel())
            back = back * (1 - total**2) / scale
            for place in range(len(CONTEXT)):
                self._step_rows(self.vectors[place], self.seen_vectors[place], around[place], back)
        return out

    @staticmethod
    def _step(weights: np.ndarray, seen: np.ndarray, slope: np.ndarray) -> None:
        seen += slope**2
        weights -= RATE * slope / np.sqrt(seen)

    @staticmethod
    def _step_rows(
        weights: np.ndarray,
        seen: np.ndarray,
        rows: np.ndarray,
        slopes: np.ndarray,
        factors: np.ndarray | None = None,
    ) -> None:
        """A step for some rows of a table; slopes of equal rows are added up.

        With ``factors``, one for each of ``rows``, each slope serves several rows in turn.
        """
        by_row = np.argsort(rows, kind="stable")
        sorted_rows = rows.take(by_row)
        starts = np.flatnonzero(np.diff(sorted_rows, prepend=sorted_rows[:1] + 1))
        if factors is None:
            slopes = slopes.take(by_row, axis=0)
        else:
            slopes = slopes.take(by_row // (len(rows) // len(slopes)), axis=0)
            slopes *= factors.take(by_row)[:, None]
        # Two neighbouring numbers are added as one complex number, which halves the steps.
        slope = np.add.reduceat(slopes.view(np.complex64), starts).view(np.float32)
        names = sorted_rows[starts]
        seen[names] += slope**2
        weights[names] -= RATE * slope / np.sqrt(seen[names])


def _softmax(x: np.ndarray) -> np.ndarray:
    """Each column of ``x``, which is overwritten, as chances that add up to 1."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


def windows(numbers: np.ndarray, leaves: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of the vectors of the words around each word, for each place in the window.

    Words in trees have hashed rows after those of the numbers. The last row stands for
    places beyond the text.
    """
    at = np.arange(len(numbers))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start, end = first[row], first[row + 1]
    out = np.full((len(CONTEXT), len(numbers)), WORDS + HASHED, dtype=np.uint16)
    for place, offset in enumerate(CONTEXT):
        hashed = (hashes >> np.uint64(16 * place)).astype(np.uint16) % HASHED + WORDS
        rows = np.where(leaves >= 0, hashed, numbers)
        inside = (at + offset >= start) & (at + offset < end)
        out[place, inside] = rows[at[inside] + offset]
    return out


def _inputs(vocabulary: Vocabulary, texts: pa.Array) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """What ``WindowModel.run`` takes for all words of ``texts``, and the first word of each row."""
    hashes, lengths, first = word_hashes(texts)
    numbers, leaves = vocabulary.numbers(hashes, lengths)
    return (numbers, leaves, windows(numbers, leaves, hashes, first)), first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, lengths, _ = word_hashes(batch.column("text"))
        names, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        size = np.minimum(lengths[first], LENGTHS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(size), pa.array(counts.astype(np.int64))],
            names=["word", "length", "n"],
        )


def _train(shared, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        model, count = WindowModel(vocabulary, weights), 0
        for batch in text_slices(batches):
            inputs, _ = _inputs(vocabulary, batch.column("text"))
            total = len(inputs[0])
            for start in range(0, total, size):
                model.run(*(x[..., start : start + size] for x in inputs), learn=True)
            count += total
        if count:
            changes = np.array_split(model.flat - weights, PARTS)
            yield _changes(dict(enumerate(changes)), dict.fromkeys(range(PARTS), count))

    return run


def _changes(parts: dict[int, np.ndarray], counts: dict[int, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(list(parts), pa.int32()),
            pa.array([counts[part] for part in parts], pa.int64()),
            pa.array([x.astype(np.float16).tobytes() for x in parts.values()], pa.binary()),
        ],
        names=["part", "n", "changes"],
    )


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean change of each part of the weights, by the number of words it was trained on."""
    sums: dict[int, np.ndarray] = {}
    counts: dict[int, int] = {}
    for batch in batches:
        for part, n, changes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            sums[part] = sums.get(part, 0) + n * np.frombuffer(changes, np.float16).astype(np.float64)
            counts[part] = counts.get(part, 0) + n
    if sums:
        yield _changes({part: total / counts[part] for part, total in sums.items()}, counts)


def _score(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        model = WindowModel(vocabulary, weights)
        for batch in text_slices(batches):
            inputs, first = _inputs(vocabulary, batch.column("text"))
            logs = [np.zeros(1)]
            for start in range(0, len(inputs[0]), BATCH):
                part = [x[..., start : start + BATCH] for x in inputs]
                logs.append(model.run(*part) + vocabulary.spread[part[0]])
            sums = np.diff(np.cumsum(np.concatenate(logs))[first])
            counts = np.diff(first)
            means = np.divide(sums, counts, out=np.zeros(len(sums)), where=counts > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(sums, pa.float64()),
                    pa.array(means, pa.float64(), mask=counts == 0),
                ],
                names=["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"],
            )

    return run


def trained(
    texts: DataFrame, rounds: int = ROUNDS, batch: int = BATCH
) -> tuple[Vocabulary, np.ndarray]:
    """Vocabulary and weights learned from the ``text`` of all rows."""
    context = texts.sparkSession.sparkContext
    counts = settled(
        texts.select("text")
        .mapInArrow(_count_words, "word bigint, length bigint, n bigint")
        .groupBy("word", "length")
        .agg(F.sum("n").alias("n"))
    )
    known = counts.where(F.col("n") >= MIN_COUNT).select("word", "n").toArrow()
    words, uses = (known.column(name).to_numpy() for name in ("word", "n"))
    order = np.lexsort((words, -uses))
    rare = counts.where(F.col("n") < MIN_COUNT).groupBy("length").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = Vocabulary(words[order].view(np.uint64), uses[order], dict(rare.collect()))
    weights = WindowModel(vocabulary).flat
    for turn in range(rounds):
        rows = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == turn).select("text")
        shared = context.broadcast((vocabulary, weights))
        schema = "part int, n bigint, changes binary"
        means = rows.mapInArrow(_train(shared, batch), schema).repartition("part").mapInArrow(_average, schema)
        parts = {row.part: np.frombuffer(row.changes, np.float16) for row in means.collect()}
        if parts:
            weights = weights + np.concatenate([parts[part] for part in range(PARTS)])
    return vocabulary, weights


def likelihoods(documents: DataFrame, *, batch: int = BATCH) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` for every row.

    The model is trained on the same documents, ``batch`` words at a time. A text without words has a sum of 0 and no
    mean. Only ``doc_id`` and ``text`` are read. Repeated rows come back repeated, and an
    empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    shared = documents.sparkSession.sparkContext.broadcast(trained(texts, batch=batch))
    return texts.mapInArrow(
        _score(shared),
        "doc_id bigint, n_words bigint, log_likelihood double, mean_log_likelihood double",
    )
