"""Token counts of documents without producing their ids.

The pieces of each distinct pre-token are counted once. Documents are reduced to the
frequencies of their pre-tokens, which are joined with those counts and summed. The
most frequent pre-tokens, at most ``HEAD`` of them, travel to the workers as a table of
bounded size; they make up most of any text, so that only rare pre-tokens are shuffled
and no join key is hot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.pieces import PieceEncoder, encoder, parts_of, pre_tokens, tokenizer_file
from basketlake.llm.storage import settled

HEAD = 200_000
HELD = 500_000
MAX_TOKENS = 1024


def frequencies(pieces: PieceEncoder, text: str) -> Counter:
    """How often each pre-token, or special token, occurs in a text."""
    found: Counter = Counter()
    for stretch, special in pieces.split_specials(text):
        if special:
            found[stretch] += 1
            continue
        first, *rest = parts_of(stretch)
        for token in pre_tokens(first, False):
            found[token] += 1
        for part, n in Counter(rest).items():
            for token in pre_tokens(part, True):
                found[token] += n
    return found


def _vocabulary(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = encoder(path), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                names=["pre_token", "n"],
            )

        parts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                if not text:
                    continue
                if any(s in text for s in pieces.specials):
                    held.update(frequencies(pieces, text))
                    continue
                first, *rest = parts_of(text)
                held.update(pre_tokens(first, False))
                parts.update(rest)
                if len(parts) >= HELD:
                    _spread(parts, held)
                    yield rows()
                    held.clear()
        _spread(parts, held)
        yield rows()

    return run


def _spread(parts: Counter, held: Counter) -> None:
    for part, n in parts.items():
        for token in pre_tokens(part, True):
            held[token] += n
    parts.clear()


def _pieces(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(path)
        for batch in batches:
            counts = [
                1 if token in pieces.specials else len(pieces.model.tokenize(pieces.spelled(token)))
                for token in batch["pre_token"].to_pylist()
            ]
            yield batch.append_column("n_pieces", pa.array(counts, pa.int64()))

    return run


class _Known(dict):
    """Pieces of the frequent pre-tokens in each part; parts with others are in ``open``."""

    def __init__(self, head: dict[str, int]):
        super().__init__()
        self.head, self.open = head, {}

    def __missing__(self, part: str) -> int:
        if len(self) >= HELD:
            self.clear()
            self.open.clear()
        total, rare = 0, []
        for token in pre_tokens(part, True):
            n = self.head.get(token)
            if n is None:
                rare.append(token)
            else:
                total += n
        if rare:
            self.open[part] = rare
        self[part] = total
        return total


def _documents(path: str, shared) -> Callable:
    """One row for each document with its frequent pieces, and one for each rare pre-token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, head = encoder(path), shared.value
        known = _Known(head)
        for batch in batches:
            docs, names, sizes, tokens, counts = [], [], [], [], []
            for doc, name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total, rare = 0, Counter()
                text = text or ""
                if any(s in text for s in pieces.specials):
                    for token, n in frequencies(pieces, text).items():
                        if token in head:
                            total += n * head[token]
                        else:
                            rare[token] += n
                else:
                    first, *rest = parts_of(text)
                    for token in pre_tokens(first, False):
                        if token in head:
                            total += head[token]
                        else:
                            rare[token] += 1
                    for part in rest:
                        total += known[part]
                        if part in known.open:
                            rare.update(known.open[part])
                docs += [doc] * (1 + len(rare))
                names += [name] * (1 + len(rare))
                sizes += [len(text.encode()), *[None] * len(rare)]
                tokens += [None, *rare]
                counts += [total, *rare.values()]
                if len(docs) > 100_000:
                    yield _rows(docs, names, sizes, tokens, counts)
                    docs, names, sizes, tokens, counts = [], [], [], [], []
            yield _rows(docs, names, sizes, tokens, counts)

    return run


def _rows(docs: list, names: list, sizes: list, tokens: list, counts: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(docs, pa.int64()),
            pa.array(names, pa.int64()),
            pa.array(sizes, pa.int64()),
            pa.array(tokens, pa.string()),
            pa.array(counts, pa.int64()),
        ],
        names=["doc_id", "name", "n_bytes", "pre_token", "n"],
    )


def _step(n: Column) -> Column:
    """Frequencies on a logarithmic scale of about 9 % a step."""
    return F.floor(F.log2(n) * 8)


def _least_step(counted: DataFrame) -> int:
    """Lowest step from which on there are at most ``HEAD`` pre-tokens."""
    steps = counted.groupBy(_step(F.col("n")).alias("step")).count().collect()
    total, least = 0, 1 << 30
    for step, count in sorted(steps, reverse=True):
        total += count
        if total > HEAD:
            break
        least = step
    return least


def token_counts(
    documents: DataFrame, *, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``.

    Counts are those of the tokenizer file for the whole text, without added special
    tokens; special tokens written in a text count as one. Only ``doc_id`` and ``text``
    are read. A missing text is empty and has no tokens. Repeated rows come back
    repeated, and an empty table gives an empty result.
    """
    path = tokenizer_file(tokenizer)
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(F.col("text").cast("string")).alias("name"),
        F.col("text").cast("string"),
    )
    vocabulary = texts.select("text").mapInArrow(_vocabulary(path), "pre_token string, n bigint")
    counted = settled(
        vocabulary.groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(_pieces(path), "pre_token string, n bigint, n_pieces bigint")
    )
    frequent = counted.where(_step(F.col("n")) >= _least_step(counted)).select("pre_token", "n_pieces")
    head = dict(frequent.toPandas().itertuples(index=False, name=None))
    shared = documents.sparkSession.sparkContext.broadcast(head)

    rows = texts.mapInArrow(
        _documents(path, shared),
        "doc_id bigint, name bigint, n_bytes bigint, pre_token string, n bigint",
    )
    # Rows of documents have no pre-token; a key of their own spreads them over the join.
    rows = rows.withColumn("rare", F.col("pre_token").isNotNull()).withColumn(
        "pre_token", F.coalesce("pre_token", F.col("name").cast("string"))
    )
    counts = counted.select("pre_token", "n_pieces", F.lit(True).alias("rare"))
    totals = (
        rows.join(counts, ["pre_token", "rare"], "left")
        .groupBy("doc_id", "name")
        .agg(
            F.sum(F.col("n") * F.coalesce("n_pieces", F.lit(1))).alias("total"),
            F.max("n_bytes").alias("n_bytes"),
            F.count("n_bytes").alias("copies"),
        )
    )
    n_tokens = F.expr("total div copies")
    return totals.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > max_tokens).alias("over_limit"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
