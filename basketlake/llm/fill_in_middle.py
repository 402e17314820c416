"""Rearrange documents so that a model learns to fill in a missing middle.

Cuts are places between code points, while texts are stored as bytes. To find a cut
without decoding a text, it is chunked where a rolling hash of its last bytes says so;
passages that documents share then give equal chunks. Each task remembers what it needs
to know of a chunk, looked up by its whole content: its code points, whether it holds a
marker, and its outer bytes, which show markers that span chunks. Adding up the chunks'
code points leads to the chunk that holds a cut, and only that one is looked into.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.words import mix, text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
#: Percent of documents that stay plain, and percent of the others that begin with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

CHUNK_BITS = 9  # chunks of 512 bytes on average
LEAST_CHUNK = 64
LONGEST_KEPT = 8_192
KEPT_CHUNKS = 50_000

_CONTINUATION = bytes(range(0x80, 0xC0))
_BYTE_VALUE = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_MULTIPLIER = 0x9E3779B1

_SCHEMA = (
    "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
)


class Chunk(NamedTuple):
    """What is remembered of a chunk."""

    chars: int
    marked: bool
    head: bytes
    tail: bytes


class Chunks(dict):
    """Summaries of chunks by content; emptied when full, so that memory is bounded."""

    def __missing__(self, content: bytes) -> Chunk:
        found = Chunk(
            len(content.translate(None, _CONTINUATION)),
            any(m in content for m in MARKERS),
            content[:2],
            content[-2:],
        )
        if len(content) <= LONGEST_KEPT:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[content] = found
        return found


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First byte of every chunk of the texts that start at ``bounds``, and the end of the last.

    A chunk starts after 16 bytes whose hash has ``CHUNK_BITS`` leading zeros, if a
    character starts there and no such place lies shortly before it.
    """
    hashes = _BYTE_VALUE[data]
    for width in (1, 2, 4, 8):
        earlier = hashes[:-width] * np.uint32(pow(_MULTIPLIER, width, 1 << 32))
        hashes[width:] += earlier
    places = np.flatnonzero(hashes[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    places = places[np.diff(places, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    places = places[data[places] & 0xC0 != 0x80]
    return np.union1d(places, bounds)


def byte_offset(text: bytes, ends: np.ndarray, chars: np.ndarray, cut: int) -> int:
    """Byte at which code point number ``cut`` begins.

    ``ends`` holds the end of each chunk of the text and ``chars`` the code points up to there.
    """
    k = int(np.searchsorted(chars, cut))
    if k == len(chars) or chars[k] == cut:
        return int(ends[k]) if k < len(ends) else len(text)
    start, before = (int(ends[k - 1]), int(chars[k - 1])) if k else (0, 0)
    chunk = np.frombuffer(text, np.uint8)[start : int(ends[k])]
    return start + int(np.flatnonzero(chunk & 0xC0 != 0x80)[cut - before])


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four integers below 2**32 that depend on the seed and the document's id."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(name.encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]


def _rearranged(seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Chunks()
        for batch in text_slices(batches):
            data, bounds = text_bytes(batch["text"])
            starts = chunk_starts(data, bounds) if len(data) else bounds[:1]
            first = np.searchsorted(starts, bounds)
            whole, places = data.tobytes(), starts.tolist()
            rows = []
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                text = whole[bounds[i] : bounds[i + 1]]
                edges = places[first[i] : first[i + 1] + 1]
                counts, marked, tail = [], False, b""
                for start, end in zip(edges, edges[1:], strict=False):
                    chunk = known[whole[start:end]]
                    counts.append(chunk.chars)
                    seam = tail + chunk.head
                    marked = marked or chunk.marked or any(m in seam for m in MARKERS)
                    tail = (tail + chunk.tail)[-2:]
                chars = np.cumsum(counts, dtype=np.int64)
                n = int(chars[-1]) if counts else 0
                a, b, shape, order = _draws(seed, doc_id)
                if not n or marked or shape % 100 >= 100 - PLAIN_PERCENT:
                    rows.append((doc_id, n, "plain", None, None, text))
                    continue
                low, high = sorted((a % (n + 1), b % (n + 1)))
                ends = np.array(edges[1:]) - edges[0]
                p, m = (byte_offset(text, ends, chars, cut) for cut in (low, high))
                parts = [PREFIX + text[:p], SUFFIX + text[m:]]
                form = "psm"
                if order % 100 < SUFFIX_FIRST_PERCENT:
                    form = "spm"
                    parts.reverse()
                output = b"".join([*parts, MIDDLE, text[p:m]])
                rows.append((doc_id, n, form, low, high - low, output))
            columns = list(zip(*rows, strict=True))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            arrays[-1] = arrays[-1].view(pa.string())
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def fill_in_middle(documents: DataFrame, *, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``documents``.

    A text of ``n`` code points is cut at two places drawn from ``seed`` and its doc_id.
    ``output`` holds the parts behind their markers: prefix, suffix, middle (form ``psm``),
    or suffix, prefix, middle (``spm``). One text in ten stays ``plain``, with no part
    lengths, as do empty texts and those that already hold a marker.

    Only ``doc_id`` and ``text`` are read. A missing text is empty. Texts of any length are
    cut as a whole. Repeated rows come back repeated, and an empty table gives an empty
    result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(_rearranged(seed), _SCHEMA)


def original_text(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>")
    joined = F.transform(
        F.array(parts),
        lambda p: F.when(form == "psm", F.concat(p[1], p[3], p[2])).otherwise(
            F.concat(p[2], p[3], p[1])
        ),
    )
    return F.when(form == "plain", output).otherwise(joined[0])


def text_digests(rearranged: DataFrame) -> DataFrame:
    """Results of :func:`fill_in_middle` with SHA-256 digests in place of the texts.

    ``restored_sha256`` is that of the text rebuilt from the output.
    """
    return rearranged.withColumns(
        {
            "output_sha256": F.sha2("output", 256),
            "restored_sha256": F.sha2(original_text("output", "form"), 256),
        }
    ).drop("output")
