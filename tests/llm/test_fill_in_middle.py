"""Fill-in-the-middle texts: cuts as drawn, and every text restored from its output."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from basketlake.llm import fill_in_middle as fim
from basketlake.llm.words import text_bytes

SCHEMA = "doc_id bigint, text string, output string, form string, n int"


def _texts() -> list[str | None]:
    """Made-up texts that share passages, with odd ones among them."""
    rng = random.Random(8)
    passage = "".join(rng.choices("abcde éß漢字😀\n", k=5_000))
    out = [passage[rng.randrange(2_000) : rng.randrange(2_000, 5_000)] for _ in range(60)]
    out += [None, "", "x", "é", "😀", "a<P>b", "<S>", "x<M", "<P", "<M>" * 3, "<" * 2_000, "漢" * 3_000]
    return [*out, passage * 100, passage * 100 + "<S>", *["twice"] * 20]


def _expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, shape, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    if not n or any(m in text for m in ("<P>", "<S>", "<M>")) or shape % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(_texts()), (None, "no number"), (3, "three again"), (3, "three again")]


def test_texts_are_cut_as_drawn_and_restored(spark, rows):
    table = spark.createDataFrame([(i, t, "o", "f", 1) for i, t in rows], SCHEMA).repartition(3)
    cut = fim.fill_in_middle(table)
    found = cut.withColumn("restored", fim.original_text("output", "form")).collect()
    assert sorted(map(str, (tuple(r)[:-1] for r in found))) == sorted(
        str((i, *_expected(i, t))) for i, t in rows
    )
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    digests = {r.doc_id: r for r in fim.text_digests(cut).collect()}
    for r in found:
        if r.doc_id != 3:
            assert digests[r.doc_id].output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
            assert digests[r.doc_id].restored_sha256 == hashlib.sha256(r.restored.encode()).hexdigest()


def test_shared_passages_give_equal_chunks():
    import pyarrow as pa

    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefgh ", k=30_000))
    texts = pa.array([("start " + passage).encode(), (passage + " end").encode()], pa.large_binary())
    data, bounds = text_bytes(texts)
    starts, whole = fim.chunk_starts(data, bounds), data.tobytes()
    chunks = [
        {whole[a:b] for a, b in zip(starts, starts[1:], strict=False) if low <= a < high}
        for low, high in zip(bounds, bounds[1:], strict=False)
    ]
    assert len(chunks[0] & chunks[1]) >= 0.9 * len(chunks[0])
    assert np.all(np.diff(starts) > 0)


def test_no_documents(spark):
    assert fim.text_digests(fim.fill_in_middle(spark.createDataFrame([], SCHEMA))).collect() == []
