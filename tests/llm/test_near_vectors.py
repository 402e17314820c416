"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from basketlake.llm import near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, keys string, n_links int"


def _vectors() -> list[tuple]:
    """Made-up vectors: groups of near copies, exact copies, scaled copies and odd ones."""
    rng = np.random.default_rng(5)
    out = []
    for size in (1, 1, 2, 5, 40, 150):
        centre = rng.standard_normal(16)
        out += [(centre + rng.standard_normal(16) * 0.19, size % 3) for _ in range(size)]
    out += [(v * 3, label) for v, label in out[:4]] + [out[3]] * 30
    out += [(rng.standard_normal(16), 1) for _ in range(60)]
    # Exactly at the limit, and just below it.
    out += [([1.0, 0.0], 1), ([0.93, np.sqrt(1 - 0.93**2)], 1), ([0.9299, np.sqrt(1 - 0.9299**2)], 1)]
    rows = [(i, [float(x) for x in v], label, "k", 1) for i, (v, label) in enumerate(out)]
    odd = [None, [], [0.0] * 16, [float("nan"), *[1.0] * 15], [None, *[1.0] * 15], [float("inf")] * 16, [1e30] * 16]
    rows += [(1000 + i, v, 1, None, 1) for i, v in enumerate(odd)]
    return [*rows, (2000, rows[0][1], None, None, 1), (None, rows[0][1], 1, None, 1), rows[7], rows[7]]


def _expected(rows: list[tuple], cosine: float) -> dict:
    vectors = {}
    for i, v, label, *_ in rows:
        if i is None:
            continue
        x = np.array([np.nan if c is None else np.float32(c) for c in v or []], float)
        good = label is not None and len(x) and np.isfinite(x).all() and x.any()
        vectors[i] = (label, x / np.linalg.norm(x)) if good else None
    links = {i: set() for i in vectors}
    for i, a in vectors.items():
        for j, b in vectors.items():
            if i != j and a and b and a[0] == b[0] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= cosine:
                links[i].add(j)
    component = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            k = todo.pop()
            if k not in component:
                component[k] = i
                todo += links[k]
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


@pytest.mark.parametrize("block", [2048, 256])
def test_links_and_groups(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rows = _vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_vectors(table).collect()}
    assert found == _expected(rows, 0.93)


def test_small_blocks_miss_few_links_and_invent_none(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 32)
    rng = np.random.default_rng(6)
    rows = []
    for group in range(150):
        centre = rng.standard_normal(32)
        for _ in range(4):
            vector = centre + rng.standard_normal(32) * 0.15
            rows.append((len(rows), [float(x) for x in vector], 0, None, group))
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = _expected(rows, 0.93)
    assert all(found[i] <= expected[i][0] for i in expected)
    assert sum(found.values()) >= 0.9 * sum(n for n, *_ in expected.values())


def test_no_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
