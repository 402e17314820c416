"""Main text of web pages by a linear-chain conditional random field.

The leaf blocks of a page form a chain. Each is scored as main text or not from the tags
around it, the words in their class, id and role, and simple features of its text; a
second set of weights scores neighbouring labels. The best labelling of the whole chain is
found with the Viterbi algorithm.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.page_blocks import Block, blocks
from basketlake.llm.page_layouts import labelled_page

TRAINING_PAGES = 1200
PASSES = 3
SIZES = (1, 3, 6, 12, 24, 48)
MAX_PATHS = 20_000

Path = tuple[tuple[str, tuple[str, ...]], ...]


def path_features(path: Path) -> list[str]:
    """Names of the tags around a block and of the words that mark them."""
    found = {f"in {tag}" for tag, _ in path}
    found |= {f"named {name}" for _, names in path for name in names}
    found.add(f"parent {path[-1][0]}" if path else "no parent")
    return sorted(found)


def text_features(block: Block) -> list[str]:
    size = sum(len(block.text) > 6 * n for n in SIZES)
    links = "none" if block.link_share == 0 else "some" if block.link_share < 0.6 else "most"
    end = "stop" if block.text[-1] in ".!?:;\"'" else "open"
    return [f"size {size}", f"links {links}", f"ends {end}"]


class PageModel:
    """Weights of a chain with two labels: 0 for other blocks and 1 for main text."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {"bias": 0.0}
        self.steps = np.zeros((2, 2))
        self.paths: dict[Path, float] = {}

    def score(self, block: Block) -> float:
        """How much the features speak for main text."""
        known = self.paths.get(block.path)
        if known is None:
            if len(self.paths) >= MAX_PATHS:
                self.paths.clear()
            known = self._sum(path_features(block.path)) + self.weights["bias"]
            self.paths[block.path] = known
        return known + self._sum(text_features(block))

    def _sum(self, features: list[str]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def decode(self, scores: list[float]) -> list[bool]:
        """Best labels of a chain of blocks."""
        if not scores:
            return []
        (oo, om), (mo, mm) = self.steps.tolist()
        other, main, back = 0.0, scores[0], []
        for score in scores[1:]:
            from_main = (main + mo > other + oo, main + mm > other + om)
            back.append(from_main)
            other, main = (
                main + mo if from_main[0] else other + oo,
                (main + mm if from_main[1] else other + om) + score,
            )
        label = main > other
        labels = [label]
        for from_main in reversed(back):
            label = from_main[label]
            labels.append(label)
        return labels[::-1]

    def text(self, page: str) -> str:
        """Main text of a page, blocks joined by one space."""
        found = list(blocks(page))
        labels = self.decode([self.score(b) for b in found])
        return " ".join(b.text for b, main in zip(found, labels, strict=True) if main)

    def fit(self, pages: list[tuple[list[list[str]], np.ndarray]], passes: int, rate: float = 0.2) -> None:
        """Maximise the likelihood of labelled chains by adaptive gradient steps."""
        seen: dict[str, float] = {}
        seen_steps = np.full((2, 2), 1e-6)
        for _ in range(passes):
            for features, labels in pages:
                scores = np.array([self._sum(f) for f in features])
                main, pairs = self._marginals(scores)
                for names, error in zip(features, (labels - main).tolist(), strict=True):
                    for name in names:
                        seen[name] = seen.get(name, 1e-6) + error * error
                        step = rate * error / seen[name] ** 0.5
                        self.weights[name] = self.weights.get(name, 0.0) * (1 - 1e-5) + step
                actual = np.zeros((2, 2))
                np.add.at(actual, (labels[:-1], labels[1:]), 1)
                gap = actual - pairs
                seen_steps += gap * gap
                self.steps += rate * gap / np.sqrt(seen_steps)
        self.paths.clear()

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of main text for each block, and expected counts of label pairs."""
        n = len(scores)
        moves = np.exp(self.steps - self.steps.max())
        emit = np.stack([np.ones(n), np.exp(np.clip(scores, -30, 30))], axis=1)
        forward, backward = np.empty((n, 2)), np.ones((n, 2))
        forward[0] = emit[0] / emit[0].sum()
        for i in range(1, n):
            row = forward[i - 1] @ moves * emit[i]
            forward[i] = row / row.sum()
        for i in range(n - 2, -1, -1):
            row = moves @ (emit[i + 1] * backward[i + 1])
            backward[i] = row / row.sum()
        both = forward * backward
        pairs = forward[:-1, :, None] * moves * (emit[1:] * backward[1:])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)


@lru_cache(maxsize=2)
def trained_model(pages: int = TRAINING_PAGES, seed: int = 5) -> PageModel:
    """A model trained on ``pages`` made-up labelled pages."""
    rng = random.Random(seed)
    chains = []
    for _ in range(pages):
        page, labels = labelled_page(rng)
        features = [["bias", *path_features(b.path), *text_features(b)] for b in blocks(page)]
        chains.append((features, np.array(labels, dtype=np.int64)))
    model = PageModel()
    model.fit(chains, PASSES)
    return model


def _extract(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: PageModel = shared.value
        for batch in batches:
            texts = [model.text(page.as_py() or "") for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["page_id"],
                    batch["url"],
                    pa.array(texts, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                names=["page_id", "url", "text", "n_chars"],
            )

    return run


def page_texts(pages: DataFrame, *, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` is the article without what surrounds it: white space inside a block becomes
    one space and blocks are joined by one space. A missing or blank page gives an empty
    text. Only ``page_id``, ``url`` and ``html`` are read. Repeated rows come back repeated,
    and an empty table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_model(training_pages))
    rows = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")
    )
    return rows.mapInArrow(_extract(shared), "page_id bigint, url string, text string, n_chars bigint")
