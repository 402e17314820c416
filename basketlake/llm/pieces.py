"""Fast exact use of a byte-level BPE tokenizer file.

The tokenizer cuts a text into pre-tokens (a word with its leading space, a run of
digits, punctuation or white space) and splits each on its own. No pre-token continues
past a space that follows a visible character, so texts are cut there and the ids of
each part are remembered. Memory is bounded: the stores are emptied when full.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex

DEFAULT_FILE = "byte_bpe_50k.json"
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CUT = regex.compile(r"(?<=\S) ")
SPACED = tuple(chr(c) + " " for c in range(sys.maxunicode + 1) if chr(c).isspace())
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
MAX_PARTS = 250_000
MAX_PRE_TOKENS = 700_000


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {b: chr(b if b in visible else next(hidden)) for b in range(256)}


def parts_of(text: str) -> list[str]:
    """Parts of a text; all but the first have lost one leading space."""
    if any(pair in text for pair in SPACED):
        return CUT.split(text)
    return text.split(" ")


def pre_tokens(part: str, spaced: bool) -> list[str]:
    """Pre-tokens of a part, with its leading space if ``spaced``."""
    space = " " if spaced else ""
    if part.isalpha():
        return [space + part]
    word = part.rstrip(PUNCTUATION)
    if word.isalpha():
        return [space + word, part[len(word) :]]
    return PRE_TOKEN.findall(space + part)


class _Parts(dict):
    """Ids of parts that follow a space, as little-endian 32-bit integers."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, part: str) -> bytes:
        if len(self) >= MAX_PARTS:
            self.clear()
        ids = self[part] = self.encoder.part(part, True)
        return ids


class PieceEncoder:
    """Encodes texts as the tokenizer file does, without added special tokens.

    Special tokens that occur inside a text are recognised, as is the library's default.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        setup = json.loads(self.tokenizer.to_str())
        split = setup["pre_tokenizer"] or {}
        if (
            setup["normalizer"]
            or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space")
            or not split.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.model = self.tokenizer.model
        self.specials = tuple(t["content"] for t in setup["added_tokens"])
        self.characters = _byte_characters()
        self.known: dict[str, bytes] = {}
        self.parts = _Parts(self)

    def spelled(self, piece: str) -> str:
        """A pre-token in the vocabulary's characters, one for each byte."""
        return piece.encode().decode("latin-1").translate(self.characters)

    def pre_token(self, piece: str) -> bytes:
        """Ids of one pre-token."""
        ids = self.known.get(piece)
        if ids is None:
            if len(self.known) >= MAX_PRE_TOKENS:
                self.known.clear()
            ids = [t.id for t in self.model.tokenize(self.spelled(piece))]
            ids = np.array(ids, dtype="<u4").tobytes()
            self.known[piece] = ids
        return ids

    def part(self, part: str, spaced: bool) -> bytes:
        return b"".join([self.pre_token(p) for p in pre_tokens(part, spaced)])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.specials):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        parts = parts_of(text)
        return self.part(parts[0], False) + b"".join(map(self.parts.__getitem__, parts[1:]))

    def split_specials(self, text: str) -> Iterator[tuple[str, bool]]:
        """Stretches of a text, and whether each is a special token."""
        if not any(s in text for s in self.specials):
            yield text, False
            return
        start = 0
        for _, (begin, end) in self._special_spans(text):
            yield text[start:begin], False
            yield text[begin:end], True
            start = end
        yield text[start:], False

    def _special_spans(self, text: str) -> list[tuple[int, tuple[int, int]]]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        special = set(self.tokenizer.get_added_tokens_decoder())
        return [x for x in zip(found.ids, found.offsets, strict=True) if x[0] in special]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a file, shared by all tasks of a worker process."""
    return PieceEncoder(path)
