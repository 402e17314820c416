"""Split web pages into leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"""
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

#: Tags that stand inside a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never text of the page.
HIDDEN = frozenset("script style noscript template title svg iframe object textarea select".split())
#: Of these, the tags whose content is not markup: without an end tag they hide the rest.
RAW = frozenset("script style title iframe textarea".split())
#: A start tag of the key ends an open tag of the value.
ENDS = {
    **dict.fromkeys(
        "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
        "main nav ol p pre section table ul".split(),
        frozenset({"p"}),
    ),
    "li": frozenset({"li", "p"}),
    "dt": frozenset({"dt", "dd", "p"}),
    "dd": frozenset({"dt", "dd", "p"}),
    "tr": frozenset({"tr", "td", "th", "p"}),
    "td": frozenset({"td", "th", "p"}),
    "th": frozenset({"td", "th", "p"}),
}


class Block(NamedTuple):
    """Text of a leaf block, the open tags around it, and how much of it is in links."""

    text: str
    path: tuple[tuple[str, tuple[str, ...]], ...]
    link_share: float


def _names(attributes: str) -> tuple[str, ...]:
    """Lower-case words in the class, id and role of a tag."""
    found = (next(filter(None, m), "") for m in ATTRIBUTE.findall(attributes))
    return tuple(sorted({w for v in found for w in NAME_PART.findall(CAMEL.sub(" ", v).lower())}))


def blocks(page: str) -> Iterator[Block]:
    """Leaf blocks of a page in order; blank ones are left out.

    Tags may be left open. A comment, script or style that never ends hides the rest.
    """
    path: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked: list[str] = []
    in_link = False
    lower: str | None = None

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            share = len(" ".join("".join(linked).split())) / len(text)
            yield Block(text, tuple(path), min(share, 1.0))
        parts.clear()
        linked.clear()

    at = 0
    while True:
        start = page.find("<", at)
        text = page[at : start if start >= 0 else len(page)]
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)
        if start < 0:
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            if end < 0:
                break
            at = end + 3
            continue
        if page.startswith(("<!", "<?"), start):
            end = page.find(">", start)
            if end < 0:
                break
            at = end + 1
            continue
        tag = TAG.match(page, start)
        if tag is None:
            parts.append("<")
            at = start + 1
            continue
        at = tag.end()
        closing, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        name = name.lower()
        if name in INLINE:
            if name == "a":
                in_link = not closing
            continue
        if name in HIDDEN:
            if not closing and not attributes.endswith("/"):
                lower = lower if lower is not None else _ascii_lower(page)
                end = lower.find(f"</{name}", at)
                if end >= 0:
                    at = end
                elif name in RAW:
                    break
            continue
        yield from block()
        if closing:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == name:
                    del path[i:]
                    break
            in_link = False
        elif name not in VOID:
            ended = ENDS.get(name, frozenset())
            while path and path[-1][0] in ended:
                path.pop()
            path.append((name, _names(attributes) if attributes else ()))
    yield from block()


def _ascii_lower(text: str) -> str:
    """A-Z in lower case; unlike ``str.lower`` this never changes the length."""
    return text.translate({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
