"""Made-up pages whose main text is known, to train the extraction model.

Layouts combine the ways in which sites mark articles and what surrounds them. Texts are
random letters; their lengths overlap between main text and the rest, so that a model has
to learn from the structure of a page.
"""

from __future__ import annotations

import random

#: Class and id names by the kind of part that they usually mark.
OTHER = {
    "menu": "nav navbar menu navigation topnav breadcrumb breadcrumbs toolbar pagination tabs",
    "header": "header masthead topbar logo branding site-header page-header",
    "footer": "footer copyright bottom colophon site-footer legal imprint",
    "sidebar": "sidebar aside related widget recommended trending popular more-stories rail",
    "notice": "cookie cookies notice consent banner alert popup modal gdpr newsletter paywall",
    "advert": "ad ads advert advertisement sponsored sponsor promo promotion adsbygoogle",
    "form": "form search login signup subscribe contact-form subscription",
    "comments": "comments comment commentlist reply replies discussion disqus respond responses",
    "share": "share social sharing follow tags meta byline",
}
TAGS = {
    "menu": "nav div ul",
    "header": "header div",
    "footer": "footer div",
    "sidebar": "aside div section",
    "notice": "div section aside",
    "advert": "div aside section",
    "form": "form div",
    "comments": "section div ol",
    "share": "div ul",
}
MAIN = "content article post entry story main body text article-body post-content entry-content"
BLOCKS = ("p", "p", "p", "p", "p", "h2", "h3", "blockquote", "ul><li", "pre", "table><tr><td", "div")
WRAPPERS = "wrapper container page site row col column inner layout app grid block"


def _text(rng: random.Random, most: int) -> str:
    count = rng.choice([1, 2, 4, 8, 16, 32, 64])
    words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(min(count, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", "?", ":"])


def _end(tags: str) -> str:
    """End tags for nested tags written as ``outer><inner``."""
    return "".join(f"</{tag}>" for tag in reversed(tags.split("><")))


def _marked(rng: random.Random, tag: str, names: str) -> str:
    name = rng.choice(names.split())
    attribute = rng.choice(["class", "class", "id"])
    return f'<{tag} {attribute}="{name}">' if rng.random() < 0.85 else f"<{tag}>"


def _other(rng: random.Random, kind: str) -> list[tuple[str, str | None]]:
    tag = rng.choice(TAGS[kind].split())
    telling = tag in ("nav", "header", "footer", "aside", "form")
    start = f"<{tag}>" if telling and rng.random() < 0.5 else f'<{tag} class="{rng.choice(OTHER[kind].split())}">'
    out: list[tuple[str, str | None]] = [(start, None)]
    for _ in range(rng.randint(1, 6)):
        text = _text(rng, 8 if kind in ("menu", "share", "form") else 64)
        inner = rng.choice(["p", "p", "div", "li", "ul><li", "", "", "h2", "h3", "h4"])
        linked = rng.random() < (0.9 if kind in ("menu", "share") else 0.25)
        out.append((f"<{inner}>" if inner else "<br>", None))
        out.append((f'<a href="/x">{text}</a>' if linked else text, "other"))
        out.append((_end(inner) if inner else "", None))
    return [*out, (f"</{tag}>", None)]


def _main(rng: random.Random) -> list[tuple[str, str | None]]:
    out: list[tuple[str, str | None]] = []
    if rng.random() < 0.8:
        wrap = rng.random() < 0.2
        out += [("<header><h1>" if wrap else "<h1>", None), (_text(rng, 16), "main")]
        out.append(("</h1></header>" if wrap else "</h1>", None))
    for _ in range(rng.randint(1, 14)):
        tag = rng.choice(BLOCKS)
        out += [(f"<{tag}>", None), (_text(rng, 64), "main")]
        out.append((_end(tag) if tag != "p" or rng.random() < 0.8 else "", None))
        if rng.random() < 0.15:
            out += _other(rng, rng.choice(["advert", "sidebar", "share", "notice", "form"]))
    if rng.random() < 0.15:
        out += _other(rng, "comments")
    return out


def labelled_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page, and for each of its leaf blocks whether it is main text."""
    before = rng.choices(["menu", "header", "notice", "advert", "sidebar", "form"], k=rng.randint(0, 4))
    after = rng.choices(["comments", "sidebar", "advert", "form", "share", "notice"], k=rng.randint(0, 4))
    pieces: list[tuple[str, str | None]] = [("<html><body>", None)]
    for _ in range(rng.choice([0, 0, 1, 2])):
        pieces.append((_marked(rng, "div", WRAPPERS), None))
    for kind in before:
        pieces += _other(rng, kind)
    tag = rng.choice(["article", "article", "main", "div", "div", "section", ""])
    if tag:
        plain = tag in ("article", "main") and rng.random() < 0.6
        pieces.append((f"<{tag}>" if plain else _marked(rng, tag, MAIN), None))
    pieces += _main(rng)
    pieces.append((f"</{tag}>" if tag else "<br>", None))
    for kind in after:
        pieces += _other(rng, kind)
    if rng.random() < 0.7:
        pieces += _other(rng, "footer")
    page = "".join(text for text, _ in pieces)
    return page, [label == "main" for _, label in pieces if label]
