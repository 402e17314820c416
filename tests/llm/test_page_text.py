"""Main text of web pages: the parser, the model on unseen layouts, and odd pages."""

from __future__ import annotations

import random

import pytest

from basketlake.llm.page_blocks import blocks
from basketlake.llm.page_layouts import labelled_page
from basketlake.llm.page_text import page_texts, trained_model


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("", []),
        ("plain &amp; simple\n text", ["plain & simple text"]),
        ("<p>one<b>two</b><p>three <br> four", ["onetwo", "three", "four"]),
        ("<script>var t='</p>';</script><p title='a>b'>x", ["x"]),
        ("<p>a < b <!-- hidden <p> --> c</p><style>p{}", ["a < b c"]),
        ("<p>one</p><svg><path><p>two</p>", ["one", "two"]),
        ("<p>one</p><select><option>x<p>two</p>", ["one", "x", "two"]),
        ("<p>one</p><select><option>x</select><p>two</p>", ["one", "two"]),
        ("<p>İ</p><script>x</script><p>y</p>", ["İ", "y"]),
    ],
)
def test_blocks(page, texts):
    assert [b.text for b in blocks(page)] == texts


def test_model_on_unseen_pages():
    rng, model = random.Random(77), trained_model()
    right = total = 0
    for _ in range(200):
        page, labels = labelled_page(rng)
        found = model.decode([model.score(b) for b in blocks(page)])
        right += sum(a == b for a, b in zip(found, labels, strict=True))
        total += len(labels)
    assert right / total > 0.98


def test_page_texts(spark):
    # A made-up page with the usual parts around an article.
    page = (
        '<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav>'
        '<div class="cookie-banner"><p>We use cookies to make this site work.</p></div>'
        "<article><h1>A title</h1><p>First   paragraph &amp; more.<p>Second.</article>"
        '<div class="comments"><p>I liked this a lot, thank you.</p></div>'
        "<aside><p>Related story</p></aside><footer>&copy; Site</footer></body></html>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (1, "u", page)]
    found = page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    text = "A title First paragraph & more. Second."
    assert sorted(tuple(r)[::2] for r in found) == [(1, text), (1, text), (2, ""), (3, "")]
    assert {r.n_chars for r in found} == {0, len(text)}
