"""Block parsing by worked cases; the labeller by its accuracy on pages it was not trained on."""

from __future__ import annotations

import time

import numpy as np
import pytest

from shoptally.llm.main_text import BlockLabeller, labelled, main_texts, trained_labeller
from shoptally.llm.page_blocks import page_blocks
from shoptally.llm.page_samples import sample_pages

# A page made up for the test, with names and words that the sample pages do not share.
PAGE = """<!DOCTYPE html><html><head><title>Rain - The Valley Post</title><style>p{color:red}</style>
<script>var a = "</p><p>not text</p>";</script></head><body>
<div class="cookie-bar">We use cookies to improve this site. <button>Accept</button></div>
<header class="site-head"><a href="/">The Valley Post</a></header>
<nav><ul><li><a href="/n">News</a><li><a href="/s">Sports</a><li><a href="/w">Weather</a></ul></nav>
<article><h1>Rain floods the lower&nbsp;town</h1>
<p>Heavy rain fell on Monday &amp; Tuesday, and the river rose
   by <b>two</b> metres.<p>Nobody was hurt.<br>Schools stay closed.
<div class="ad-slot">Buy boots now! Sale ends soon.</div>
<blockquote>We have seen worse.</blockquote>
<p>Repairs begin <a href="/r" title="a > b">next week</a>.</p></article>
<section id="comments"><h3>2 comments</h3><div class="comment"><b>ann</b><p>Stay safe everyone, it was a long night for all of us.</p></div></section>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Mayor opens bridge</a></li><li><a href="/2">Fair returns</a></li></ul></aside>
<footer>&copy; 2024 The Valley Post. All rights reserved.</footer></body></html>"""

ARTICLE = ("Rain floods the lower town\nHeavy rain fell on Monday & Tuesday, and the river rose by two metres.\n"
           "Nobody was hurt. Schools stay closed.\nWe have seen worse.\nRepairs begin next week.")


def test_blocks():
    assert [b.text for b in page_blocks("a<b>b</b> c<br>d<p>e<p>f<ul><li>g<li>h</ul>i<!-- j --><td>k</td>l&lt;m")] == [
        "ab c d", "e", "f", "g", "h", "i", "k", "l<m"]
    path = page_blocks('<div class="adSlot top"><p>x<p>y')[1].path
    assert path == (("div", "ad", "slot", "top"), ("p",))
    assert page_blocks("a<script>b") == page_blocks("a<!-- b") == page_blocks('a<p title="b>c') == page_blocks("a")
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []


@pytest.mark.parametrize("piece", ["<a ", "<title>", "<div>x", "</div>", '<a x=">', "<!--", "<script ", "<p>x", "&amp", "= ' "])
def test_odd_markup_takes_linear_time(piece):
    start = time.monotonic()
    page_blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 20


def test_gradients():
    """Against differences of the loss."""
    pages = labelled(sample_pages(3, seed=5))
    model = BlockLabeller()
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    vectors, labels = [v.astype(np.float64) for v, _ in pages], [y for _, y in pages]

    def loss():
        scores, lengths = model.scores([model.project(v) for v in vectors])
        return sum(np.logaddexp(0, -scores[:n, i] * (2 * y - 1)).sum() for i, (y, n) in enumerate(zip(labels, lengths))) / lengths.sum()

    gradients = model.gradients(vectors, labels)
    rng = np.random.default_rng(0)
    for name, weights in model.weights.items():
        for _ in range(4):
            at = tuple(rng.integers(s) for s in weights.shape)
            if name == "inputs":
                at = (vectors[0].shape[1] - 8, at[1])  # the constant input, present in every block
            kept = weights[at]
            weights[at] = kept + 0.05
            above = loss()
            weights[at] = kept - 0.05
            below = loss()
            weights[at] = kept
            assert gradients[name][at] == pytest.approx((above - below) / 0.1, rel=0.05, abs=2e-5)


def test_held_out_accuracy():
    model = trained_labeller()
    right = blocks = 0
    for vectors, labels in labelled(sample_pages(200, seed=1234)):
        scores, _ = model.scores([model.project(vectors)])
        right += ((scores[:, 0] > 0) == (labels > 0)).sum()
        blocks += len(labels)
    assert right / blocks > 0.99


def test_main_texts(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (None, "v", "", None), (3, "w", "<nav><a>Home</a></nav>", None),
            (4, "long", "<article>" + "<p>A line of the story that goes on.</p>" * 30_000 + "</article>", None)]
    out = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {(r.page_id, r.url): r.text for r in out}
    assert len(out) == 6 and all(r.n_chars == len(r.text) for r in out)
    assert texts[1, "u"] == ARTICLE
    assert texts[2, None] == texts[None, "v"] == texts[3, "w"] == ""
    assert texts[4, "long"].count("\n") == 29_999


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
