"""Blocks by hand, whole pages of several layouts, and the labeller's held-out accuracy."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from vellum.llm import block_labeller
from vellum.llm.main_text import extract_main_text, learn_blocks, page_blocks

WORDS = "rain fell on the quiet town while people walked home under old trees and talked of news".split()


@pytest.fixture(scope="module")
def labeller():
    return block_labeller.trained_labeller(WORDS)


def test_blocks():
    html = "<div class='Big-Post'><p>a<b>b</b>&amp;&#233; \n c<br>d<p>e<script>var x='<p>no</p>'</script></div><!-- no -->f &lt;"
    assert page_blocks(html) == [(("div Big-Post", "p"), "ab&é c d"), (("div Big-Post", "p"), "e"), ((), "f <")]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []


def test_left_out_end_tags():
    assert page_blocks("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>") == [(("ul", "li"), text) for text in "abcd"]
    assert page_blocks("<table><tr><td>a<td>b<tr><th>c</table>d") == [(("table", "tr", "td"), "a"), (("table", "tr", "td"), "b"), (("table", "tr", "th"), "c"), ((), "d")]
    assert page_blocks("<dl><dt>a<dd>b<dt>c</dl>") == [(("dl", "dt"), "a"), (("dl", "dd"), "b"), (("dl", "dt"), "c")]
    assert page_blocks("<p><b>a" + "<i>" * 20 + "<div>b</div>") == [(("p", "b"), "a"), (("div",), "b")]


@pytest.mark.parametrize("tag", ["li", "td", "dd", "div"])
def test_memory_of_unclosed_elements(tag):
    tracemalloc.start()
    assert len(page_blocks(f"<{tag}>x" * 100_000)) == 100_000
    assert tracemalloc.get_traced_memory()[1] < 60e6
    tracemalloc.stop()


def test_labels_of_new_layouts(labeller):
    draw = random.Random(77)
    pages = [block_labeller.made_up_page(draw, WORDS) for _ in range(300)]
    right = np.concatenate([found == labels for found, (_, labels) in zip(labeller.label([b for b, _ in pages]), pages)])
    assert right.mean() > 0.98


def test_slopes_match_differences():
    draw = random.Random(1)
    labeller = block_labeller.BlockLabeller(3)
    labeller.weights["path"] += np.random.default_rng(0).normal(0, 0.3, labeller.weights["path"].shape)
    pages = [block_labeller.made_up_page(draw, WORDS) for _ in range(3)]
    blocks, labels = [b for b, _ in pages], np.concatenate([np.array(x, float) for _, x in pages])

    def loss():
        chance, _ = labeller._chances(blocks)
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    _, slopes = labeller._chances(blocks, labels)
    for name, weight in labeller.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        weight[at] += 1e-5
        more = loss()
        weight[at] -= 2e-5
        less = loss()
        weight[at] += 1e-5
        assert slopes[name][at] == pytest.approx((more - less) / 2e-5, rel=1e-3)


def test_pages(spark, labeller):
    # Made-up pages.
    pages = [
        (1, "<nav><a>Home</a></nav><article><h1>Title</h1><p>Rain fell on the town.</p></article><footer>&copy; us</footer>", "Title Rain fell on the town."),
        (2, "<div id='menu'><a>Home</a></div><div class='post-content'><p>Rain fell.</p><p>People walked home.</p></div><div class='comments'><p>Nice rain!</p></div>", "Rain fell. People walked home."),
        (3, None, ""),
        (4, "", ""),
        (5, "<article>" + "<p>rain</p>" * 20_000 + "</article>", " ".join(["rain"] * 20_000)),
    ]
    table = spark.createDataFrame([(i, f"u{i}", html, "x") for i, html, _ in pages], "page_id long, url string, html string, text string")
    got = {r["page_id"]: (r["url"], r["text"]) for r in extract_main_text(table, labeller).collect()}
    assert got == {i: (f"u{i}", text) for i, _, text in pages}
    assert extract_main_text(table.where("false"), labeller).count() == 0


ARTICLE = "<h1>The old mill</h1><p>The mill was built in 1802 by two brothers.</p>{}<p>It burned down after the flood.</p>"


@pytest.mark.parametrize(
    "page, between",
    [
        # Made-up pages, whose parts have no telling names.
        (f"<article>{ARTICLE.format('<div>This website uses cookies to give you the best experience. <a>Accept</a></div>')}</article>", ""),
        (f"<article>{ARTICLE.format('<p>Advertisement: Get new shoes at half price today</p>')}</article>", ""),
        (f"<article>{ARTICLE.format('')}<h3>3 comments</h3><ul><li>Great read, thank you!</li><li>My grandfather worked there.</li></ul></article>", ""),
        (f"<div><a>Home</a> <a>News</a> <a>Contact</a></div><article>{ARTICLE.format('')}</article><div>Copyright 2024 Mill Museum. All rights reserved.</div>", ""),
        # Text that only looks like something else.
        (f"<article>{ARTICLE.format('<section class=related-work><p>Earlier studies of mills looked at the river.</p></section>')}</article>", "Earlier studies of mills looked at the river."),
        (f"<article>{ARTICLE.format('<p>Its area is <math><mi>a</mi><mo>=</mo><mn>2</mn></math> here.</p>')}</article>", "Its area is a=2 here."),
    ],
    ids=["notice", "advert", "comments", "menu and copyright", "chapter", "formula"],
)
def test_parts_without_telling_names(labeller, page, between):
    blocks = page_blocks(page)
    kept = [text for (_, text), is_main in zip(blocks, labeller.label([blocks])[0]) if is_main]
    assert kept == [text for text in ("The old mill", "The mill was built in 1802 by two brothers.", between, "It burned down after the flood.") if text]


def test_learning_from_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert len(learn_blocks(empty).label([[]])[0]) == 0


def test_articles_of_the_pages_table(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages, learn_blocks(pages)).collect()}
    for row in pages.collect():
        articles = [text for path, text in page_blocks(row["html"]) if "article" in path]
        assert got[row["page_id"]] == " ".join(articles)
