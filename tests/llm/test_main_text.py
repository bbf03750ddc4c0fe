"""Tests for HTML block parsing, LSTM gradients and main-text extraction on unseen pages."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest

from tallyloom.llm import lstm
from tallyloom.llm.html_blocks import parse_blocks
from tallyloom.llm.main_text import (
    extract_main_text,
    fit_labeller,
    extract_texts_from_html,
)
from tallyloom.llm.page_layouts import SyntheticPage

# A synthetic article, embedded in several synthetic site layouts.
ARTICLE_BLOCKS = [
    "Tides and the moon",
    "The sea rises twice a day, and people on every coast have long known that the moon leads it.",
    "Why twice?",
    "The far side of the earth is pulled less than its centre, so the water bulges there as well.",
    "Fishers plan by these hours & so do the pilots who bring large ships into shallow harbours.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(
    *map(html.escape, ARTICLE_BLOCKS)
)
NAV_LINKS_HTML = '<ul><li><a href="/">Start</a><li><a href="/a">World</a><li><a href="/b">Sport</a></ul>'
COMMENT_HTML = "<p>I have lived by the sea for forty years and never thought about it. Thank you!</p>"
PAGES_BY_LAYOUT = {
    "semantic": f"""<header><h1>The Daily Shore</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under nature</footer></article><section id="comments"><h2>3 remarks</h2>
        <article>{COMMENT_HTML * 9}</article></section></main><aside>{COMMENT_HTML}</aside><footer>© Shore""",
    "classes": f"""<body class="has-sidebar"><div id="cookie-bar">We store cookies.</div>
        <div class="top-menu">{NAV_LINKS_HTML}</div><div class="post tag-social">{ARTICLE_HTML}
        <div class="ad-box">Boats at half price, this week only.</div></div>
        <div class="comments">{COMMENT_HTML}</div><form><p>Join our list</p></form>
        <div id="footer">All rights reserved</div>""",
    "anonymous": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>More</h3>{NAV_LINKS_HTML}</div></div><div class="x5"><h3>Comments</h3>
        <div><div><a href="/u">gull</a></div>{COMMENT_HTML}</div></div><div>© 2020 Shore</div>""",
    "wrapped": f"""<form id="page"><nav>{NAV_LINKS_HTML}</nav><div class="text">{ARTICLE_HTML}</div>
        <div class="sidebar">{COMMENT_HTML}</div></form>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>{ARTICLE_BLOCKS[0]}</h1>{"<br><br>".join(ARTICLE_BLOCKS[1:])}
        <tr><td>© 2020 Shore <a href="/c">Contact</a></table>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def pages(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/pages.parquet")


@pytest.fixture(scope="module")
def labeller(pages):
    return fit_labeller(pages.filter("page_id % 2 = 0"))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>x --><STYLE>p{}</STYLE>seen",
            ["seen"],
        ),
        ("<p>in<b>line</b>\n\t &lt;i&gt;&nbsp;&#233;&amp;amp;", ["inline <i> é&amp;"]),
        ("<p>one<p><i>open<br>two", ["one", "open", "two"]),
        ("<a title='a>b' href=x>1 < 2</a></span></p>", ["1 < 2"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless numbers"
        ),
        ("<div>a<div>b</div>c</div>", ["a", "b", "c"]),
        (
            "<p hidden>x</p><p style='display: none'>y</p><svg/><noscript><p>z</noscript>w",
            ["w"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<p class='", ["a", "b", "c", "d"]),
    ],
)
def test_parse_blocks_returns_visible_text(markup, texts):
    assert [block.text for block in parse_blocks(markup)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 5, 1]
    weights = {
        name: w.astype(float) for name, w in lstm.init_weights(4, 3, rng).items()
    }
    features = rng.normal(size=(9, 4))
    labels = np.array([0, 1, 1, 0, np.nan, 1, 0, 0, 1])

    def loss(overrides):
        logits = lstm.predict_logits(weights | overrides, features, lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in lstm.compute_gradients(
        weights, features, lengths, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_diff = loss({name: weights[name] + delta}) - loss(
            {name: weights[name] - delta}
        )
        assert loss_diff == pytest.approx(2 * (gradient * delta).sum(), rel=1e-5)


def test_extracts_exact_article_text_from_held_out_pages(pages, labeller):
    for row in extract_main_text(pages.filter("page_id % 2 = 1"), labeller).collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        blocks = [" ".join(html.unescape(fragment).split()) for fragment in fragments]
        assert row.text == "\n".join(filter(None, blocks))


@pytest.mark.parametrize("site", PAGES_BY_LAYOUT)
def test_extracts_article_from_unseen_layouts(labeller, site):
    assert extract_texts_from_html([PAGES_BY_LAYOUT[site]], labeller) == [
        "\n".join(ARTICLE_BLOCKS)
    ]


def test_block_accuracy_on_unseen_synthetic_pages(labeller, prose):
    rng = random.Random(99)
    words = prose(2000).split()
    synthetic = [SyntheticPage(words, rng) for _ in range(200)]
    is_correct = [
        (block.text in page.article) == (block.text in text.split("\n"))
        for page, text in zip(
            synthetic,
            extract_texts_from_html([page.html for page in synthetic], labeller),
        )
        for block in parse_blocks(page.html)
    ]
    assert np.mean(is_correct) >= 0.98


def test_handles_null_empty_boilerplate_and_long_pages(table, labeller):
    long_page = f"<article>{ARTICLE_HTML * 2000}</article>"
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (4, long_page, ""),
    ]
    schema = "page_id bigint, html string, text string"
    result = extract_main_text(
        table(schema, [*rows, (None, ARTICLE_HTML, ""), (None, ARTICLE_HTML, "")]),
        labeller,
    )
    expected = [
        "",
        "",
        "",
        "\n".join(ARTICLE_BLOCKS * 2000),
        *["\n".join(ARTICLE_BLOCKS)] * 2,
    ]
    assert [row.text for row in result.collect()] == expected


def test_empty_input_fits_labeller_and_returns_no_rows(table):
    pages = table("page_id bigint, html string", [])
    assert (
        extract_main_text(
            pages, fit_labeller(pages, invented_pages=9, epochs=1)
        ).collect()
        == []
    )
