"""Extraction from pages whose article is known: page templates made up for the test, and a table."""

from __future__ import annotations

import random
import re
from html import unescape

import pytest

from civicflow.llm import html_text
from civicflow.sources.tables import read_table


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return html_text.learn_weights(read_table(spark, data_dir, "pages"))


def test_marked_articles(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        pages = {(r.page_id, r.url, r.html) for r in read_table(spark, folder, "pages").collect()}
        expected = set()
        for page_id, url, html in pages:
            article = re.search(r"<article>(.*?)</article>", html or "", re.S)
            text = re.sub(r"</?(?:p|h1|br)>", " ", article[1]) if article else ""
            text = " ".join(unescape(re.sub(r"<[^>]+>", "", text)).split())
            expected.add((page_id, url, text, len(text)))
        assert {tuple(r) for r in html_text.page_texts(spark, folder).collect()} == expected


ARTICLE = "<h1>One title</h1><p>First <b>bold</b>ly said &amp; done.<p>Second&nbsp;part,\n with <a href='/x'>a link</a> in it.</p>"
TEXT = "One title First boldly said & done. Second part, with a link in it."


@pytest.mark.parametrize(
    "page,text",
    [
        (None, ""),
        ("", ""),
        ("no markup at all, just words", "no markup at all, just words"),
        (f"<body><header><h2>Site</h2></header><main>{ARTICLE}</main><p>Imprint and more</p></body>", TEXT),
        (f"<div id=wrap><ul><li><a href=/>Home</a><li><a href=/b>About</a></ul><div>{ARTICLE}</div><div class='comments'><p>I liked it a lot, more please</p></div></div>", TEXT),
        (f"<article>{ARTICLE.replace('<p>Second', '<form>' + 'Mail address ' * 50 + '</form><aside>x</aside><p>Second')}</article>", TEXT),
        (f"<script>if (a<b) '<p>no</p>'</script><style>p</style><!-- <p>no</p> --><article>{ARTICLE}</article><div class='cookie-notice'>We use them", TEXT),
        (f"<article>{ARTICLE}<section class='reader comments'><article class='comment'><p>First!</p></article></section></article><foot", TEXT),
        ("<article><p title='a>b'>x &lt;y&gt; &#233;&eacute &am</p></article>", "x <y> éé &am"),
        ("<nav>only a menu</nav>", ""),
        (f"<body><form action=/><div>Site menu</div><article>{ARTICLE}</article><p>Imprint</p></form></body>", TEXT),
        (f"<div class='has-sidebar'><article>{ARTICLE}</article></div>", TEXT),
        (f"<div class='search-results'><form><article>{ARTICLE}</article></form></div><div class=comments><article>I liked it a lot</article></div>", TEXT),
        (f"<main class='content no-sidebar'>{ARTICLE}</main>", TEXT),
        (f"<article id='notice-of-meeting'>{ARTICLE}</article>", TEXT),
        (f"<article class='prose hidden md:block'>{ARTICLE}</article>", TEXT),
        (f"<nav><a href=/>Home</a><article>{ARTICLE}</article>", TEXT),
        ("<article><p>See <a title='a truly hidden gem' href=/>this</a>, <span class='share'>my share</span> and <label>that</label>.</p></article>", "See this, my share and that."),
        ("<article><p>Seen <span class='ad'>Buy now</span>here</p></article>", "Seen here"),
        ("<article><p>Seen</p><p hidden>not</p><div style='color:red; display: none'>nor</div><p aria-hidden=\"true\">this</p></article>", "Seen"),
    ],
)
def test_layouts(weights, page, text):
    assert html_text.article_text(page, weights) == text


def test_best_stretch_is_the_best_of_all():
    draw = random.Random(3)
    for _ in range(500):
        scores = [draw.randint(-4, 4) for _ in range(draw.randint(0, 12))]
        first, last = html_text.best_stretch(scores)
        assert sum(scores[first:last]) == max(sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(a, len(scores) + 1))


def test_empty_table(spark):
    pages = spark.createDataFrame([], "url string, html string")
    assert pages.select(html_text.main_text("html", html_text.learn_weights(pages))).count() == 0


def test_long_page(weights):
    assert html_text.article_text("<article>" + "<p>word" * 100_000, weights) == " ".join(["word"] * 100_000)
