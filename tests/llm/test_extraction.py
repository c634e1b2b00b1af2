"""Tests for main-text extraction on hand-written pages, unseen synthetic pages and malformed HTML."""

import re
from html import unescape
from itertools import product
from random import Random

import pytest

from gridloom.llm import queries
from gridloom.llm.dom import Forest
from gridloom.llm.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    extract_main_blocks,
    starter_extractor,
)
from gridloom.llm.page_examples import generate_synthetic_pages
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text

FIRST, SECOND, NOISE = (f"{generate_text(n, 45).capitalize()}." for n in range(3))
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
ARTICLE_HTML = f"<h1>Dams &amp; rivers</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}</article></main><aside><p>{NOISE}</p>"
    f"</aside><footer>{NOISE}</footer>",
    "class names": f"<div class='cookieBanner'><p>{NOISE}</p></div><div id='page' class='has-sidebar'>"
    f"<div class='post'>{ARTICLE_HTML}</div><div id='sidebar'><p>{NOISE}</p></div></div><p class='site_footer'>{NOISE}</p>",
    "no hints": f"<div class='x1'>{MENU_HTML}</div><div class='x2'>{ARTICLE_HTML}</div><div class='x3'>© 2020 Example</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>",
    "long comments": f"<article>{ARTICLE_HTML}</article><section id='comments'><h2>Comments</h2>"
    + f"<article><p>{NOISE} {NOISE}</p></article>" * 5,
    "furniture within": f"<article><h1>Dams &amp; rivers</h1><div class='share'>Share this</div><p>{FIRST}</p>"
    f"<div class='ad'><p>{NOISE}</p></div><p>Short.</p><aside>{NOISE}</aside><p>{SECOND}</p><form><p>Sign up</p></form>"
    f"<footer>Filed under water</footer><div class='comments'><p>{NOISE}</p></div></article>",
    "form around all": f"<form><nav>{MENU_HTML}</nav><div id='content'>{ARTICLE_HTML}</div></form>",
    "unmarked prose": f"<div><p>{NOISE}</p></div><article>{ARTICLE_HTML}</article><div class='b7'><p>{NOISE}</p></div>",
    "bare": ARTICLE_HTML,
    "unmarked comments": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>Comments</h3>"
    + f"<div><b>Kim</b> <a href='#'>Reply</a><p>{NOISE}</p></div>" * 4,
    "teasers": f"<main><article>{ARTICLE_HTML}</article><div>"
    + f"<article><h3><a href='/next'>Another story</a></h3><p>{NOISE[:90]}</p></article>"
    * 3,
    "unmarked notices": f"<div><p>We use cookies. {NOISE[:150]}</p></div><div>{ARTICLE_HTML}</div><p>© 2020 {NOISE[:60]}</p>",
    "topics in classes": f"<article class='post category-social tag-popular'>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
}


def texts(html):
    return [text for text in Forest([html]).texts if text]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Title</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_blocks([page], starter_extractor()) == [
        ["Dams & rivers", FIRST, "Short.", SECOND]
    ]


@pytest.mark.parametrize("name", ["layout sidebar-right", "main-and-sidebar"])
def test_extracts_article_without_headline_from_wrapper_with_sidebar_class(name):
    columns_html = (
        f"<article><p>{FIRST}</p><p>{SECOND}</p></article><aside>{NOISE[:60]}</aside>"
    )
    page = f"<nav>{MENU_HTML}</nav><div class='{name}'>{columns_html}</div><footer>© 2020</footer>"
    assert extract_main_blocks([page], starter_extractor()) == [[FIRST, SECOND]]


@pytest.mark.parametrize(
    "inside, blocks",
    [
        (
            f'<section id="discussion"><h2>Discussion</h2><p>{NOISE}</p></section>',
            ["Discussion", NOISE],
        ),
        (f'<section id="side-effects"><p>{NOISE}</p></section>', [NOISE]),
        (
            f"<section><h2>Related work</h2><p>{NOISE}</p></section>",
            ["Related work", NOISE],
        ),
        (
            f'<h2 id="social-impact">Social impact</h2><p>{NOISE}</p>',
            ["Social impact", NOISE],
        ),
        (
            '<p>See the <span class="legal-term">Water Act</span> for more.</p>',
            ["See the Water Act for more."],
        ),
        (
            '<pre><code><span class="hljs-comment"># flow</span>\nq = 1</code></pre>',
            ["# flow q = 1"],
        ),
        (
            '<p><a href="/report">The full report on the dam</a></p>',
            ["The full report on the dam"],
        ),
        (
            "<p>It stands un<span hidden>x<span>y</span>z</span>broken.</p>",
            ["It stands unbroken."],
        ),
        (f'<section id="comments"><h2>Comments</h2><p>{NOISE}</p></section>', []),
    ],
    ids=range(9),
)
def test_keeps_article_text_that_resembles_boilerplate(inside, blocks):
    prefix = f"<nav>{MENU_HTML}</nav><label>Search<article><h1>Dams</h1><p>{FIRST}</p>"
    pages = [
        f"{prefix}{inside}<p>{SECOND}</p></article>",
        f"{prefix}<p>{SECOND}</p>{inside}</article><footer>©</footer>",
    ]
    expected = [["Dams", FIRST, *blocks, SECOND], ["Dams", FIRST, SECOND, *blocks]]
    assert extract_main_blocks(pages, starter_extractor()) == expected


def test_report_returns_article_text_for_each_sample_page(spark, study):
    def extract_with_regex(html: str) -> str:
        article = re.sub(
            r"(?s)<(script|style)\b.*?</\1>",
            "",
            re.search(r"(?s)<article\b.*</article>", html)[0],
        )
        return " ".join(
            unescape(
                re.sub("<[^>]*>", "", re.sub(r"</(p|h\d|li|div)>|<br/?>", " ", article))
            ).split()
        )

    pages = queries.read_table(
        spark, study, "pages", "page_id", "url", "html"
    ).collect()
    expected = [
        (page_id, url, extract_with_regex(html), len(extract_with_regex(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(queries.extract_page_texts(spark, study), expected)


def test_extractor_generalizes_to_unseen_synthetic_pages():
    pages, expected = zip(*generate_synthetic_pages(300, seed=1))
    actual = extract_main_blocks(list(pages), starter_extractor())
    assert sum(
        "\n".join(blocks) == text for blocks, text in zip(actual, expected)
    ) > 0.93 * len(pages)


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>un<b>bro</b>ken<br>line \n two<P>next", ["unbroken line two", "next"]),
        (
            '<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        (
            "<p title='a > b' class=\"<\">1 < 2 &lt;b&gt; &#233;&#xE9; &amp;amp; &bogus;",
            ["1 < 2 <b> éé &amp; &bogus;"],
        ),
        (
            "<div>before<p>in</p>after</div></div></p>out",
            ["before", "in", "after", "out"],
        ),
        (
            "<p hidden>no</p><div style='display: none'><p>no</div><svg/><button>no</button>yes",
            ["yes"],
        ),
        ("<script>end = '</scripts>'; no()</script >yes", ["yes"]),
        (
            "<label>Email <input></label><datalist><option>no<option>no</datalist>yes",
            ["yes"],
        ),
        ("yes<script>never closed<p>no", ["yes"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=range(10),
)
def test_html_parsing_matches_browser_behavior(html, blocks):
    assert texts(html) == blocks


def test_decode_finds_optimal_consistent_labeling():
    rng = Random(8)
    for _ in range(200):
        parents, margins = [0, *(rng.randrange(n) for n in range(1, 8))], [
            rng.gauss(0, 1) for _ in range(8)
        ]
        children = [
            [child for child in range(1, 8) if parents[child] == node]
            for node in range(8)
        ]
        consistent_labelings = (
            labels
            for labels in product((False, True), repeat=8)
            if all(
                label == any(labels[child] for child in child_ids)
                for label, child_ids in zip(labels, children)
                if child_ids
            )
        )
        best_labels = max(
            consistent_labelings,
            key=lambda labels: sum(
                margin * label for margin, label in zip(margins, labels)
            ),
        )
        assert decode(parents, margins) == list(best_labels)


def test_custom_annotations_override_default_layout(spark):
    notes = [generate_text(f"note {n}", 9) for n in range(90)]
    rows = [
        (
            f"<article>{generate_text(note, 30)}</article><aside><p>{note}</p></aside>",
            note,
        )
        for note in notes
    ]
    pages_df = spark.createDataFrame(rows, "html string, main_text string")
    assert (
        extract_main_text(pages_df, fit_extractor(pages_df, max_training_rows=40))
        .where("text != main_text")
        .isEmpty()
    )
