"""Tests for main text extraction, using synthetic HTML pages."""

import pytest

from tests.comparing import assert_rows
from tickwarden.llm.html_blocks import parse_blocks
from tickwarden.llm.html_extraction import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    classify_block,
    extract_main_text,
    classify_by_context,
    extract_page_text,
)
from tickwarden.session import create_local_df

SENTENCE = "The mill on the river was built in the year of the flood, and it is still in use by the town."
LONG = f"{SENTENCE} {SENTENCE}"
KEYWORDS = " ".join(["cheap watches discount shoes online casino"] * 5)
LINKS = '<div><a href="/a">Home</a> | <a href="/b">News</a></div>'


@pytest.mark.parametrize(
    ("html", "label"),
    [
        (LONG, GOOD),
        (SENTENCE, NEAR_GOOD),
        ("So it is.", SHORT),
        (KEYWORDS, BAD),
        (f"<a href=x>{LONG}</a>", BAD),
    ],
)
def test_classifies_blocks_by_length_stop_words_and_links(html, label):
    assert [classify_block(block) for block in parse_blocks(html)] == [label]


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ([GOOD, SHORT, SHORT, GOOD], [1, 1, 1, 1]),
        ([BAD, SHORT, NEAR_GOOD, BAD], [0, 0, 0, 0]),
        ([GOOD, SHORT, BAD], [1, 0, 0]),
        ([GOOD, SHORT, NEAR_GOOD, SHORT, BAD], [1, 1, 1, 0, 0]),
        ([SHORT, NEAR_GOOD, GOOD], [0, 1, 1]),
    ],
)
def test_classifies_ambiguous_blocks_by_nearest_classified_neighbours(labels, kept):
    assert classify_by_context(labels) == kept


def test_uses_text_heuristics_without_semantic_markup():
    page = f"{LINKS}<div>Log in</div><h2>Mills</h2><p>{LONG}<p>Indeed.<p>{LONG}<div>Print</div><div>{KEYWORDS}</div>"
    assert extract_page_text(page) == f"Mills\n\n{LONG}\n\nIndeed.\n\n{LONG}"


def test_removes_boilerplate_inside_and_outside_article():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style>
        <script>a = "</p><p>x";</script></head>
        <body class="has-sidebar"><header>{LONG}</header><div id="cookieBar">{LONG}</div><nav>{LINKS}</nav>
        <article><header><h1>Mills</h1></header><!-- <p>draft</p> --><p title="a > b">{LONG}
        <div class="ad-slot">{LONG}</div><p>{KEYWORDS}</p>{LINKS}<p hidden>{LONG}<form><p>{LONG}</form>
        <p>End<span class="share">Share</span>.</p>
        <section class="comments"><article>{LONG}</article></section></article>
        <div>{LONG}</div><aside>{LONG}</aside><footer>{LONG}</footer>"""
    assert extract_page_text(page) == f"Mills\n\n{LONG}\n\n{KEYWORDS}\n\nEnd."


@pytest.mark.parametrize(
    "frame", ["<form id=page>{}</form>", "<div class=sidebar-left><div id=menuPush>{}"]
)
@pytest.mark.parametrize("body", ["<article>{}</article>", "<div>{}</div>"])
def test_page_wrapper_is_not_treated_as_boilerplate(frame, body):
    article = body.format(f"<h1>Mills</h1><p>{LONG}</p>")
    page = f"<nav>{LINKS}</nav>{article}<div class=comments><p>{LONG}</p></div><div class=sidebar>{LONG}</div>"
    assert extract_page_text(frame.format(page)) == f"Mills\n\n{LONG}"


@pytest.mark.parametrize(
    "page",
    ["<h1>Talk</h1><div class=comments>{}</div>", "<header><h1>Site</h1>{}</header>"],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_page_text(page.format(f"<p>{LONG}</p>" * 5)) == ""


def test_drops_link_heading_but_keeps_short_block_next_to_ad_in_article():
    page = f"<article><p>{LONG}<p>Like so<div class=ad>Buy</div><p>{LONG}<p>Quite.<h3>More</h3>{LINKS}</article>"
    assert extract_page_text(page) == f"{LONG}\n\nLike so\n\n{LONG}\n\nQuite."


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("a &amp;lt; b &#233;&#x1F600; &nosuch; 1 < 2", "a &lt; b é😀 &nosuch; 1 < 2"),
        ("  a \n\t b<b>c</b><br>d<br> <br>e", "a bc d\n\ne"),
        ("<P><B>a<br><p>b</i></div></P>", "a\n\nb"),
        ("<ul><li>a<li>b</ul><svg/>c<svg><text>d</text></svg>", "a\n\nb\n\nc"),
        ("a<p class='never closed", "a"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(6),
)
def test_handles_entities_whitespace_and_malformed_markup(inner, text):
    assert extract_page_text(f"<article>{inner}") == text


@pytest.mark.parametrize(
    "noise", ["<div>", "</div>", "<a ", "<!--", "<b x='", "<", "<script ", "<form><h1>"]
)
def test_parses_repeated_malformed_markup_in_linear_time(noise):
    assert extract_page_text(f"<article>kept</article>{noise * 100_000}") == "kept"


def test_returns_one_row_per_input_row(spark):
    long_page = "<main>" + f"<p>{LONG}" * 10_000
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<main>é😀", ""),
        (None, "<main>é😀", ""),
        (3, long_page, ""),
    ]
    pages = create_local_df(spark, rows, "page_id long, html string, text string")
    long_text = "\n\n".join([LONG] * 10_000)
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "é😀", 2),
        (None, "é😀", 2),
        (3, long_text, len(long_text)),
    ]
    assert_rows(extract_main_text(pages).drop("html"), expected)
    assert extract_main_text(pages.limit(0)).count() == 0
