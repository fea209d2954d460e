"""Tests for main text extraction across a range of synthetic HTML layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mailgauge.llm import queries
from mailgauge.llm.html.main_text import article_blocks, extract_main_text
from mailgauge.llm.html.outline import Outline
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table

A, B, C, OTHER = (" ".join(corpus.generate_text(60, seed).split()) for seed in range(4))
BODY = f"<p>{A}</p><p>{B}</p>"
NOISE = f"<p>{OTHER}</p>"
LINKS = (
    "<ul>" + '<li><a href="/x">Some other page of this site, again</a>' * 12 + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{LINKS}</nav>"
    f"<main><article><h1>T</h1>{BODY}</article>"
    f"<aside>{NOISE * 5}</aside></main><footer>{NOISE}</footer>",
    "named": f'<div id="cookieNotice">{NOISE}</div><div class="post"><h1>T</h1>{BODY}</div>'
    f'<div class="comments">{f"<div class=text>{NOISE * 4}</div>" * 5}</div>',
    "nameless": f"<div>{LINKS}</div><div><h1>T</h1>{BODY}</div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>T</h1>{A}<br> <br>{B}<td>Call us<tr><td>2024</table>",
    "title apart": f"<div>{LINKS}</div><div><h1>T</h1><div><div>{BODY}</div></div></div>",
    "title in header": f"<article><header><h1>T</h1></header><div>{BODY}</div></article>",
    "title in a box": f"<div>{LINKS}</div><div><div><h1>T</h1></div><div>{BODY}</div></div>",
    "split": f'<div><h1>T</h1><p>{A}</div><div class="ad-slot">{OTHER}</div><div><p>{B}</div>',
    "sections": f"<div>{LINKS}</div><div><h1>T</h1><section><p>{A}</section><section><p>{B}</div>",
    "divs for paragraphs": f"<div>{LINKS}</div><div><h1>T</h1><div>{A}</div><div>{B}</div></div>",
    "furniture within": f'<article><h1>T</h1><p>{A}<span class="ad">Buy</span>'
    '<div class="share">Share'
    f"</div><form>{NOISE}<input></form><p hidden>x<p>{B}<script>'</p>'</script>{LINKS}"
    f'<section id="comments"><article>{NOISE * 4}</article></section></article>',
    "in a form": f"<form><div>{LINKS}</div><div><h1>T</h1>{BODY}</div></form><div>Imprint</div>",
    "misnamed wrapper": f'<div class="with-sidebar"><div><h1>T</h1>{BODY}</div>'
    f'<div class="sidebar">{NOISE * 4}</div></div>',
    "wrapper and small print": f"<form><div><h1>T</h1>{BODY}</div></form><div>{C[:120]}</div>",
    "tagged": f'<h1>T</h1><article class="tag-social">{BODY}</article><div>{NOISE}</div>',
    "teasers": f"<article><h1>T</h1>{BODY}</article><div><article><h3><a href=/>More</a></h3>"
    "<p>A short teaser.</article></div>",
    "nameless sidebar": f"<article><h1>T</h1>{BODY}</article><div>{NOISE * 3}</div>",
    "deep": "<div>" * 20_000 + f"<h1>T</h2>{BODY}</span></b>",
}


def main_text(page: str) -> str:
    return "\n".join(block.text for block in article_blocks(Outline(page)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style>"
    page = f"{head}<body>{LAYOUTS[layout]}"
    assert main_text(page) == f"T\n{A}\n{B}"


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        (f"<nav>{NOISE}</nav><div>{LINKS}</div>", ""),
        ("just  text &amp", "just text &"),
        ("<p>cut short <a href=", "cut short"),
        pytest.param("<p>open" + "<!--x " * 200_000, "open", id="unfinished comments"),
        (
            "<p> a &amp;lt; &#x1F600;&eacute;\n\t<b>b</b>c<br>d<!-- e --> </p>",
            "a &lt; 😀é bc d",
        ),
        (
            "<p>1 < 2 <![odd]>and <a href=x title='a>b'>more</a> of it",
            "1 < 2 and more of it",
        ),
        (
            f"<div><p>{A}<ul><li>x<li>y</ul><blockquote>{B}</blockquote>z",
            f"{A}\nx\ny\n{B}\nz",
        ),
        (f'<div class="ad">{OTHER}</div><article><h1>T</h1><p>Hi.</article>', "T\nHi."),
    ],
)
def test_extracts_block_text(page, text):
    assert main_text(page) == text


FRAGMENTS = "< > </ <p> </p> <div> </div> <a href> <td> <li> <![ <!-- <? &# ; <nav> x 99999".split()


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(page):
    assert all(
        block.text == block.text.strip() != ""
        for block in article_blocks(Outline(page))
    )


def test_handles_oversized_character_references():
    assert main_text(f"<p>a&#{'9' * 5000};b &#{'0' * 5000}65;") == "a�b A"


def test_extracts_articles_from_sample_pages(spark, medium_tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    pages = corpus.read_sample_rows(medium_tables, "pages", "page_id", "url", "html")
    expected = (
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in pages
    )
    assert to_multiset(queries.page_texts(spark, medium_tables)) == to_multiset(
        expected
    )


def test_null_duplicate_and_long_pages_each_produce_one_row(spark):
    rows = [(None, None), (1, BODY), (1, BODY), (2, BODY * 3000)]
    pages = corpus.with_conflicting_columns(
        table(spark, rows, "page_id LONG, html STRING"), "text"
    )
    expected = [(None, ""), *[(1, f"{A}\n{B}")] * 2, (2, "\n".join([A, B] * 3000))]
    assert to_multiset(extract_main_text(pages)["page_id", "text"]) == to_multiset(
        expected
    )
