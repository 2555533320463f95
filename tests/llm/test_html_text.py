"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import numpy as np
import pytest

from fareline.llm.html_text import (
    gaussian_smooth,
    extract_main_text,
    two_means_threshold,
    with_main_text,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, create_df

FIRST = generate_text(1, 80)
SECOND = generate_text(2, 60)
CHATTER = generate_text(3, 70)
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><h2>More</h2><p>{SECOND}</p><ul><li>One<li>Two</ul><p>End."
ARTICLE = f"A title {FIRST} Short. More {SECOND} One Two End."
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section number {number}</a></li>'
        for number in range(8)
    )
    + "</ul>"
)
POSTS = (
    f'<div class="x7"><div><a href="/u">reader</a> May 5</div><p>{generate_text(5, 200)}</div>'
    * 2
)
UNTITLED_BODY = BODY.removeprefix("<h1>A title</h1>")

LAYOUTS = {
    "semantic": f"""
        <header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside><p>{CHATTER}</aside>
        <footer>All rights reserved</footer>""",
    "named": f"""
        <div class="cookie-notice"><p>{CHATTER}</div><div id="mainMenu">{LINKS}</div><div class="post">{BODY}</div>
        <div id="comments"><article><p>{CHATTER}</article></div>""",
    "unnamed": f"""
        <div>{LINKS}</div><div><span>Buy</span> <b>now</b></div><div>{BODY}</div>
        <div>{LINKS}</div><div>© Us</div>""",
    "meaningless names": f"""
        <div class="x0"><div class="x1"><p>{CHATTER}</div><div class="x2">{LINKS}</div><div class="x3">{BODY}</div>
        <div class="x4"><h3>About</h3><p>{CHATTER}</div><div class="x5"><h3>Talk</h3>{POSTS}</div></div>""",
    "thread in the text": f"<div>{BODY}<div><h3>See also</h3>{LINKS}</div><h3>Talk</h3>{POSTS}</div>",
    "headline apart": f"""
        {LINKS}<div class="a"><h1>A title</h1></div><div class="b">By someone</div><div class="c">{UNTITLED_BODY}</div>""",
    "sections": f"""
        {LINKS}<div><h1>A title</h1><section>{UNTITLED_BODY.replace("<h2>", "</section><section><h2>")}</section></div>
        <p>Imprint""",
    "divisions as paragraphs": f"""
        {LINKS}<div>{BODY.replace("<p>", '<div class="t">').replace("</p>", "</div>")}</div></div><div>© Us</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Visit us<tr><td><a href='/'>Home</a></table>",
    "in a form": f'<form><div class="content-sidebar-wrap"><nav>{LINKS}</nav><div>{BODY}</div></div></form>',
    "furnished": f"""
        <main class="has-sidebar"><article>{BODY}<div class="ad">{CHATTER}</div><form>Subscribe<input></form>
        <section class="comments"><p>{CHATTER}</section><footer>Filed under</footer></article></main>""",
    "scripted": f"""
        <head><title>No</title><style>p{{}}</style><script>x="</p>{CHATTER}"</script></head><!-- {CHATTER} -->
        <noscript>Enable it</noscript><p hidden>{CHATTER}</p>{BODY}""",
    "unclosed": f"<div class='banner'>Sale<main><article>{BODY}",
    "teasers": f"<article><h3><a href='/'>Next</a></h3><p>{CHATTER}</article>{LINKS}<article>{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize(
    "standfirst", ["Standfirst", generate_text(6, 50)], ids=["sparse", "dense"]
)
@pytest.mark.parametrize(
    "opening",
    ['<div class="story">', "<div>", f"<aside>{LINKS}</aside><div>"],
    ids=range(3),
)
def test_keeps_dense_body_outside_headline_article(standfirst, opening):
    page = f"{LINKS}<article><h1>Title</h1><p>{standfirst}</p></article>{opening}{UNTITLED_BODY}</div>{LINKS}<div>© Us</div>"
    assert extract_main_text(page) == ARTICLE.replace("A title", f"Title {standfirst}")


def test_keeps_article_continuation_and_drops_secondary_block():
    assert (
        extract_main_text(
            f'<article>{BODY}</article><div class="story"><p>{CHATTER}</div>'
        )
        == f"{ARTICLE} {CHATTER}"
    )
    assert (
        extract_main_text(
            f"<article>{BODY}</article><div><h3>About</h3><p>{CHATTER}</div>"
        )
        == ARTICLE
    )


def test_drops_sparse_lines_around_article():
    assert (
        extract_main_text(
            f"<div><p>Back</p><article>{BODY}</article><p>Imprint</p></div>"
        )
        == ARTICLE
    )


def test_decodes_entities_and_splits_words_at_block_and_br_tags_but_not_inline_tags():
    page = "<p>  caf&eacute;\n\t&amp;&#32;<b>t</b><i>e</i>a&lt;p&gt;<br>next</p><p>a <a href='/'>link</a>.</p>"
    assert extract_main_text(page) == "café & tea<p> next a link."


def test_keeps_headline_in_article_header():
    assert (
        extract_main_text(
            f"<article><header><h1>Title</h1><p>By someone</header><p>{FIRST}"
        )
        == f"Title {FIRST}"
    )


def test_keeps_code_and_table_content_with_boilerplate_class_names():
    listing = '<pre>x = 1 <span class="comment"># one</span></pre><table><tr class="header"><th>Key<tr><td>x</table>'
    assert (
        extract_main_text(f"<div><p>{FIRST}</p>{listing}</div>")
        == f"{FIRST} x = 1 # one Key x"
    )


def test_keeps_normal_paragraphs_alongside_huge_paragraph():
    huge_paragraph = generate_text(4, 100_000)
    page = f"<div>{LINKS}</div><div><p>{huge_paragraph}</div><div><p>{FIRST}<p>{SECOND}</div>"
    assert extract_main_text(page) == f"{huge_paragraph} {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "broken",
    [
        "<![bogus[",
        "<" * 3000,
        "</div>" * 50,
        "<div>" * 20_000,
        "<p class>&#x110000;<a href",
    ],
)
def test_handles_malformed_markup(broken):
    assert FIRST in extract_main_text(f"<p>{FIRST}</p>{broken}")


def test_smoothing_preserves_constant_input_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(4, 2.0), sigma=3) == pytest.approx([2.0] * 4)
    assert two_means_threshold(np.array([9.0, 1.0, 0.0, 7.0, 2.0])) == 7


def test_handles_edge_case_rows_and_empty_tables(spark):
    page = f"<p>{FIRST}"
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (3, f"<nav>{LINKS}</nav>", None),
        (None, page, "old"),
        *[(4, page, "old")] * 2,
    ]
    pages = create_df(spark, rows, "page_id long, html string, text string")
    expected = [(1, ""), (2, ""), (3, ""), (None, FIRST), (4, FIRST), (4, FIRST)]
    assert collect_sorted_rows(with_main_text(pages), "page_id", "text") == sort_rows(
        expected
    )
    assert with_main_text(pages.limit(0)).collect() == []
