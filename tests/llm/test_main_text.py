import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import generate_prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# All pages are synthetic test data.
ONE, TWO, THREE, OTHER = (
    " ".join(generate_prose(random.Random(n), 60).split()) for n in range(4)
)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE = f"Title\n{ONE}\nYes.\n{TWO}"

LAYOUTS = {
    "semantic tags": f"""<!DOCTYPE html><head><title>Site</title><style>p {{}}</style>
        <script>var t = "</p><p>no";</script></head><header>Site, daily.</header>
        <nav><ul>{MENU}</ul></nav><article>{BODY}</article><aside><p>{OTHER}</p></aside>
        <footer>{OTHER}</footer>""",
    "names without meaning": f"""<div class="a"><ul>{MENU}</ul></div><div class="b">Buy now!</div>
        <div class="c">{BODY}</div><div class="d"><p>We use biscuits, sorry.</p></div>""",
    "no names at all": f"""<table><tr><td><ul>{MENU}</ul></table><center><p>Buy now!</center>
        <div>{BODY}</div>Made in a shed.""",
    "names that differ in a digit": f"""<div class="c1"><p>Buy now!</p></div>
        <div class="c2">{BODY}</div><div class="c3"><p>We use biscuits, sorry.</p></div>""",
    "bare boxes": f"""<div><div><p>We use biscuits, sorry.</p></div><div>{BODY}</div>
        <div><p>Made in a shed.</p></div><div>Buy now!</div></div>""",
    "bare boxes as paragraphs": f"""<div>Buy now!</div><div>{BODY.replace("p>", "div>")}</div>""",
    "a layout table": f"""<table><tr><td>Site, daily.<tr><td><p>Buy now!<td>{BODY}
        <tr><td><p>Made in a shed.</table>""",
    "comments longer than the article": f"""<main><div class="post has-comments">{BODY}</div>
        <div id="readerComments">{f"<article><p>{OTHER}</p></article>" * 9}</div></main>""",
    "clutter inside the article": f"""<article><header><h1><a href="/">Title</a></h1></header>
        <p>{ONE}<span class="ad">Buy!</span></p><div class="share-bar">Share this.</div><p>Yes.</p>
        <form><p>{OTHER}</p></form><p hidden>{OTHER}</p><p style="display: none">{OTHER}</p>
        <p>{TWO}</p><!-- <p>{OTHER}</p> --><ul>{MENU}</ul></article>""",
    "a page inside a form": f"<form><div>Search here.</div><main>{BODY}</main></form>",
    "a wrapper named like clutter": f"""<div class="content-sidebar-wrap"><main>{BODY}</main>
        <div><p>{OTHER}</p></div></div>""",
    "unclosed tags": f"<nav>Home</nav><article><h1>Title<p><b>{ONE}<br><p>Yes.</i></span><p>{TWO}",
    "sections": f"""<article><h1>Title</h1><section><p>{ONE}</p></section>
        <section><h2>Yes.</h2><p>{TWO}</p></section></article><div><p>{OTHER}</p></div>""",
    "a heading beside the text's box": f"""<div>{OTHER}</div><article><h1>Title</h1>
        <div class="text"><p>{ONE}</p><div class="note">Yes.</div><p>{TWO}</p></div></article>""",
    "line breaks only": f'<div id="x">Title<br>{ONE}<br><br>Yes.<br>{TWO}</div><div>Buy!</div>',
    "a wrapper named for its sidebar": f"""<div class="layout sidebar-left">
        <div class="sidebar"><p>{OTHER}</p></div><div class="content">{BODY}</div></div>""",
    "an article named for its comments": f"""<article class="post comments-open">{BODY}</article>
        <div class="comments"><article><p>{OTHER}</p></article></div>""",
    "a form around plain boxes": f"""<form><ul>{MENU}</ul><div id="content">{BODY}</div></form>""",
    "a notice with a headline": f"""<div class="modal"><h1>Sign up</h1><p>{OTHER}</p></div>
        <div id="header"><p>{OTHER}</p></div><div class="content">{BODY}</div>""",
    "comments without telling names": f"""<div class="a">{BODY}</div><div class="b"><h3>Said</h3>
        {f'<div class="c"><div><div>Kim</div></div><p>{OTHER}</p></div>' * 9}</div>""",
    "comments as inner articles": f"<article>{BODY}<article><p>{OTHER}</p></article></article>",
    "teasers beside the article": f"""<main><article>{BODY}</article>
        {f'<article class="card"><h3>More</h3><p>{OTHER}</p></article>' * 4}</main>""",
    "a headline in the main element's header": f"""<header><h1>Site</h1></header>
        <main>{BODY.replace("<h1>Title</h1>", "<header><h1>Title</h1>Monday</header>")}</main>""",
    "a headline deep in the article": f"""<article><div class="inner">
        {BODY.replace("<h1>Title</h1>", "<header><h1>Title</h1></header>")}</div></article>""",
    "a headline in a box of its own": f"""<div class="top"><h1>Site</h1></div><div class="post">
        <div class="head">{BODY.replace("</h1>", '</h1></div><div class="text">')}</div></div>""",
    "a heading whose id sounds like clutter": BODY.replace(
        "<h1>", '<h1 id="market-share">'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_preserves_article_lists_quotes_and_tables():
    html = f"""<div><p>{ONE}<ul><li>a<li>b<ol><li>c</ol></ul><blockquote><p>d</p></blockquote>
        <table><tr><td>e<td>f</table><p><a href="/g">g</a><p>{TWO}</div><p>Elsewhere.</p>"""
    assert extract_page_text(html).split("\n") == [ONE, *"abcdefg", TWO]


def test_site_name_is_not_extracted_as_headline():
    assert (
        extract_page_text(
            f'<div class="a"><h1>Site</h1></div><div class="b"><p>{ONE}</p></div>'
        )
        == ONE
    )


def test_preserves_labelled_entries_in_article_body():
    entries = "".join(
        f'<div class="step"><div>Step {n}</div><p>{TWO}</p></div>' for n in (1, 2)
    )
    actual = extract_page_text(
        f'<div class="a"><p>{ONE}</p>{entries}</div><div class="b">Buy now!</div>'
    )
    assert actual.split("\n") == [ONE, "Step 1", TWO, "Step 2", TWO]


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = "<p> a\n\t&amp;lt; <i>b</i>c&nbsp; &#x1F600;&eacute; 1 < 2 </p>"
    assert extract_page_text(html) == "a &lt; bc 😀é 1 < 2"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <b> </b> <li> <td> <h1> <header> </header> <article>"
            ' <script> <!-- --> <![x[ <? < > & &#0; &#99999999; " = word \n'.split(" ")
        )
    )
)
def test_arbitrary_markup_produces_trimmed_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_returns_one_row_per_edge_case_page(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<script>only()</script>"),
        (4, "u", "plain 😀"),
        (4, "u", "plain 😀"),
        (5, "u", "<div>" * 20_000 + "deep"),
        (6, "u", f"<p>{THREE}" * 5000),
    ]
    expected = ["", "", "", "plain 😀", "plain 😀", "deep", "\n".join([THREE] * 5000)]
    pages = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA)
    ).withColumnRenamed("key", "text")
    actual = extract_main_text(pages).collect()
    assert actual == [(*row[:2], text, len(text)) for row, text in zip(rows, expected)]
    assert extract_main_text(pages.limit(0)).collect() == []
