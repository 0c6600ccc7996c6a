"""Tests for main-text extraction. All pages, comments and malformed markup are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings, strategies

from barwatch.llm.html_extraction import extract_main_text, main_text
from barwatch.llm.tables import CORPUS_TABLES
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, values


def line(seed: int, n_words: int = 30) -> str:
    return " ".join(generate_text(n_words, seed).split())


BLOCKS = [
    "Head line",
    line(1),
    "Short.",
    "A part",
    "one",
    "two",
    line(2),
    "Quoted",
    line(3),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = """<p>{}<p>{}<h2 id=related-work>{}</h2><ul><li>{}<li>{}</ul><p>{}</p>
    <blockquote>{}</blockquote><p>{}</p>""".format(*BLOCKS[1:])
LINKS = " | ".join(f'<a href="/{n}">Section {n}</a>' for n in range(8))
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{line(20 + n, 60)}</p></div>" for n in range(6)
)
NOTICE = f"<p>{line(10)}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOTICE}</header><nav>{LINKS}</nav><main><article>
        <header>{HEADLINE}</header><aside>{NOTICE}</aside>{BODY}<footer>{NOTICE}</footer>
        <section id="comments">{COMMENTS}</section></article></main><form>{NOTICE}</form>""",
    "named": f"""<div id="header">{NOTICE}</div><div class="cookieBar">{NOTICE}</div>
        <div class="content-sidebar-wrap"><div class="post has-comments">{HEADLINE}
        <div class="ad-slot">{NOTICE}</div>{BODY}</div><div class="sidebar">{NOTICE}</div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div>{NOTICE}</div><div><div>{HEADLINE}{BODY}</div>
        <div><h3>Replies</h3>{COMMENTS}</div><div>{NOTICE}</div></div><div>{NOTICE}</div>""",
    "headline apart": f"""<div class=a>{LINKS}</div><div class=b><div class=c>{HEADLINE}</div>
        <div class=d>{BODY}</div></div><div class=e>{NOTICE}</div>""",
    "table in a form": f"""<form><table><tr><td>{LINKS}<td>{HEADLINE}{BODY}<td>{NOTICE}
        <tr><td>{line(11, 10)}</table></form>""",
    "comments within": f"<div>{HEADLINE}{BODY}<div>{COMMENTS}</div></div>",
    "nested article": f"<article>{HEADLINE}{BODY}<article>{NOTICE}</article></article>",
    "bare": f"{HEADLINE}<script>'</p><p>code'</script>{BODY}<p hidden>{line(12)}<!-- <p>x -->",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<html><head><title>Head line - Site</title><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;lt; b &#233;&#x1F600; &copy</p>", "a &lt; b é😀 ©"),
        (
            "<p> un<b>bro</b>ken\n\t<i>words</i> <a href=x>link</a> </p>",
            "unbroken words link",
        ),
        ("<div>a<br>b<br> <br>c</div>", "a b\n\nc"),
        ('<P title="a > b">1 < 2<b>x<P>y</B>z', "1 < 2x\n\nyz"),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        ("<p>cut <a href='", "cut"),
        (f"<p>&#{'0' * 5000}65;</p>", "A"),
        ("<nav>menu</nav><div class=ad>Buy, now.</div><article></article>", ""),
    ],
)
def test_normalizes_text_within_blocks(source, text):
    assert main_text(source) == text


MARKUP_FRAGMENTS = '<p> </p> <div> </div> <h1> <li> <td> <b> </b> <a </html> <!-- <script> < > " = &# x.'


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from([*MARKUP_FRAGMENTS.split(), " "])).map(
        "".join
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(source):
    assert all(
        block == " ".join(block.split()) for block in main_text(source).split("\n\n")
    )


def test_handles_null_empty_long_and_deeply_nested_pages(spark):
    sources = [
        None,
        "",
        "<p>😀",
        "<p>😀",
        "<div>" * 50_000 + "deep",
        "<p>Many words." * 100_000,
    ]
    rows = [
        {"page_id": page_id, "html": source} for page_id, source in enumerate(sources)
    ]
    pages = with_clashing_columns(make_df(spark, rows, CORPUS_TABLES["pages"]))
    extracted_df = extract_main_text(pages)
    assert_clashing_columns_preserved(extracted_df)
    assert values(extracted_df, "n_chars", by="page_id") == [
        0,
        0,
        1,
        1,
        4,
        13 * 100_000 - 2,
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
