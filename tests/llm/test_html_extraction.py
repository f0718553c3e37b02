"""Tests for article extraction from synthetic pages, with and without semantic markup."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casetide.llm.html_extraction import extract_main_text, main_text
from tests.builders import make_df
from tests.support import assert_rows

PROSE = "The river rose in the night, and by the morning it had covered all of the lower town. "
FIRST, SECOND, OTHER = (f"{PROSE * 3}{name}." for name in ("First", "Second", "Other"))
NAV_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News of the day</a></ul>'
PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_extracts_full_article_element_without_boilerplate():
    page = f"""<html><head><title>Site</title><style>p {{}}</style></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav>{NAV_HTML}</nav><div>{OTHER}</div>
    <article><header><h1>Flood</h1><p>By a reporter</p></header><p><b>{FIRST}<br><p>Yes.</p>
    <div class="adSlot">{OTHER}</div><script>var end = "</p>";</script><!-- <p>old</p> -->
    <p>ZZ!! QQ!!</p><p hidden>{OTHER}</p><p>See <a href="/x">this</a> for more.</p><p>{SECOND}</p>
    <h2>Read on</h2>{NAV_HTML}<section id="comments"><article><p>{OTHER}</p></article></section>
    <form><p>{OTHER}</p></form></article><aside>{OTHER}</aside><footer>&copy; {OTHER}"""
    expected = ["Flood", FIRST, "Yes.", "ZZ!! QQ!!", "See this for more.", SECOND]
    assert main_text(page).split("\n") == expected


def test_classifies_short_blocks_by_context_without_semantic_markup():
    page = f"""<div>Welcome</div>{NAV_HTML}<div>Today</div>{NAV_HTML}
    <div><h2>Flood</h2><p>{FIRST}</p><div>Short.</div><p>{SECOND}</p><p>The end.</p></div>
    <div><p>Print</p></div>{NAV_HTML}<div>{"keyword " * 40}</div><div>{PROSE}</div>"""
    assert main_text(page).split("\n") == ["Flood", FIRST, "Short.", SECOND, "The end."]


@pytest.mark.parametrize(
    "wrapper", ["<div>", "<form>", '<div class="page sidebar-left">']
)
def test_selects_element_with_headline_and_most_text(wrapper):
    page = f"""<body>{wrapper}<div class="a1"><p>{OTHER}</p></div><aside>{OTHER}</aside>
    <div class="b2"><h1>Flood</h1><p>{FIRST}</p><p>{SECOND}</p><ul><li>One<li>Two</ul></div>
    <div class="c3"><div><p>{OTHER}</p></div><div><p>{OTHER}</p></div></div>"""
    assert main_text(page).split("\n") == ["Flood", FIRST, SECOND, "One", "Two"]


ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p><p>The end.</p>"
COMMENTS_HTML = f"<div><div>A reader</div><p>{OTHER}</p></div>" * 3
LAYOUTS = {
    "article in main": f"<main><article><h1>Flood</h1>{ARTICLE_HTML}</article>{COMMENTS_HTML}</main>",
    "nested articles": f"<article><h1>Flood</h1>{ARTICLE_HTML}<article>{OTHER}</article></article>",
    "teasers": f"<article><h1>Flood</h1>{ARTICLE_HTML}</article><article><h2>Next</h2>{OTHER}</article>",
    "only divs": f"<div><h1>Flood</h1>{ARTICLE_HTML.replace('p>', 'div>')}</div>{COMMENTS_HTML}",
    "title apart": f"<div><div><h1>Flood</h1></div><div>{ARTICLE_HTML}</div></div>{COMMENTS_HTML}",
    "table": f"<table><tr><td><h2>Flood</h2>{FIRST}<br><br>{SECOND}<br><br>The end.<td>{OTHER}",
    "flat": f"<h1>Flood</h1>{ARTICLE_HTML}{NAV_HTML}{COMMENTS_HTML}",
    "headed comments": f"<div><h1>Flood</h1>{ARTICLE_HTML}<h3>3 Comments</h3>{COMMENTS_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_excludes_unlabeled_notices_and_comments(layout):
    page = f"<body><div>{OTHER}</div>{NAV_HTML}{LAYOUTS[layout]}<div>All rights reserved</div>"
    assert main_text(page).split("\n") == ["Flood", FIRST, SECOND, "The end."]


@pytest.mark.parametrize(
    "body",
    [
        f"<div><h1>One</h1>{ARTICLE_HTML}</div><div><h1>Two</h1><p>{OTHER}</p></div>",
        f"<div><h1>Flood</h1></div><div>{FIRST}</div><div>So.</div><div>{SECOND}<div>{OTHER}",
        f"<div><div><h1>Flood</h1><p>{SECOND}</p></div><div>{FIRST}</div><div>{OTHER}</div></div>",
        f"<h1>Flood</h1>{ARTICLE_HTML}<div><ul><li>One<li>Two</ul><p>{OTHER}</p></div>",
    ],
    ids=["two headlines", "title alone", "lead beside the title", "prose after a list"],
)
def test_extracts_article_split_across_elements(body):
    assert {FIRST, SECOND, OTHER} <= set(
        main_text(NAV_HTML + body + NAV_HTML).split("\n")
    )


def test_sections_and_comment_count_do_not_truncate_article():
    sections = (
        f"<div><h2>One</h2>{ARTICLE_HTML}</div><div><h2>Two</h2><p>{OTHER}</p></div>"
    )
    expected = ["One", FIRST, SECOND, "The end.", "Two", OTHER]
    assert main_text(NAV_HTML + sections).split("\n") == expected
    page = f"<p>{OTHER}</p><article><h1>Flood</h1><h4>3 comments</h4>{ARTICLE_HTML}</article>"
    assert main_text(page).endswith(f"{FIRST}\n{SECOND}\nThe end.")


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("<p> a &amp;lt;\n\t&#233;&#x1F600; <i>b</i>c </p>", "a &lt; é\U0001f600 bc"),
        ("<p>one<br>two<br> <br>three", "one two\nthree"),
        ("<p>kept</p><p>too<a hre", "kept\ntoo"),
        ("<p>a<![if x]>b<![odd]>c &#" + "9" * 5000 + ";", "abc �"),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, "deep"),
    ],
    ids=["references", "breaks", "cut off", "odd declarations", "deep"],
)
def test_decodes_text_from_malformed_html(body, expected):
    assert main_text(f"<article>{body}") == expected


@given(
    st.lists(
        st.sampled_from("< > </ <! <![ ]]> <!-- p li main br svg a=' &# ; x".split())
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = main_text("<main>" + "".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_returns_one_result_per_input_row(spark):
    short_row = (1, "http://a.example", "<main>\U0001f600</main>")
    rows = [short_row, short_row, (None, None, None), (2, "u", ""), (3, "u", NAV_HTML)]
    rows += [(4, "u", f"<p>{FIRST}</p>" * 5000)]
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        {"text": F.lit(1), "n_chars": F.lit("x")}
    )
    long_text = "\n".join([FIRST] * 5000)
    expected = [(*short_row[:2], "\U0001f600", 1)] * 2 + [
        (*row[:2], "", 0) for row in rows[2:5]
    ]
    assert_rows(
        extract_main_text(pages), [*expected, (4, "u", long_text, len(long_text))]
    )
    assert_rows(extract_main_text(make_df(spark, PAGES_SCHEMA, [])), [])
