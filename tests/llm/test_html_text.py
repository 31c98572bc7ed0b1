"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseweave.llm.html_text import html_to_main_text
from caseweave.llm.jobs import page_texts
from tests.llm.corpora import (
    LONG_TEXT,
    generate_text,
    collect_records,
    read_table_records,
)

BLOCKS = [
    "A headline",
    generate_text(60, 1),
    "Short.",
    generate_text(90, 2),
    generate_text(40, 3),
    "The end.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>" + "".join(f"<li><a href='/{k}'>Section {k}</a>" for k in range(6)) + "</ul>"
)
COMMENT_HTML = f"<p>{generate_text(150, 4)}</p>"

PAGES = {
    "no hints at all": f"<div>{MENU}</div><div>Buy it now</div><div>{BODY}</div><div>{MENU}<p>Imprint</p></div>",
    "a layout of tables": f"<table><tr><td>{MENU}</td><td>{BODY}</td></tr></table><table><tr><td>Imprint</table>",
    "elements": f"<header>Site</header><nav>{MENU}</nav><main>{BODY}<aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}",
    "classes": f"<div id=cookie-bar>{COMMENT_HTML}</div><div class='has-sidebar'>{BODY}</div><div class=comments>{COMMENT_HTML}</div>",
    "prose outside the article": f"<div>{COMMENT_HTML * 9}</div><article>{BODY}</article><div>{COMMENT_HTML}</div>",
    "furniture inside it": f"<article>{BODY}<div class=ad>{COMMENT_HTML}</div>{MENU}<form>Name <input></form></article>",
    "comments as articles": f"<article>{BODY}</article><section id=comments><article>{COMMENT_HTML}</article></section>",
    "its own header": "<article>"
    + BODY.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>"),
    "unseen text": f"<title>T</title><script>a='</p>{COMMENT_HTML}'</script><!-- {COMMENT_HTML} --><div>{BODY}<p hidden>No</div>",
    "indented and unclosed": "<div>"
    + BODY.replace("</p>", "").replace("<p>", "\n  <p>\n <b>"),
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(layout):
    assert html_to_main_text(PAGES[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        (f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
        ("﻿just  text", "just text"),
        (
            "<p> Tom &amp;\n Jerry&#39;s <i>caf</i>&eacute; &lt;p&gt;<br>next</p>",
            "Tom & Jerry's café <p>\nnext",
        ),
        ("<p>see <a href=x>this</a> page<![oops]></span></p>", "see this page"),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert html_to_main_text(page) == text


def test_large_deeply_nested_page_is_not_truncated():
    page = "<div>" * 20_000 + f"<p>{LONG_TEXT}</p>{BODY * 300}" + "</b>" * 20_000
    assert html_to_main_text(page).split("\n") == [LONG_TEXT, *BLOCKS * 300]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&;/ a",
                "<p>",
                "</p>",
                "<a>",
                "<nav>",
                "<article>",
                "<![",
                "<!--",
                "&#x",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_job_extracts_every_article(spark, medium_dir):
    rows = collect_records(page_texts(spark, medium_dir), by="page_id")
    for row, page in zip(rows, read_table_records(medium_dir, "pages"), strict=True):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert row["text"] == "\n".join(filter(None, blocks)) and row["n_chars"] == len(
            row["text"]
        )
