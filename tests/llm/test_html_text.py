"""Tests for main-text extraction, using synthetic HTML pages with known content."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradeloom.llm import jobs
from gradeloom.llm.html_text import composite_density, extract_main_text, main_text
from gradeloom.llm.page_tree import Node
from tests.llm.corpus import read_records, table
from tests.support.tables import select_sorted, collect_rows

FIRST_PARAGRAPH = "The ferry left the harbour before dawn, with forty crates of pears on its open deck."
SECOND_PARAGRAPH = (
    "By noon the wind had turned, and the crew rowed the last two miles to the island."
)
COMMENT_TEXT = "I have taken that ferry many times and must say the pears were never any good at all."
LINKS_HTML = "<ul>" + '<li><a href="/">Another page</a></li>' * 5 + "</ul>"
ARTICLE_HTML = (
    f"<h1>Pears</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED = f"Pears\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><style>p{{}}</style></head><body>
        <header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><script>var t = "</p>";</script>
        <main><article>{ARTICLE_HTML}<footer>Filed under fruit</footer></article>
        <section id="comments">{f"<article><p>{COMMENT_TEXT}</p></article>" * 9}</section></main>
        <aside>{COMMENT_TEXT}</aside><form><p>{COMMENT_TEXT}</p></form><footer>{COMMENT_TEXT}</footer>""",
    "named": f"""<div class="cookieNotice">{COMMENT_TEXT}</div><div class="page with-sidebar">
        <div class="post">{ARTICLE_HTML}<div class="ad-slot">{COMMENT_TEXT}</div></div>
        <div id="sidebar">{COMMENT_TEXT}</div></div>""",
    "nameless": f"""<div class="k1">{LINKS_HTML}</div><div class="k2">Members save ten percent.</div>
        <div class="k3">{ARTICLE_HTML}<div>{LINKS_HTML}</div></div><div class="k4"><p>{COMMENT_TEXT}</p></div>""",
    "classless": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All pears reserved.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Written by nobody in particular.</table>",
    "split": f"""<div>{LINKS_HTML}</div><h1>Pears</h1><div class="text"><p>{FIRST_PARAGRAPH}</p><p>Yes.</p></div>
        <div class="k">{LINKS_HTML}</div><div class="text"><p>{SECOND_PARAGRAPH}</p></div>""",
    "sections": f"""{LINKS_HTML}<article><header><h1>Pears</h1></header>
        <section><p>{FIRST_PARAGRAPH}</p><ul><li>Yes.</ul></section><section>{SECOND_PARAGRAPH}</section></article>""",
    "unclosed": f"{LINKS_HTML}<b><article><h1>Pears</h1><p><b>{FIRST_PARAGRAPH}<br><p>Yes.</b></div><p>{SECOND_PARAGRAPH}",
    "breaks": f"<div>{LINKS_HTML}</div><div>Pears<br>{FIRST_PARAGRAPH}<br><br>Yes.<br/>{SECOND_PARAGRAPH}</div>",
    "hidden": f"""<article>{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}</p><div style="display: none">x</div>
        <!-- <p>{COMMENT_TEXT}</p> --><button>Like</button><svg><text>1</text></svg></article>""",
    "listed": f"""{LINKS_HTML}<div><h2 id="related-fruit">Pears</h2>
        <ul><li>{FIRST_PARAGRAPH}<li>Yes.<li>{SECOND_PARAGRAPH}</ul></div>""",
    "introduced": f"""{LINKS_HTML}<div class="k1"><div class="k2"><h1>Pears</h1></div><p>{FIRST_PARAGRAPH}</p>
        <div class="k3"><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "discussed": f"""{LINKS_HTML}<div class="k1"><h1>Pears</h1>
        <div class="k2"><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div>
        <div class="k3">{f'<div><a href="/">Ann</a><p>{COMMENT_TEXT}</p></div>' * 9}</div></div>""",
    "subheaded": f"""<div>{LINKS_HTML}</div><div><h2>Pears</h2>
        <div><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "misnamed": f"""<article class="has-comments">{ARTICLE_HTML}</article><aside>{COMMENT_TEXT * 9}</aside>""",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = '<p> un<i>believ</i>able &amp;lt;\n\t&#233;&#x20AC; <a href="/">a  link</a>. 1 < 2</p>'
    assert main_text(page) == "unbelievable &lt; é€ a link. 1 < 2"


def test_composite_density_matches_hand_computed_value():
    node = Node("div", 0, chars=100, link_chars=20, tags=4, links=2)
    body = Node("body", -1, chars=400, link_chars=200)
    log_base = math.log(100 / 80 * 20 + 200 / 400 * 100 + math.e)
    assert composite_density(node, body) == pytest.approx(
        25 * math.log(101 / 20 * 2, log_base)
    )


def test_page_without_article_returns_empty_text():
    assert (
        main_text(
            f"<title>T</title><div>{LINKS_HTML}</div><footer>{COMMENT_TEXT}</footer>"
        )
        == ""
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000) == "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert main_text("<div>" * 30_000 + ARTICLE_HTML + "</span>" * 30_000) == EXPECTED


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> </a> <li> <td> <table> <nav> <h1> <article> <br> <svg>
            <script> </script> <!-- --> <![x[ ]]> <! <? < > & &#; &#x110000; " word é""".split()
        )
        | st.just("<a href=x>")
    )
)
def test_handles_arbitrary_markup(fragments):
    assert all(
        line == line.strip() != ""
        for line in main_text(" ".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    records = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
        (3, "&#" + "9" * 5000 + ";"),
    ]
    pages = table(spark, records, "page_id BIGINT, html STRING").withColumn(
        "text", F.lit(0)
    )
    actual = select_sorted(collect_rows(extract_main_text(pages)), "page_id", "text")
    assert actual == [
        (None, EXPECTED),
        (None, EXPECTED),
        (1, ""),
        (2, ""),
        (3, "\ufffd"),
    ]
    assert collect_rows(extract_main_text(pages.limit(0))) == []


def test_sample_data_text_matches_article_elements(spark, sample_dir):
    expected = []
    for page in read_records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (html.unescape(block) for block in re.split("<[^>]*>", article))
        text = "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
        expected.append((page["page_id"], text, len(text)))
    assert (
        select_sorted(
            collect_rows(jobs.page_texts(spark, sample_dir)),
            "page_id",
            "text",
            "n_chars",
        )
        == expected
    )
