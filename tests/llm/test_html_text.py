"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quitanda.llm import jobs
from quitanda.llm.html_text import (
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.corpus import (
    make_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.tables import rows

_rng = random.Random(3)
A, B, C, OTHER = (random_text(_rng, num_words) for num_words in (60, 45, 70, 40))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
BODY = f"<p>{A}</p><p>Short.</p><h2>Part two</h2><p>{B}<p>{C}</p>"
TEXT = f"Title {A} Short. Part two {B} {C}"
TAG_SOUP_TOKENS = "<p> </p> <div> </div> <b> </b> <li> <td> <h1> <nav> <header> <svg> <![x < & a".split()

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1>
        <span>By someone</span></header>{BODY}<aside>{OTHER}</aside></article></main><footer>{OTHER}</footer>""",
    "class names": f"""<div class="cookie-notice"><p>{OTHER}</p></div><div class="page has-sidebar"><div id="story">
        <h1>Title</h1>{BODY}<div class="adSlot">{OTHER}</div></div><div class="sidebar"><p>{OTHER}</p></div></div>
        <div id="comments">{f"<article><p>{OTHER} {OTHER}</p></article>" * 30}</div>""",
    "no hints": f"""<div class="x1">{MENU}</div><div class="x2"><p>Accept our terms.</p></div><div class="x3">
        <h1>Title</h1>{BODY}</div><div class="x4">{f'<div><a href="/u">user</a><p>{OTHER}</p></div>' * 8}</div>""",
    "headline apart": f"<div>{MENU}</div><div class=a><h1>Title</h1></div><div class=b>{BODY}</div><div>{MENU}</div>",
    "sections": f"""<div>{MENU}</div><div class=c><h1>Title</h1><section><p>{A}</p><p>Short.</p></section>
        <section><h2>Part two</h2><p>{B}</p><p>{C}</p></section></div><div>Imprint</div>""",
    "sections with ids": f"""<main><h1>Title</h1><section id=a><p>{A}</p><p>Short.</p></section><aside>{OTHER}</aside>
        <section id=b><h2>Part two</h2><p>{B}</p></section><section id=c><p>{C}</p></section>
        <section id=comments><p>{OTHER}</p></section></main><div><p>{OTHER}</p></div>""",
    "boxes with classes": f"""<div><h1>Title</h1><div class=a><p>{A}</p><p>Short.</p></div>
        <div class=b><h2>Part two</h2><p>{B}</p></div>{C}</div><div><p>{OTHER}</p></div>""",
    "sections without a frame": f"""<div><h1>Title</h1></div><section id=a><p>{A}</p><p>Short.</p></section>
        <section id=b><h2>Part two</h2><p>{B}</p><p>{C}</p></section><div><p>{OTHER}</p></div>""",
    "table": f"<table><tr><td>{MENU}Our shop<td><h1>Title</h1>{BODY}<td>Buy now<tr><td>Imprint</table>",
    "line breaks": f"<div id=l>{MENU}</div><div id=m><h1>Title</h1>{A}<br><br>Short.<br>Part two<br>{B}<br/>{C}</div>",
    "wrapped in a form": f"<form><div>{MENU}</div><div id=c><h1>Title</h1>{BODY}</div><button>Send</button></form>",
    "a box per paragraph": f"""<div>{MENU}</div><div class=w><h1>Title</h1><div class=t>{A}</div>
        <div class=t>Short.</div><div class=promo>{OTHER}</div><h2>Part two</h2><div class=t>{B}</div>
        <div class=t>{C}</div></div><div>{OTHER}</div>""",
    "flat": f"<div>{MENU}</div><div>Accept our terms.</div><h1>Title</h1>{BODY}<div>{OTHER}</div>",
    "bare": f"<h1>Title</h1>{BODY}",
    "teasers": f"<article><h2><a href=/x>Next</a></h2><p>Read on.</p></article><article><h1>Title</h1>{BODY}</article>",
    "unnamed boxes": f"<div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div>{MENU}</div><div><p>{OTHER}</p></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><html><head><title>Title | Site</title><script>var a = "<p>";</script></head><body>'
    assert extract_page_text(head + LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize("headline, title", [("<h1>Title</h1>", "Title "), ("", "")])
def test_merges_sections_with_different_ids(headline, title):
    page = f"<main>{headline}<section id=a><p>{A}</p></section><section id=b><p>{B}</p></section></main>"
    assert extract_page_text(page) == f"{title}{A} {B}"


def test_falls_back_to_tag_ratios_without_markup_hints():
    tags = "".join(
        f"<div><span><b>entry</b> <i>number {i}</i></span></div>" for i in range(200)
    )
    assert (
        extract_page_text(
            f"<div class=a>{tags}</div><div class=b><p>{A}</p><p>{B}</p></div>"
        )
        == f"{A} {B}"
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = """<article><p> caf&eacute; &amp;amp;\n\t &lt;b&gt; un<b>broken</b> <a href=x>link</a>&#x1F642;<!-- no -->
        <span hidden>no</span><svg><text>no</text></svg></p><ul><li>one<li>two</ul><table><tr><td>3<td>4</table>"""
    assert extract_page_text(page) == "café &amp; <b> unbroken link🙂 one two 3 4"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1)[2:5] == pytest.approx(
        [0.242, 0.399, 0.242], abs=0.001
    )
    assert two_means_threshold(np.array([0.1, 5.0, 0.4, 4.0, 6.0, 0.2])) == 4.0
    assert two_means_threshold(np.array([5.0, 5.0])) == 5.0


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_handles_malformed_html(tokens):
    assert "  " not in extract_page_text("".join(tokens))


def test_handles_edge_case_rows_and_empty_input(spark):
    nested_html = "<div>" * 20_000 + A
    long_html = f"<p>{A}</p>" * 20_000
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{A}</nav>"),
        (4, nested_html),
        (5, long_html),
        (None, "x<b"),
        (6, "y"),
        (6, "y"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, page_id=pa.int64(), html=pa.string(), text=pa.string())
    )
    expected = [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, A),
        (5, " ".join([A] * 20_000)),
        (6, "y"),
        (6, "y"),
    ]
    assert rows(extract_main_text(pages_df), "page_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_job_extracts_article_text_from_each_sample_page(spark, sample_dir):
    def extract_article_text(page):
        content = re.search(r"<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", content)).split())

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in read_table_rows(sample_dir, "pages", "page_id", "html")
    ]
    assert rows(jobs.page_main_texts(spark, sample_dir), "page_id", "text") == sorted(
        expected
    )
