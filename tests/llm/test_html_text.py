"""Tests for main-text extraction and its min-cut solver. All pages and reader comments are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandkit.llm import queries
from demandkit.llm.html_blocks import parse_page
from demandkit.llm.html_features import compute_content_log_odds
from demandkit.llm.html_text import extract_main_text, extract_article_text
from demandkit.llm.min_cut import solve_min_cut
from tests.comparison import row_multiset
from tests.llm.samples import read_sample_rows

HEADLINE = "Ferry returns to the lake"
PARAGRAPHS = [
    "The old ferry sailed again on Monday, two years after a storm had torn it from its mooring. Crowds came to watch.",
    "It was late.",
    "Repairs took longer than planned, because the yard had to cast every fitting anew. Tickets cost no more.",
]
H1 = f"<h1>{HEADLINE}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ["Home", "Local news", "Sport", "Weather"]
)
COMMENT_TEXT = (
    "I rode it as a child, and I am glad that it is back. My brother says the same. "
    * 4
)
ABOUT_TEXT = "Our paper has served the valley since 1902. It appears six days a week."
LAYOUTS = {
    "semantic": f"<header><h1><a href='/'>Gazette</a></h1><nav><ul>{LINKS}</ul></nav></header>"
    f"<main><article><header>{H1}"
    f"</header>{BODY}<footer>Filed under boats.</footer></article><section id='comments'><article><p>{COMMENT_TEXT}</p>"
    f"</article></section></main><aside><p>{ABOUT_TEXT}</p></aside><footer>{ABOUT_TEXT}</footer>",
    "classes": f"<div class='page has-sidebar'><div class='cookieBanner'>{ABOUT_TEXT}</div><div class='post'>{H1}"
    f"<div class='entry-content'><p>{PARAGRAPHS[0]}<div class='ad-slot'>{ABOUT_TEXT}</div>"
    f"<p>{PARAGRAPHS[1]}<p>{PARAGRAPHS[2]}"
    f"</div></div><div class='comment'><div class='content'>{COMMENT_TEXT}</div></div><form><p>{ABOUT_TEXT}</p></form></div>",
    "unmarked": f"<div class='a1'><ul>{LINKS}</ul></div><div><div class='b2'>{H1}{BODY}</div><div class='c3'>"
    + 3 * f"<div class='d4'><div>Sam, 3 May</div><p>{COMMENT_TEXT}</p></div>"
    + f"</div></div><div class='e5'><p>{ABOUT_TEXT}</p></div><div class='f6'>© Gazette</div>",
    "comment heading": f"<div>{H1}{BODY}<div><h3>1 Comment</h3><p>{COMMENT_TEXT}</p></div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{H1}{'<br><br>'.join(PARAGRAPHS)}<tr><td>{ABOUT_TEXT}</table>",
    "form around all": f"<form><div id='menu'><ul>{LINKS}</ul></div><div>{H1}{BODY}</div></form>",
    "paragraphs as divs": f"<ul>{LINKS}</ul><div>{H1}"
    + "".join(f"<div><div>{p}</div></div>" for p in PARAGRAPHS),
    "bare comments": f"<main><div class='css-3ad9'>{H1}{BODY}</div><div><p>{COMMENT_TEXT[:250]}</p></div></main>",
    "no container": f"<ul>{LINKS}</ul>{H1}{BODY}<hr><small>© Gazette. {ABOUT_TEXT}</small>",
    "unmarked advert": f"<article>{H1}<div>{ABOUT_TEXT} <a href='/buy'>Subscribe</a></div>{BODY}</article>",
    "marked wrapper": f"<div class='sidebar-right'><article>{H1}{BODY}</article></div><p id='comments'>{COMMENT_TEXT * 5}",
    "headline apart": f"<div>{H1}</div><div class='x'>{BODY}</div><div class='y'><ul>{LINKS}</ul><p>{ABOUT_TEXT}</p></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = f"<head><title>{HEADLINE} - Gazette</title><style>p{{}}</style><script>var end='</p>'</script></head>"
    assert extract_article_text(
        f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}"
    ) == "\n\n".join([HEADLINE, *PARAGRAPHS])


def test_handles_entities_whitespace_and_hidden_content():
    page = "<article><p> Fish &amp;\n\tchips&nbsp;&#8212; <b>un</b>split<br>here."
    page += "<!-- no --><i hidden>no</i><p>1 < 2 &amp;lt;"
    assert extract_article_text(page) == "Fish & chips — unsplit here.\n\n1 < 2 &lt;"


def test_keeps_low_scoring_block_between_content_blocks():
    page = f"<article><p>{PARAGRAPHS[0]}</p><p><a href='/times'>The timetable</a></p><p>{PARAGRAPHS[2]}</p></article>"
    assert compute_content_log_odds(parse_page(page))[
        1
    ] < 0 and "The timetable" in extract_article_text(page)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>&/ x", *"<![ <!-- &# <p> </p> <h1> <li> <br> </b>".split(), "9" * 5000]
        )
    )
)
def test_tolerates_malformed_html(fragments):
    assert isinstance(extract_article_text("".join(fragments)), str)


@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 6)), max_size=12
    ),
)
def test_min_cut_matches_brute_force(scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert compute_cost(solve_min_cut(scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=6))
    )


def test_handles_edge_case_rows_and_large_pages(table):
    expected_by_page = {
        None: "",
        "": "",
        f"<footer>{BODY}</footer>": "",
        "<div>" * 20_000 + BODY: "\n\n".join(PARAGRAPHS),
    }
    expected_by_page[BODY * 5000] = "\n\n".join(PARAGRAPHS * 5000)
    result_df = extract_main_text(
        table(
            "page_id long, html string, text int",
            *[(None, page, 0) for page in expected_by_page],
        )
    )
    assert row_multiset(result_df) == Counter(
        (None, text) for text in expected_by_page.values()
    )


def test_page_texts_query_matches_reference(spark, larger_sample_dir):
    expected = Counter()
    for page_id, url, page in read_sample_rows(
        larger_sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert row_multiset(queries.page_texts(spark, larger_sample_dir)) == expected
