"""Tests for main-text extraction on synthetic HTML pages."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brookmill.llm import queries
from brookmill.llm.html_text import (
    TokenWeights,
    find_max_subarray,
    extract_page,
    extract_main_text,
    train_weights,
)
from brookmill.llm.tables import load_table
from tests.llm.support import random_text
from tests.support import assert_rows, create_df, collect_sorted_rows, run_sql

FIRST, SECOND, OTHER = (random_text(random.Random(seed), 40) for seed in range(3))
MENU = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6))

PAGES = {
    "": "",
    "Only  text,\n a < b": "Only text, a < b",
    "<nav>Home</nav><script>var a = '<p>no</p>';</script><!-- <p>no</p> --><style>p {}": "",
    "<article><h1>A</h1><p>un<b>bro</b>ken &amp;lt; &#x41;&nbsp; &eacute;<br>next<p title='a>b'>.</article>": (
        "A\nunbroken &lt; A é\nnext\n."
    ),
    f"""<title>Site</title><body class="sidebar-left"><header><h1>Site</h1></header><div id="cookieNotice">{OTHER}</div>
        <div class="wrap header-fixed"><main><article class="tag-ads"><header><h1>Title</h1><p>By me</p></header>
        <p>{FIRST} <a href="/x">a link</a>.<div class="ad-slot"><p>{OTHER}</p></div><aside>{OTHER}</aside>
        <p>{SECOND}<span hidden>unseen</span></p><form><label>Mail</label></form><ul><li>One<li>Two</ul>
        <section id="comments"><article><p>{OTHER}</p></article></section></article><div><p>{OTHER}</p></div></main>
        </div><footer>{OTHER}""": f"Title\n{FIRST} a link.\n{SECOND}\nOne\nTwo",
    f"""<div><ul>{MENU}</ul></div><div><div><h2>Title</h2><p>{FIRST}</p><P>Short.</P><p>{SECOND}</p></div></div>
        <div><ul>{MENU}</ul></div><div>Made by us</div>""": f"Title\n{FIRST}\nShort.\n{SECOND}",
    f"<table><tr><td><ul>{MENU}</ul><td>{FIRST}<br><br>{SECOND}<td><ul>{MENU}</ul></table>": f"{FIRST}\n{SECOND}",
    f"<div><p>{FIRST}<p>{SECOND}</div><div><ul>{MENU}</ul><article>A teaser</article></div>": f"{FIRST}\n{SECOND}",
}


@pytest.fixture(scope="module", params=["prior", "learned"])
def weights(request, spark, sample_dir):
    return (
        TokenWeights({})
        if request.param == "prior"
        else train_weights(load_table(spark, sample_dir, "pages"))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum


def test_max_subarray_returns_first_range_on_tie():
    assert find_max_subarray([2, -9, 2]) == (0, 1)


def test_extracts_text_with_and_without_semantic_markup(weights):
    assert [extract_page(weights, page) for page in PAGES] == list(PAGES.values())


@pytest.mark.parametrize("wrapper", ["div", "main"])
@pytest.mark.parametrize(
    "story",
    [
        f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>",
        f"<h2>Title</h2>{FIRST}<br><br>{SECOND}",
        f'<div class="a"><h1>Title</h1><p>{FIRST}</p></div><div class="b"><p>{SECOND}</p></div>',
        f"<div><h1>Title</h1></div><div><div><p>{FIRST}</p></div><div><p>{SECOND}</p></div></div>",
    ],
    ids=["paragraphs", "line breaks", "two parts", "wrapped blocks"],
)
def test_removes_boilerplate_with_opaque_class_names(weights, wrapper, story):
    comments = (
        f'<div class="c3"><div><a href="/user">Reader</a></div><p>{OTHER}</p></div>' * 3
    )
    page = f"""<div class="c0"><p>{OTHER}</p></div><{wrapper}><div class="c1">{story}</div>
        <div class="c2"><h3>Opinions</h3>{comments}</div><div class="c4"><h3>About</h3><p>{OTHER}</p></div>
        </{wrapper}><div class="c5">{OTHER}</div>"""
    assert extract_page(weights, page) == f"Title\n{FIRST}\n{SECOND}"


@settings(deadline=None, database=None, derandomize=True, max_examples=2000)
@given(
    st.lists(
        st.sampled_from(
            "<h1> </h1> <h2> <div> </div> <p> <main> <header> <nav> <b> </b> x".split()
            + [FIRST]
        )
    )
)
def test_malformed_html_yields_only_page_text(tokens):
    page_text = "".join(token for token in tokens if token[0] != "<")
    assert all(
        line in page_text
        for line in extract_page(TokenWeights({}), "".join(tokens)).splitlines()
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<h1>a</h1><div>b c",
        "<a href='",
        "<p><b>",
        "</i>",
        "<!--",
        "<a b=",
        "9",
    ],
)
def test_pathological_markup_takes_linear_time(unit):
    start_time = time.process_time()
    extract_page(TokenWeights({}), "&#" + unit * 30_000)
    assert time.process_time() - start_time < 10


def test_learns_to_remove_boilerplate_from_labelled_pages(spark):
    def make_labelled_page(rng):
        article = random_text(rng, 30)
        return (
            f"<pre>{random_text(rng, 3)}</pre><div>{article}</div><div>End.</div>",
            f"{article}\nEnd.",
        )

    rows = [make_labelled_page(random.Random(seed)) for seed in range(200)] + [
        (None, "lost"),
        ("<p>unlabelled", None),
    ]
    trained_weights = train_weights(
        create_df(spark, rows, "html string, text string"), content_column="text"
    )
    held_out_page, expected = make_labelled_page(random.Random(999))
    assert (
        extract_page(trained_weights, held_out_page)
        == expected
        != extract_page(TokenWeights({}), held_out_page)
    )


def test_handles_null_duplicate_and_long_pages_with_empty_training_set(spark):
    expected = [
        (None, ""),
        ("<p>a", "a"),
        ("<p>a", "a"),
        (f"<p>{FIRST}" * 3000, "\n".join([FIRST] * 3000)),
    ]
    pages_df = create_df(spark, expected, "html string, known string")
    weights = train_weights(pages_df.limit(0))
    assert weights == TokenWeights({})
    assert_rows(
        pages_df.select("html", extract_main_text(weights, F.col("html"))), expected
    )


def test_page_texts_query_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        run_sql("SELECT page_id, url, html FROM pages", sample_dir)
    ):
        article = re.sub(
            "</?b>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample_dir), expected)
