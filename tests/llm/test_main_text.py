"""Tests for main text extraction from synthetic HTML pages with various layouts."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import corpus, generate_text, read_sample_rows
from wattledger.llm import queries
from wattledger.llm.main_text import (
    find_dense_regions,
    extract_main_text,
    extract_page_text,
)

BLOCKS = ["A headline", generate_text(1, 80), "Yes.", generate_text(2, 60), "End."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
WRAPPED_BODY = re.sub(r"<(h1|p)>.*?</\1>", r"<div>\g<0></div>", BODY)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 5)}</a>' for n in range(6))
    + "</ul>"
)
COMMENTS = "".join(
    f'<article class="comment"><p>{generate_text(n, 150)}</p></article>'
    for n in range(9, 14)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f'<section id="comments">{COMMENTS}</section></main><aside>{generate_text(3, 200)}</aside><footer>{generate_text(4, 50)}</footer>',
    "named boxes": f'<body class="sidebar"><div class="cookieNotice">{generate_text(3, 90)}</div><div class="page has-sidebar">'
    f'<div>{BODY}</div><div id="side-menu">{generate_text(4, 90)}</div></div><form>{generate_text(5, 90)}</form>',
    "unnamed boxes": f"<div>{LINKS}</div><div>{generate_text(3, 15)}</div><div>{BODY}</div><div>{generate_text(4, 20)}</div>",
    "pictures and adverts in an unnamed box": f"<div>{generate_text(3, 15)}</div><div>"
    + BODY.replace(
        "<p>End",
        '<div><div><img></div></div><div class="ad">Buy</div><div><a href=/>Share</a></div><p>End',
    )
    + "</div>"
    + "".join(
        f'<div><a href="/{n}">Reader</a><p>{generate_text(n, 20)}</p></div>'
        for n in range(9, 19)
    ),
    "unnamed comments beside the article": f"<main><article>{BODY}</article><div><p>{generate_text(3, 150)}</div></main>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br> <br/>'.join(BLOCKS)}</div><div>{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}<tr><td>{generate_text(3, 10)}</table>",
    "page-wide form": f'<form id="page"><nav>{LINKS}</nav><div>{BODY}</div><div class="ad">{generate_text(3, 60)}</div></form>',
    "wrappers named after their sidebar": f'<div class="menu-open"><div id="content-sidebar-wrap"><div>{BODY}</div>'
    f'<div class="sidebar"><h1>More</h1>{generate_text(3, 70)}</div></div><p>{generate_text(4, 5)}',
    "article named after its buttons": f'<article class="post share-enabled">{BODY}<p class="share">Tell</article>',
    "long notice with a headline": f'<div class="consent"><h1>Cookies</h1><p>{generate_text(3, 400)}</div><div>{BODY}</div>',
    "wrapped paragraphs": f"<div>{LINKS}</div>{WRAPPED_BODY}<div>{generate_text(4, 10)}</div>",
    "wrapped paragraphs between notes": f"<div><p>{generate_text(3, 9)}</div><div>{WRAPPED_BODY}</div><div><p>{generate_text(4, 9)}</div>",
    "twice wrapped paragraphs": re.sub("</?div>", r"\g<0>\g<0>", WRAPPED_BODY),
    "interrupted": "<article>"
    + BODY.replace("<h1>", "<header>By someone<h1>")
    .replace("</h1>", "</h1></header>")
    .replace(
        "<p>End",
        f'<div class="ad">{generate_text(3, 30)}</div>{LINKS}<p hidden>no</p><p>End',
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)


def test_keeps_text_between_wrapped_dense_regions_only_under_same_parent():
    first = generate_text(1, 100)
    last = generate_text(2, 100)
    middle_html = f"<div><h2>Part two</h2><p>Short.</p></div><div>{LINKS}</div>"
    page = f"<div><div><p>{first}</div>{middle_html}<div><p>{last}</div></div>"
    assert extract_page_text(page).split("\n\n") == [first, "Part two", "Short.", last]
    multi_column_page = f"<div><div><p>Top</div><div><p>{first}</div><div>{LINKS}</div></div>{middle_html}<div><p>{last}</div>"
    assert extract_page_text(multi_column_page).split("\n\n") == ["Top", first, last]


def test_dense_regions_span_from_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 5, 100, 0, 0, 4, 0, 0, 0, 20, 0, 0, 0, 40]
    regions = [
        [length for length in lengths[start:end] if length]
        for start, end in find_dense_regions(lengths, 3, 0.3)
    ]
    assert regions == [[5, 100, 4], [40]]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>a&amp;b &lt;p&gt; &#233;&#x1F9EA;\n\t c<b>d</b>e<br>f",
            "a&b <p> é🧪 cde f",
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><p title="a>b">1 < 2<style>p{}',
            "1 < 2",
        ),
        ('<p>see <a href="/x">this</a> page</i></div><p>next', "see this page\n\nnext"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        (f"<nav>menu</nav>{LINKS}", ""),
        (f'<div class="masthead"><h1>Site</h1>{LINKS}</div>', ""),
        (
            '<div class="modal"><h1>Join</h1>Get our weekly letter</div><article>Short.</article>',
            "Short.",
        ),
        (
            "<form hidden><h1>Sign in</h1>Type your name</form><aside><h1>More</h1>Other things to read here</aside>",
            "",
        ),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&#;!-",
                "<p>",
                "</p>",
                "<div",
                "<script>",
                "<a href>",
                "<main>",
                "<li>",
            ]
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_input(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    long_html = "<div><b>" * 20_000 + "<p>word" * 100_000
    pages_df = corpus(
        spark, [(1, None), (2, ""), (3, long_html), (None, "a"), (None, "a")]
    ).toDF("page_id", "html")
    actual = (
        extract_main_text(pages_df.withColumn("text", F.lit(0)))
        .orderBy("page_id")
        .select("text")
        .collect()
    )
    assert [row.text for row in actual] == [
        "a",
        "a",
        "",
        "",
        "\n\n".join(["word"] * 100_000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_on_sample_data(spark, data_root):
    sf_dir, expected = str(data_root / "sf0.1"), []
    for page in read_sample_rows(sf_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, sf_dir).collect()) == sorted(expected)
