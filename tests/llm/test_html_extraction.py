"""Tests for HTML main-text extraction and boilerplate removal. All pages are synthetic."""

import html
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from hearthmark.llm import queries
from hearthmark.llm.html_extraction import longest_common_subsequence, extract_main_text
from hearthmark.llm.html_lines import Page, Region
from tests.compare import rows
from tests.llm.made_up import prose, table
from tests.made_up import read_rows

SCHEMA = "page_id bigint, url string, html string"
_SEQUENCES = strategies.lists(strategies.integers(0, 4), max_size=14)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(_SEQUENCES, _SEQUENCES)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i: int, j: int) -> int:
        return (
            i
            and j
            and max(
                lcs_length(i - 1, j),
                lcs_length(i, j - 1),
                lcs_length(i - 1, j - 1) + (a[i - 1] == b[j - 1]),
            )
        )

    mask_a, mask_b = longest_common_subsequence(np.array(a), np.array(b))
    assert np.array_equal(
        np.array(a)[mask_a], np.array(b)[mask_b]
    ) and mask_a.sum() == lcs_length(len(a), len(b))


@pytest.mark.parametrize(
    ("source", "lines"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&eacute 1 < 2",
            ["<p> &amp; éA é 1 < 2"],
        ),
        (
            '<script>x="</p>"</script><!-- <p>no --><STYLE>p{}</STYLE><a title="a>b">yes</a><!-- cut',
            ["yes"],
        ),
        (
            '<div class="cookie-bar"><div>no</div>no</div><p class="adverb">yes<aside>no</aside>',
            ["yes"],
        ),
        (
            '<article><header><h1>head</h1>by me</header>text<ol id="comments"><li>no</ol></article>',
            ["head", "text"],
        ),
        (
            '<p hidden>no<p style="display: none">no</p></span></div><form><label>no</form>yes',
            ["yes"],
        ),
        ("<div>" * 20_000 + "deep" + "&#" + "9" * 5000 + "<a " * 20_000, ["deep�"]),
    ],
    ids=range(7),
)
def test_parses_content_lines(source, lines):
    assert [
        line.text for line in Page(source).lines if line.region != Region.FURNITURE
    ] == lines


def make_non_semantic_page(title: str, *lines: str) -> str:
    """Build a page that uses plain divs for both content and boilerplate."""
    blocks = [
        "Welcome to the site",
        "Sign in",
        *lines,
        "Sign in",
        "All rights reserved",
    ]
    return f"<title>{title}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


def test_detects_non_semantic_boilerplate_by_comparing_pages(spark):
    articles = {
        i: [" ".join(prose(i, 30)), "Sign in later", f"The end of {i}"][:: 1 + i % 2]
        for i in range(60)
    }
    pages = [
        (i, f"http://a.example/story/{i:03}", make_non_semantic_page(str(i), *lines))
        for i, lines in articles.items()
    ]
    # Add a duplicate article at an adjacent URL, and a page with the same template that is the only one on its host.
    pages += [
        (60, "http://a.example/story/007?utm=x", pages[7][2]),
        (61, "http://b.example/", make_non_semantic_page("b", "text")),
    ]
    articles |= {
        60: articles[7],
        61: [
            "Welcome to the site",
            "Sign in",
            "text",
            "Sign in",
            "All rights reserved",
        ],
    }
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = extract_main_text(table(session, pages, SCHEMA)).select(
        "page_id", "text"
    )
    assert dict(result_df.collect()) == {
        i: "\n".join(lines) for i, lines in articles.items()
    }


def test_article_element_keeps_shared_paragraph_and_drops_shared_div(spark):
    template = '<div>menu</div><article><p>story {0}<p>a common saying<div class="x7">Try our app</div></article>'
    pages_df = table(
        spark,
        [(i, f"http://a.example/{i}", template.format(i)) for i in (1, 2)],
        SCHEMA,
    )
    assert rows(extract_main_text(pages_df).select("text")) == [
        (f"story {i}\na common saying",) for i in (1, 2)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    many_lines = [f"line {i}" for i in range(30_000)]
    pages = [
        (None, None, "x"),
        (1, "//a/", None),
        (2, "//a/", "<p>".join(many_lines)),
        *[(3, "//a/", "y")] * 2,
    ]
    expected = [(None, "x"), (1, ""), (2, "\n".join(many_lines)), (3, "y"), (3, "y")]
    assert (
        rows(extract_main_text(table(spark, pages, SCHEMA)).select("page_id", "text"))
        == expected
    )
    assert rows(extract_main_text(table(spark, [], SCHEMA))) == []


def test_extracts_articles_from_default_dataset(spark, usual):
    def build_expected_row(page: dict) -> tuple:
        blocks = re.split(
            "</?(?:p|h1|br?)>",
            re.search("<article>(.*)</article>", page["html"], re.S)[1],
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    actual = rows(queries.page_texts(spark, usual))
    assert [page[:4] for page in actual] == sorted(
        map(build_expected_row, read_rows(usual, "pages"))
    )
    assert any(shared_lines for *_, shared_lines, _ in actual)
