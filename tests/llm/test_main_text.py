"""Tests for main text extraction from HTML. All pages defined in this module are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from corpora import collect_sorted, random_text, table, with_clashing_columns
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hoopstats.llm.main_text import LineBlockConfig, extract_main_text
from support.rows import assert_rows

main_text = LineBlockConfig().main_text
ONE = random_text(1, 120)
TWO = random_text(2, 90)
NOISE = random_text(3, 300)
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 12)}</a>' for n in range(9))
HTML_FRAGMENTS = [
    *"<>/ x&\"'=",
    *"<p> </p> <div> </div> <h1> <nav> <main> <![ <!-- <? &#".split(),
    "9" * 5000,
]


def test_extracts_exact_article_text_from_sample_pages(spark, samples):
    for page in collect_sorted(
        extract_main_text(spark.read.parquet(str(samples / "sf0.1" / "pages.parquet"))),
        "page_id",
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert page["text"] == "\n".join(filter(None, blocks))
        assert page["n_chars"] == len(page["text"])


def test_extracts_by_text_density_without_semantic_markup():
    page = f"""<div><div>Town Gazette</div><ul>{LINKS}</ul></div>
        <div><div><h2>Title</h2><p>{ONE}<p>Yes.<p><a href=x>A source</a><p>{TWO}<p>The end.<ul>{LINKS}</ul></div></div>
        <div><div>Nice post!</div></div><div><div>All rights reserved.</div></div>"""
    assert main_text(page) == f"Title\n{ONE}\nYes.\nA source\n{TWO}\nThe end."


def test_excludes_unlabelled_text_outside_article_containers():
    def make_container(css_class: str, content: str) -> str:
        return f'<div class="{css_class}"><div>{content}</div></div>'

    aside = make_container("c1", random_text(4, 70))
    comment = make_container("c3", random_text(5, 80))
    page = (
        aside
        + make_container("c2", f"<h1>Title</h1><p>{ONE}")
        + aside
        + make_container("c2", TWO)
        + comment * 2
    )
    assert main_text(page) == f"Title\n{ONE}\n{TWO}"


def test_keeps_text_after_low_density_gap():
    assert (
        main_text(f"<p>{ONE}<ul>{LINKS}</ul><p>{TWO}<ul>{LINKS}</ul><p>Imprint")
        == f"{ONE}\n{TWO}"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{NOISE}</{tag}>"
            for tag in ("nav", "aside", "footer", "form", "script", "style", "noscript")
        ),
        *(
            f'<div class="x {css_class}"><div>{NOISE}</div></div>'
            for css_class in ("ad", "cookieBanner", "left-sidebar")
        ),
        f'<section id="comments"><article><h1>Re</h1>{NOISE}</article></section>',
        f'<p class="notice">{NOISE}',
        f'<p style="display: none">{NOISE}</p>',
        f"<!-- <p>{NOISE}</p> -->",
    ],
    ids=lambda markup: markup[:24],
)
def test_removes_long_boilerplate_without_truncating_main_text(furniture):
    for tag in ("div", "article"):
        assert (
            main_text(
                f"<header>{NOISE}</header><{tag}><p>{ONE}</p>{furniture}<p>Fin.</{tag}>"
            )
            == f"{ONE}\nFin."
        )


def test_wrappers_and_article_header_are_not_boilerplate():
    article = f"<article><header><h1><a href=x>Title</a></h1></header><p>{ONE}<article>{NOISE}</article></article>"
    assert (
        main_text(
            f'<body class="nav-open"><form><div class="has-sidebar">{article}<p>{NOISE}'
        )
        == f"Title\n{ONE}"
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<P>a&nbsp;&amp;lt; <b>b</b>c\n\t d&#233;&#x1F3C0; 1 < 2<BR>e</p></span></div><table><td>f<td>g &eacute"
    assert main_text(page) == "a &lt; bc dé\N{BASKETBALL AND HOOP} 1 < 2\ne\nf\ng é"


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalised_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_pathological_markup():
    assert (
        main_text(f"a<![x[ ]]>b &#{'0' * 5000}233; &#{'9' * 5000};")
        == "ab é \N{REPLACEMENT CHARACTER}"
    )
    assert (
        main_text("text" + "<a " * 100_000)
        == main_text("text" + "<!--" * 100_000)
        == "text"
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    pages = [
        None,
        "",
        f"<nav>{ONE}</nav>",
        "plain",
        "plain",
        "<div>" * 50_000 + "<p>word" * 50_000,
    ]
    pages_df = with_clashing_columns(
        table(spark, "html string", zip(pages))
    ).withColumn("text", lit(1))
    assert_rows(
        extract_main_text(pages_df),
        "n_chars id",
        *((size, "mine") for size in (0, 0, 0, 5, 5, 249_999)),
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
