"""Tests for HTML main text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.html_text import (
    extract_main_text,
    html_to_main_text,
    smooth,
    upper_cluster_mask,
)
from clickloom.schemas import Schema
from tests.llm.support import generate_text, read_pandas_table, add_conflicting_columns
from tests.support import collect_sorted_rows, table

PAGES = Schema(page_id="bigint", html="string")
BLOCKS = ["A title", generate_text(1, 60), "Short.", generate_text(2, 80), "The end."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
FILLER_PARAGRAPH = f"<p>{generate_text(3, 300)}</p>"
BOILERPLATE = (
    f"<header><h1>The site</h1>{LINKS}</header><div id='cookieNotice'>{FILLER_PARAGRAPH}</div><aside>{FILLER_PARAGRAPH}</aside>"
    f"<form><label>{generate_text(4, 90)}</label><input></form><script>var a = '</p>{generate_text(5, 90)}';</script>"
    f"<section class='user-comments'><article>{FILLER_PARAGRAPH * 3}</article></section><footer>{FILLER_PARAGRAPH}</footer>"
)

LAYOUTS = {
    "named parts": f"<title>x</title>{BOILERPLATE}<main><article>{ARTICLE_HTML}</article></main>{BOILERPLATE}",
    "named parts without an article": f"<body class='sidebar'>{BOILERPLATE}<div>{ARTICLE_HTML}</div>{BOILERPLATE}",
    "plain containers": f"<div>{LINKS}</div><div>Buy now, pay later</div><div>{ARTICLE_HTML}</div><div>{LINKS}<p>(c) Us</div>",
    "a table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td><b>Sale</b><br><i>now</i><tr><td>(c) Us<br>All rights</table>",
    "a container per block": f"<div>{LINKS}</div><div>{''.join(f'<div><p>{block}</div>' for block in BLOCKS)}</div>",
    "no container": f"{LINKS}{ARTICLE_HTML}{LINKS}",
    "a page in a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div><footer>(c) Us</footer></form>",
    "furniture in the article": "<article class='post tag-social'><header>"
    + ARTICLE_HTML.replace(
        "</h1>",
        f"</h1></header><div class='ad'>{FILLER_PARAGRAPH}</div><p hidden>x</p><!-- <p>y</p> -->",
    )
    + f"{LINKS}<div id=comments>{FILLER_PARAGRAPH}</div></article>",
    "unnamed boxes around a short article": f"<div>{generate_text(7, 40)}</div>{LINKS}<div>{ARTICLE_HTML}</div><div>{generate_text(8, 40)}",
    "a title above the body": f"{LINKS}<div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>{LINKS}",
    "a list of links in the article": f"<div>{ARTICLE_HTML.replace('<p>Short', f'{LINKS}<p>Short')}</div>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h2><a href=x>More</a></h2><p>{generate_text(6, 20)}</p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert html_to_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


SECTION_TEMPLATES = [
    "<section><h2>{}</h2>{}</section>",
    "<div><h2>{}</h2>{}</div><aside>Elsewhere</aside>",
    "<section><div><h2>{}</h2>{}</div></section>",
    "<section><h2>{}</h2><div>{}</div></section>",
]


def build_sectioned_article(
    template: str, paragraph_counts: tuple[int, ...]
) -> tuple[str, list[str]]:
    """Return the HTML and expected text blocks of an article with the given number of paragraphs per section."""
    sections = [
        [f"Part {n}", *(generate_text((n, k), 60) for k in range(count))]
        for n, count in enumerate(paragraph_counts)
    ]
    markup = "".join(
        template.format(title, "".join(f"<p>{text}</p>" for text in paragraphs))
        for title, *paragraphs in sections
    )
    return markup, [block for section in sections for block in section]


@pytest.mark.parametrize("section", SECTION_TEMPLATES)
@pytest.mark.parametrize("lengths", [(10, 1, 10), (2, 10, 2), (10, 1, 1, 1, 10)])
@pytest.mark.parametrize("frame", ["body", "main", "div"])
def test_keeps_short_article_sections(section, lengths, frame):
    article, blocks = build_sectioned_article(section, lengths)
    assert (
        html_to_main_text(f"{BOILERPLATE}<{frame}>{article}</{frame}>{LINKS}").split(
            "\n"
        )
        == blocks
    )


def test_keeps_short_section_on_page_without_boilerplate():
    article, blocks = build_sectioned_article(SECTION_TEMPLATES[0], (10, 1, 10))
    assert html_to_main_text(article).split("\n") == blocks


def test_keeps_sections_following_text_in_main_element():
    sections_html, blocks = build_sectioned_article(SECTION_TEMPLATES[0], (3, 1))
    assert (
        html_to_main_text(
            f"{BOILERPLATE}<main>{ARTICLE_HTML}{sections_html}</main>"
        ).split("\n")
        == BLOCKS + blocks
    )


def test_menu_splits_regions_and_long_region_does_not_suppress_others():
    (article, blocks), (continuation, continuation_blocks), (sidebar, _) = (
        build_sectioned_article(SECTION_TEMPLATES[0], n)
        for n in [(10, 10, 10), (5,), (2,)]
    )
    assert (
        html_to_main_text(LINKS.join([article, continuation, sidebar])).split("\n")
        == blocks + continuation_blocks
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> caf&eacute;\n\t&amp;&nbsp;&#x74;e<b>a</b> <a href=x>here</a><p><b>one<br>two &lt;p&gt;<li>three"
    assert html_to_main_text(page) == "café & tea here\none\ntwo <p>\nthree"


def test_smoothing_assigns_short_line_between_long_lines_to_upper_cluster():
    ratios = np.array([0, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 0, 4, 0, 0.0])
    assert np.flatnonzero(upper_cluster_mask(smooth(ratios))).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]
    assert (
        smooth(np.array([3.0])) == pytest.approx([3])
        and upper_cluster_mask(np.ones(4)).all()
    )


TAGS = "p div article nav form td li a b h1 br script svg button html".split()
MARKUP = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"<>&\n\x00",
    "word ",
    "<![",
    "<!--",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP)))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_page_texts_query_extracts_article_from_each_sample_page(spark, small):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br?)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_pandas_table(small, "pages").assign(
        html=lambda df: df.html.map(extract_article)
    )
    expected = [(*page, len(page.html)) for page in pages.itertuples(index=False)]
    assert sorted(collect_sorted_rows(queries.page_texts(spark, small))) == sorted(
        expected
    )


def test_handles_null_empty_long_deeply_nested_and_duplicate_pages(spark):
    long_page = "<p>a long page</p>" * 30_000
    nested_page = "<div><b>" * 20_000 + "deep"
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, long_page),
        (5, nested_page),
        (6, f"&#{'9' * 5_000};"),
        *[(None, "x")] * 2,
    ]
    result = collect_sorted_rows(
        extract_main_text(add_conflicting_columns(table(spark, PAGES, pages), "text")),
        "page_id",
        "text",
    )
    assert [text for _, text in result] == [
        "",
        "",
        "",
        "\n".join(["a long page"] * 30_000),
        "deep",
        "�",
        "x",
        "x",
    ]
    assert not extract_main_text(PAGES.empty(spark)).collect()
