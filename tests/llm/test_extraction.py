"""Tests for main-text extraction on synthetic page layouts and on dataset pages with semantic markup removed."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import markup, queries
from embergrid.llm.documents import read_corpus_table
from embergrid.llm.extraction import (
    PRIOR_WEIGHTS,
    find_best_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tests.llm.corpora import generate_text, to_sorted_rows, with_clashing_columns

LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
BODY = (
    f"<h1>Tide &amp; time</h1>\n<p>{generate_text(1, 30)} <a href='/x?a>b'>li<b>nk</b></a>\n  end."
    "<p>caf&eacute;&nbsp;&#x263A; 1 < 2"
    f"<div class='ad-slot'>{generate_text(2, 12)}</div><script>if (a < b) write('</p><p>no')</script><!-- <p>no</p> -->"
    f"<ul><li>{generate_text(3, 5)}<li>{generate_text(4, 5)}</ul><p>{generate_text(5, 25)}</p><p>End.</p>"
)
EXPECTED_TEXT = f"Tide & time\n{generate_text(1, 30)} link end.\ncafé ☺ 1 < 2\n{generate_text(3, 5)}\n{generate_text(4, 5)}\n{generate_text(5, 25)}\nEnd."
COMMENTS_HTML = "".join(
    f"<div><a href=/u>reader</a><p>{generate_text(20 + n, 40)}</p></div>"
    for n in range(6)
)
LAYOUTS = {
    "semantic": f"<header>{generate_text(6, 9)}</header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section id=comments><p>{generate_text(7, 300)}</p></section></main><aside>{generate_text(8, 90)}</aside><footer>c</footer>",
    "classes": f"<div class='cookie-notice'>{generate_text(6, 40)}</div><div class='wrap has-sidebar'><div class='post'>{BODY}"
    f"</div><div class=sidebar><p>{generate_text(7, 200)}</div></div><form><p>{generate_text(8, 20)}</p><input></form>",
    "bare": f"<div><div>{LINKS}</div></div><div><div>{generate_text(6, 4)}</div></div><div>{BODY}</div><div>{LINKS}</div>",
    "table": f"<TABLE><TR><TD>{LINKS}</TD><TD>{BODY}</TD><TD>{LINKS}</TD></TR></TABLE>",
    "whole page in a form": f"<form method=post><div class=menu>{LINKS}</div><div>{BODY}</div></form>",
    "wrapper named like a sidebar": f"<div class='page sidebar-left'><div id=masthead><h1>{generate_text(6, 3)}</h1></div>"
    f"<div>{BODY}</div><div class=widget>{generate_text(7, 80)}</div></div>",
    "nameless comments": f"<div><p>{generate_text(6, 60)}</div><main><article>{BODY}</article>"
    f"<div><p>{generate_text(7, 400)}</div></main>",
    "teasers as articles": f"<div>{BODY}</div><div>{LINKS}<article>{generate_text(6, 9)}</article></div>",
    "menu never closed": f"<div class=nav>{LINKS}<article>{BODY}</article>",
    "comments as articles": f"<main><article>{BODY}</article>{COMMENTS_HTML.replace('div>', 'article>')}</main>",
    "comments as nested articles": f"<article>{BODY}<section>{COMMENTS_HTML.replace('div>', 'article>')}</section></article>",
    "teaser with a headline first": f"<article><h1>{generate_text(6, 9)}</h1></article><article>{BODY}</article>",
    "names in camel case": f"<article>{BODY}<div class=latestComments>{COMMENTS_HTML}</div></article>",
    "glued names": f"<article><div id=topnav>{LINKS}</div>{BODY}<ol class=commentlist><li>{COMMENTS_HTML}</ol></article>",
    "comments under a heading": f"<article>{BODY}<div>\n<h3>6 Comments</h3>{COMMENTS_HTML}</div></article>",
    "discussion": f"<div>{BODY}</div><div id=discussion><p>{generate_text(7, 400)}</div>",
    "no telling markup": f"<div class=a><p>{generate_text(6, 40)}</div><div class=b>{BODY}</div><div class=c>{COMMENTS_HTML}</div>",
    "no telling markup in main": f"<main><div>{BODY}</div><div>{COMMENTS_HTML}</div></main>",
    "comments after a heading in the article": f"<article>{BODY}<h2>Comments</h2>{COMMENTS_HTML}</article>",
    "comments after a heading in no box": f"{BODY}<h3>6 comments</h3>\n{COMMENTS_HTML}",
    "role of an article": f"<div><p>{generate_text(7, 400)}</div><div role=article>{BODY}</div>",
    "role of main": f"<div role='main'>{BODY}</div><div><p>{generate_text(7, 400)}</div>",
    "nameless links in the article": f"<article>{BODY}<div>{LINKS}</div></article>",
    "site name above the article": f"<div><h1>{generate_text(6, 3)}</h1></div><nav>{LINKS}</nav><div>{BODY}</div>",
}

# Articles split into two parts, with the longer part first. Neither part should be classified as boilerplate.
SPLIT_CONTENT_LAYOUTS = {
    "sections": "<div><section><h1>Title</h1><p>{}</section><section><p>{}</section></div>",
    "rows": "<div class=row><h1>Title</h1><p>{}</div><div class=row><p>{}</div>",
    "headline above both": "<main><h1>Title</h1><div class=a><p>{}</div><div class=b><p>{}</div></main>",
    "boxes in an article": "<article><div class=a><h1>Title</h1><p>{}</div><div class=b><p>{}</div></article>",
    "body as an inner article": "<article><h1>Title</h1><article><p>{}<p>{}</article></article>",
    "discussion in a paper": "<article><h1>Title</h1><p>{}<section id=discussion><p>{}</section></article>",
    "commentary": "<div class=commentary><h1>Title</h1><p>{}<p class=commentary>{}</div>",
    "headline in a box of its own": "<div><div class=a><h1>Title</h1></div><div class=b><p>{}<p>{}</div></div>",
    "headline before the article": "<main><h1>Title</h1><article><p>{}<p>{}</article></main>",
    "headline before an advert": "<div><h1>Title</h1><div class=ad>Buy now</div><p>{}<p>{}</div>",
    "header of a post": "<header>Site</header><div class='post wide'><header><h1>Title</h1></header><p>{}<p>{}</div>",
    "links between": "<article><h1>Title</h1><p>{}<div>"
    + LINKS
    + "</div><p>{}</article>",
    "labelled advert between": "<article><h1>Title</h1><p>{}<div aria-label=Advertisement>Buy</div><p>{}</article>",
    "video between": "<article><h1>Title</h1><p>{}</p><video src=x>No video support</video><p>{}</article>",
}


@pytest.fixture(scope="module")
def learned(spark, medium_data):
    return fit_weights(
        read_corpus_table(spark, medium_data, "pages").filter("page_id % 2 = 0")
    )


def extract_labelled_text(html):
    blocks = re.split(
        r"</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(unescape(block).split()) for block in blocks))
    )


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_is_maximum_subarray(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_best_region(scores)]) == max(
        sum(scores[start:end]) for start in bounds for end in bounds
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(learned, layout):
    page = f"<!DOCTYPE html><html><head><title>{generate_text(0, 20)}</title></head><body>{LAYOUTS[layout]}"
    assert (
        extract_page_text(page, PRIOR_WEIGHTS)
        == extract_page_text(page, learned)
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("layout", SPLIT_CONTENT_LAYOUTS)
def test_extracts_all_parts_of_split_articles(learned, layout):
    parts = generate_text(1, 60), generate_text(2, 30)
    assert extract_page_text(
        SPLIT_CONTENT_LAYOUTS[layout].format(*parts), learned
    ) == "\n".join(["Title", *parts])


def test_keeps_article_section_titled_comments_and_embedded_link_list(learned):
    page = f"<article><h1>Title</h1><p>{generate_text(1, 30)}<h2>Comments</h2><p>{generate_text(2, 30)}{LINKS}<p>End.</article>"
    blocks = [
        "Title",
        generate_text(1, 30),
        "Comments",
        generate_text(2, 30),
        *(generate_text(n, 2) for n in range(8)),
        "End.",
    ]
    assert extract_page_text(page, learned) == "\n".join(blocks)


def test_query_returns_article_text(spark, medium_data):
    pages = read_corpus_table(spark, medium_data, "pages").orderBy("page_id").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_labelled_text(page.html),
            len(extract_labelled_text(page.html)),
        )
        for page in pages
    ]
    assert to_sorted_rows(queries.html_extraction(spark, medium_data)) == expected


def test_extracts_held_out_pages_without_semantic_markup(spark, medium_data, learned):
    pages = [
        row.html
        for row in read_corpus_table(spark, medium_data, "pages")
        .filter("page_id % 2 = 1")
        .collect()
    ]
    unlabelled_pages = [
        re.sub(r'(</?)(?:article|nav|footer|div class="ad")>', r"\1div>", html)
        for html in pages
    ]
    actual = [extract_page_text(html, learned) for html in unlabelled_pages]
    expected = [extract_labelled_text(html) for html in pages]
    assert sum(article in text for article, text in zip(expected, actual)) > 0.95 * len(
        pages
    )
    assert sum(map(len, actual)) < 1.05 * sum(map(len, expected))


def test_weights_are_learned_from_labels(spark):
    page = f"<ul>{'<li>x</li>' * 9}</ul><article>{f'<div>{generate_text(1, 3)}</div>' * 9}</article>"
    weights = fit_weights(spark.createDataFrame([(page,)] * 200, "html string"))
    assert weights["li"] < -4 < -0.2 < weights["div"] < 0 < weights[markup.WORD]
    unlabelled_page = page.replace("article>", "section>")
    assert [
        extract_page_text(unlabelled_page, model_weights).count("\n")
        for model_weights in (weights, PRIOR_WEIGHTS)
    ] == [8, 0]


def test_keeps_links_and_short_blocks_at_content_boundaries(learned):
    paragraph = f"<p><a href=/>See</a> {generate_text(1, 20)} <a href=/>this</a></p>"
    text = f"See {generate_text(1, 20)} this"
    article_html = f"<article><header><h1>Title</h1></header><div class=share>x</div><div>{paragraph}</div></article>"
    assert [extract_page_text(page, learned) for page in (paragraph, article_html)] == [
        text,
        f"Title\n{text}",
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        "<div>",
        "</div>",
        "<!--",
        '<a b="',
        "<a b='c' ",
        "&#1",
        "9",
        "<script>",
    ],
)
def test_parses_malformed_markup_in_linear_time(unit):
    assert extract_page_text(
        f"<p>{generate_text(1, 9)}</p>&#{unit * 200_000}", PRIOR_WEIGHTS
    ).startswith(generate_text(1, 9))


@pytest.mark.parametrize("quote", ['"', "'"])
@pytest.mark.parametrize("repeats", [300, 100_000])
def test_excludes_quoted_attribute_values_of_any_length(quote, repeats):
    value = "<b>not the text</b> " * repeats
    page = f"<p>{generate_text(1, 20)} <span data-state={quote}{value}{quote}>{generate_text(2, 20)}</span></p>"
    assert (
        extract_page_text(page, PRIOR_WEIGHTS)
        == f"{generate_text(1, 20)} {generate_text(2, 20)}"
    )


@pytest.mark.parametrize("quote", ['"', "'"])
def test_tag_with_unclosed_quote_ends_at_first_closing_bracket(quote):
    assert extract_page_text(
        f"<p title={quote}open>{generate_text(1, 2000)}</p>", PRIOR_WEIGHTS
    ) == generate_text(1, 2000)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("just  text", "just text"),
        (f"<p>{long_text}", long_text),
    ] * 2
    pages = spark.createDataFrame(
        [(*case, "old") for case in cases], "html string, wanted string, text string"
    )
    pages = with_clashing_columns(pages)
    extracted = extract_main_text(pages, fit_weights(pages))
    assert extracted.columns == pages.columns
    assert [row.text == row.wanted for row in extracted.collect()] == [True] * len(
        cases
    )
    assert (
        to_sorted_rows(extract_main_text(pages.limit(0), fit_weights(pages.limit(0))))
        == []
    )
