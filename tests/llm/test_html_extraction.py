"""Tests for main text extraction from semantic, non-semantic and malformed HTML."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionrank.llm import queries
from sessionrank.llm.html_extraction import (
    _score_containers,
    extract_main_text,
    main_text,
)
from sessionrank.llm.html_tree import TextMetrics, Page
from tests.comparison import collect_sorted_rows
from tests.llm import corpus

A, B, C = (" ".join(corpus.split_words(corpus.prose(seed, 70))) for seed in "abc")
UNRELATED_TEXT = (
    "Something else, which is long enough to be scored, but is no part of it."
)
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section number {n}</a>" for n in range(9))
    + "</ul>"
)
ARTICLE_HTML = f"<p>{A}</p><p>{B}<p>{C}"
# Synthetic reader comments.
COMMENTS_WITH_BYLINE = "".join(
    f"<div class=c><b>reader{n} wrote:</b><p>{UNRELATED_TEXT * 9}</p></div>"
    for n in range(9)
)
COMMENTS_WITH_AUTHOR_FOOTER = "".join(
    f"<li><p>{UNRELATED_TEXT * 9}</p><a href='/u/{n}'>reader{n}</a>" for n in range(9)
)
COMMENTS_WITH_USERNAME = "".join(
    f"<div><b>reader{n}</b><p>{UNRELATED_TEXT * 9}</p></div>" for n in range(9)
)
FRAGMENTS = "< > / = \" ' <! <!-- p li td tr a b svg script article h1 x & <p> </p> <li> </div>".split()
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE_HTML}</article><aside>{UNRELATED_TEXT}</aside></main>",
    "unmarked": f"<div>{MENU}</div><div><div>{ARTICLE_HTML}</div><div>{UNRELATED_TEXT}</div></div><div>{UNRELATED_TEXT}</div>",
    "table": f"<table><tr><td>{MENU}<td>{A}<br><br>{B}<br>{C}<tr><td>{UNRELATED_TEXT}</table>",
    "split": (
        f"<div class=part><p>{A}</div><div class='ad-slot'>{UNRELATED_TEXT}</div>"
        f"<div class=part><p>{B}<p>{C}</div><div>{UNRELATED_TEXT}</div>"
    ),
    "comments": f"<div id=story>{ARTICLE_HTML}</div><div id=readerComments>"
    + f"<article><p>{UNRELATED_TEXT * 9}</article>" * 9,
    "signed comments": f"<div>{ARTICLE_HTML}</div><div>{COMMENTS_WITH_BYLINE}</div>",
    "comments as siblings": f"<div><div>{ARTICLE_HTML}</div>{COMMENTS_WITH_BYLINE}</div>",
    "comments signed below": f"<div>{ARTICLE_HTML}</div><ol>{COMMENTS_WITH_AUTHOR_FOOTER}</ol>",
    "announced comments": f"<div>{ARTICLE_HTML}</div><div><div><h3>12 Comments</h3></div>"
    + f"<p>{UNRELATED_TEXT * 9}" * 12,
    "comments in the article": f"<article>{ARTICLE_HTML}<h2>Kommentare (2)</h2><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</article>",
    "unmarked comments": f"<div>{ARTICLE_HTML}</div><div>{COMMENTS_WITH_USERNAME}</div>",
    "unmarked comments as siblings": f"<div>{ARTICLE_HTML}</div>{COMMENTS_WITH_USERNAME}",
    "endless comments": f"<div>{ARTICLE_HTML}</div><div id=comments>"
    + f"<p>{UNRELATED_TEXT * 9}" * 300,
    "wrapper named after its sidebar": f"<div class=layout-sidebar-right><article>{ARTICLE_HTML}</article></div><p>{UNRELATED_TEXT}",
    "form around the page": f"<form><div>{MENU}</div><div id=content>{ARTICLE_HTML}</div></form><div>{UNRELATED_TEXT}</div>",
    "misnamed article": f"<div>{MENU}</div><div class=social-column>{ARTICLE_HTML}</div>",
    "boxes in the article": (
        f"<article><p>{A}<div class=ad>{UNRELATED_TEXT * 2}</div><p>{B}<p class=share>Tell a friend<p>{C}"
        f"<section id=related><h2>More</h2>{MENU}</section><section id=comments><p>{UNRELATED_TEXT * 2}</section></article>"
    ),
    "anchored": f"<a name=top><div>{ARTICLE_HTML}</div>",
    "inside": (
        f"<article><p>{A}</p><form><p>{UNRELATED_TEXT}</form><ul><li>{B}</ul><div>More:{MENU}</div><p hidden>x<p>{C}</article>"
    ),
    "wrapped": f"<body class='has-sidebar'><form><div class='sidebar-layout'><main>{ARTICLE_HTML}</main></div></form>",
    "divs": f"<div><div>{A}</div><div>{B}</div><div>{C}</div></div><div class='cookie-notice'>{UNRELATED_TEXT * 30}</div>",
    "deep": "<div>" * 20_000 + f"<p>{A}<p>{B}<p>{C}" + "</span>" * 20_000,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"{A} {B} {C}"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("just\n text, 1 < 2", "just text, 1 < 2"),
        (
            "<p>un<b>broken</b> &lt;b&gt; &amp;amp; caf&eacute; &#x1F600;&#0065;<br>next",
            "unbroken <b> &amp; café 😀A next",
        ),
        (
            "<p title='a > b'>one<!-- <p>no --><script>x='</p>'</script> two<svg><path/><text>no</text></svg>",
            "one two",
        ),
        ("<p>cut off in a ta<a href='htt", "cut off in a ta"),
        (
            "<article><header><h1>Head</h1><p>By someone</header><p>See <a href=x>this long link</a></article>",
            "Head See this long link",
        ),
        (f"<title>Only</title><nav>{MENU}</nav><footer>{UNRELATED_TEXT}</footer>", ""),
        (MENU, ""),
        (f"{MENU}<div class=cookie-notice>{UNRELATED_TEXT * 2}</div>", ""),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<a " * 50_000, ""),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(source, expected):
    assert main_text(source) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<article><p>One<div><section>{}</section></div><h2>Two</h2><ul><li>Three</ul></article>",
        "<div><h1>One</h1><div>{}</div><h2>Two</h2><table><tr><td>Three</table></div>",
        "<div class=post><header><h1>One</h1><p>By someone</header>{}<h2>Two</h2><p>Three</div>",
    ],
)
def test_keeps_short_siblings_when_child_outscores_parent(layout):
    page = f"<div>{MENU}</div>{layout.format(ARTICLE_HTML * 20)}<div>{UNRELATED_TEXT}</div>"
    assert main_text(page) == " ".join(["One", *[A, B, C] * 20, "Two", "Three"])


def test_keeps_subheadings_between_sections_and_timestamped_entries():
    assert (
        main_text(
            f"<div class=part><p>{A}</div><h2>Next</h2><div class=part><p>{B}</div>"
        )
        == f"{A} Next {B}"
    )
    timestamped_html = f"<div><h1>Log</h1><p>{A}<div><div><b>9:30</b><p>{B}</div><div><b>9:45</b><p>{C}</div></div></div>"
    assert main_text(timestamped_html) == f"Log {A} 9:30 {B} 9:45 {C}"


@pytest.mark.parametrize(
    "article",
    [
        f"<div class=layout-sidebar-right><article><h2>Head</h2>{ARTICLE_HTML}</article></div>",
        f"<form><div id=content><h2>Head</h2>{ARTICLE_HTML}</div></form>",
        f"<h1>Head</h1><article class='post comments-open'>{ARTICLE_HTML}</article>",
        f"<article>{ARTICLE_HTML}<section id=discussion><p>{B}</section><section id=social-impact><p>Small.</section></article>",
        f"<article>{ARTICLE_HTML}<div id=social-impact><h2>Social impact</h2><p>{B}</div></article>",
        f"<div><section id=method>{ARTICLE_HTML}</section><section id=discussion><p>{B}</section></div>",
        f"<article>{ARTICLE_HTML}<h2 id=side-effects>Risks</h2><table><tr class=header><th>Dose<tr><td>2</table></article>",
        f"<article>{ARTICLE_HTML}<h2><span id=Social_side>Aside</span></h2><p>{B}</article>",
        f"<div><div>{ARTICLE_HTML}</div>"
        + f"<section>{ARTICLE_HTML}<p><a href=/s>Source</a></section>" * 2
        + "</div>",
        f"<div><div>{ARTICLE_HTML}</div>"
        + f"<div>{ARTICLE_HTML}<p><a href=/s>Source</a></div>" * 5
        + "</div>",
        f"<div><div>{ARTICLE_HTML}</div>"
        + "".join(f"<div><p>March {n}, 2024{ARTICLE_HTML}</div>" for n in range(1, 6))
        + "</div>",
        f"<article>{ARTICLE_HTML}<h2>3 thoughts on the budget</h2>{ARTICLE_HTML}</article>",
    ],
    ids=range(12),
)
def test_keeps_article_content_that_resembles_boilerplate(article):
    page = f"<div>{MENU}</div>{article}<div class=footer>{UNRELATED_TEXT}</div>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", article).split())


@pytest.mark.parametrize("seed", range(20))
def test_container_scores_match_recursive_reference_on_random_tree(seed):
    rng, expected = random.Random(seed), []

    def build_container(depth: int) -> tuple[str, list[tuple]]:
        """Return a random div's markup and its paragraphs with their relative depths, recording its expected score."""
        index, markup, paragraphs = len(expected), "", []
        expected.append(0)
        for _ in range(rng.randint(1, 3)):
            if depth and rng.random() < 0.7:
                child_markup, child_paragraphs = build_container(depth - 1)
                markup, paragraphs = markup + child_markup, paragraphs + [
                    (level + 1, *rest) for level, *rest in child_paragraphs
                ]
            else:
                plain_text = "word, " * rng.randrange(9) + "x" * rng.randint(1, 200)
                link_text = "y" * rng.choice([0, 0, 50])
                markup += f"<p>{plain_text}<a href=/>{link_text}</a></p>"
                paragraphs.append((0, plain_text + link_text, len(link_text)))
        paragraph_scores = [
            (level, min(len(text) / 25, 1) + len(text) / 100 + text.count(","))
            for level, text, _ in paragraphs
        ]
        weighted_score = sum(
            score / [1, 2, 6, 9, 12][level]
            for level, score in paragraph_scores
            if level < 5
        )
        expected[index] = weighted_score * (
            1
            - sum(para[2] for para in paragraphs)
            / sum(len(para[1]) for para in paragraphs)
        )
        return f"<div>{markup}</div>", paragraphs

    page = Page(build_container(7)[0])
    scores = _score_containers(page, page.blocks, TextMetrics(page, page.blocks), {})
    assert [
        scores.get(element, 0) for element in page.elements if element.tag == "div"
    ] == pytest.approx(expected)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_page_texts_returns_article_for_every_page(spark, small_dir):
    def extract_article_text(source: str) -> str:
        body = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split())

    pages = corpus.read_rows(small_dir, "pages", "page_id", "url", "html")
    expected = sorted(
        (page_id, url, extract_article_text(source), len(extract_article_text(source)))
        for page_id, url, source in pages
    )
    assert collect_sorted_rows(queries.page_texts(spark, small_dir)) == expected


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        (None, None, "<p>😀"),
        (1, "u", None),
        (2, "u", ""),
        (3, "v", f"<p>{A}" * 4000),
        (1, "u", None),
    ]
    schema = "page_id long, url string, html string, text string, n_chars string"
    pages = spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)
    texts = ["😀", "", "", " ".join([A] * 4000), ""]
    expected = Counter(
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    )
    assert Counter(map(tuple, extract_main_text(pages).collect())) == expected
    assert extract_main_text(pages.limit(0)).collect() == []
