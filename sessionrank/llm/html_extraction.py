"""Main text extraction from web pages by scoring DOM elements.

Text blocks are scored by length and comma count, and their scores propagate to their ancestors. Each
element's total is discounted by its link density. The highest-scoring container is selected, along with
siblings that look like article content. Class names initially affect only the scores: an element is
removed based on its name only after the article has been located elsewhere.
"""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from sessionrank.llm.html_comments import remove_comment_threads
from sessionrank.llm.html_furniture import (
    BoilerplateCandidates,
    has_article_hint,
    remove_landmarks,
)
from sessionrank.llm.html_tree import (
    PAGE_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    TextMetrics,
    Page,
)
from sessionrank.llm.texts import map_texts, text_or_empty

# Lists, figures and tables are parts of an article, so scores propagate through them without decay.
_GROUPING_TAGS = frozenset("dl figure ol table tbody thead tr ul".split())
_COMMAS = ",\u060c\u3001\uff0c"

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_MIN_SCORE, _SIBLING_SHARE = 10, 0.2
_MAX_LINK_DENSITY = 0.5


def _score_containers(
    page: Page,
    blocks: list[Block],
    metrics: TextMetrics,
    weights: Mapping[Element, float],
) -> dict[Element, float]:
    """Score each container, scaling every element's own contribution by its weight (default 1)."""
    nearest_container = {None: None}
    for element in page.elements:
        is_content_tag = element.tag in PARAGRAPH_TAGS or element.tag in _GROUPING_TAGS
        nearest_container[element] = (
            nearest_container[element.parent] if is_content_tag else element
        )
    raw_scores, headline_containers = Counter(), set()
    for element, text, _ in blocks:
        score = weights.get(element, 1) * (
            min(len(text) / 25, 1) + len(text) / 100 + sum(map(text.count, _COMMAS))
        )
        ancestor = nearest_container[element]
        if element.tag == "h1" and metrics.prose(ancestor) >= 2 * len(text):
            headline_containers.add(ancestor)
        for ancestor_weight in _ANCESTOR_WEIGHTS:
            if ancestor is None:
                break
            raw_scores[ancestor] += ancestor_weight * score
            ancestor = nearest_container[ancestor.parent]

    def get_bonus(element: Element) -> float:
        is_eligible = (
            has_article_hint(element)
            or element in headline_containers
            and element.tag not in PAGE_TAGS
        )
        return _ARTICLE_BONUS * weights.get(element, 1) if is_eligible else 0

    return {
        elem: (total + get_bonus(elem)) * (1 - metrics.link_density(elem))
        for elem, total in raw_scores.items()
    }


def _select_best_container(scores: dict[Element, float]) -> tuple[Element, Element]:
    """Return the best container and its enclosing ``<article>``, which defaults to the container itself."""
    best = max(scores, key=scores.get)
    if best.tag in PAGE_TAGS:
        # Page-level elements accumulate scores from the whole page, so prefer a named element with a close score.
        candidates = [
            elem
            for elem in scores
            if elem.names and elem is not best and 2 * scores[elem] >= scores[best]
        ]
        best = max(candidates, key=scores.get, default=best)
    return best, next(
        (element for element in best.lineage() if element.tag == "article"), best
    )


def _select_best_with_siblings(
    page: Page, scores: dict[Element, float], metrics: TextMetrics
) -> set[Element]:
    top_container, best = _select_best_container(scores)
    min_score = max(_SIBLING_MIN_SCORE, _SIBLING_SHARE * scores[top_container])
    while best.parent and metrics.chars[best.parent] == metrics.chars[best]:
        best = best.parent
    has_signature = best.classes or best.tag == "section"

    def should_include(sibling: Element) -> bool:
        same_signature = (sibling.tag, sibling.classes) == (
            best.tag,
            best.classes,
        ) and has_signature
        is_prose = sibling.tag in PARAGRAPH_TAGS and metrics.chars[sibling] > 80
        is_content = (
            same_signature or is_prose or sibling.tag == "h1"
        ) and metrics.link_density(sibling) < 0.25
        return bool(is_content) or scores.get(sibling, 0) >= min_score

    siblings = [element for element in page.elements if element.parent is best.parent]
    selected_indices = [
        i
        for i, sibling in enumerate(siblings)
        if sibling is best or should_include(sibling)
    ]
    # Subheadings, lists and short paragraphs score low, but are kept between selected siblings or after a headline.
    has_headline = (
        any(siblings[i].tag == "h1" for i in selected_indices)
        and best.parent.tag not in PAGE_TAGS
    )
    sibling_range = siblings[
        selected_indices[0] : None if has_headline else selected_indices[-1]
    ]
    text_elements = [
        elem
        for elem in sibling_range
        if elem.tag in PARAGRAPH_TAGS or elem.tag in _GROUPING_TAGS
    ]
    extra_elements = {
        elem
        for elem in text_elements
        if metrics.link_density(elem) <= _MAX_LINK_DENSITY
    }
    return extra_elements | {siblings[i] for i in selected_indices}


def main_text(source: str) -> str:
    """Return a page's article text, including the headline, with blocks joined by single spaces."""
    page = Page(source)
    blocks = remove_comment_threads(page, remove_landmarks(page))
    candidates = BoilerplateCandidates(page, blocks)
    if candidates.elements:
        blocks = candidates.acquit_around(
            *_select_best_container(
                _score_containers(
                    page, blocks, candidates.measures, candidates.weights()
                )
            )
        )
    if not blocks:
        return ""
    metrics = TextMetrics(page, blocks)
    roots = _select_best_with_siblings(
        page, _score_containers(page, blocks, metrics, {}), metrics
    )
    included = set()
    for element in page.elements:
        if element in roots:
            is_content = metrics.prose(element) > 0
        else:
            is_text = element.tag in PARAGRAPH_TAGS or element.tag in ("tr", "td", "th")
            is_content = element.parent in included and (
                is_text or metrics.link_density(element) <= _MAX_LINK_DENSITY
            )
        if (
            is_content
            or element.parent in included
            and metrics.chars[element] == metrics.chars[element.parent]
        ):
            included.add(element)
    return " ".join(block.text for block in blocks if block.element in included)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` per row, parsing the full ``html`` without a shuffle.

    Character references are decoded and whitespace is collapsed. Null, empty and article-less pages yield an
    empty string; malformed or truncated markup is parsed on a best-effort basis. Score ties go to the first
    container. Null ids, null URLs and duplicate rows are preserved. Other columns are not read, and empty input
    returns no rows. Each page is held fully in memory regardless of size, with one small object per tag.
    """
    html_df = pages_df.select("page_id", "url", text_or_empty("html"))
    extracted_df = map_texts(
        html_df,
        "html",
        lambda batch: [[*map(main_text, batch.to_pylist())]],
        "text string",
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
