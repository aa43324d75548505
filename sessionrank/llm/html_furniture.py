"""Boilerplate detection based on tags and on class, id and role names.

Names are unreliable: a wrapper may be named after the sidebar it contains, or an article section may be named
``discussion``. A matching name therefore only lowers an element's score at first. Once the article is located,
candidates that enclose it are kept, those inside it are removed only if they also look like boilerplate, and
the rest are removed.
"""

from sessionrank.llm.html_tree import (
    HEADING_TAGS,
    PAGE_TAGS,
    PARAGRAPH_TAGS,
    TABLE_PART_TAGS,
    Block,
    Element,
    TextMetrics,
    Page,
)

_LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
# Class, id and role tokens that indicate articles, non-content regardless of structure (ads and comments),
# and other boilerplate.
_STORY_NAMES = frozenset("article entry post story".split())
_ARTICLE_NAMES = _STORY_NAMES | frozenset("body content main text".split())
_NON_CONTENT_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement comment comments disqus sponsored".split()
)
_BOILERPLATE_NAMES = _NON_CONTENT_NAMES | frozenset(
    "advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright "
    "dialog discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promotion related replies reply share sharing side sidebar signup "
    "social sponsor subscribe toolbar topbar widget".split()
)
_BOILERPLATE_EXEMPT_TAGS = HEADING_TAGS | TABLE_PART_TAGS | {"main", *PAGE_TAGS}

_BOILERPLATE_PENALTY = 0.1
_MIN_PARAGRAPH_CHARS = 80
_MAX_LINK_DENSITY = 0.25


def has_article_hint(element: Element) -> bool:
    """Return whether an element's tag or names suggest main content, excluding page-level elements."""
    has_hint = element.tag in ("article", "main") or not element.names.isdisjoint(
        _ARTICLE_NAMES
    )
    return has_hint and element.tag not in PAGE_TAGS


def remove_landmarks(page: Page) -> list[Block]:
    """Drop navigation, aside, header and footer blocks, keeping an article header's headings and lead paragraphs."""
    main_counts = page.totals(
        (element, 1) for element in page.elements if element.tag == "main"
    )
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    for element in page.elements:
        tag, parent = element.tag, element.parent
        is_header = tag == "header" or tag == "div" and "header" in element.classes
        if parent in boilerplate:
            boilerplate.add(element)
        elif parent in in_article_header or parent in in_article and is_header:
            in_article_header.add(element)
        elif tag in _LANDMARK_TAGS and not main_counts[element]:
            boilerplate.add(element)
        is_story = tag not in PAGE_TAGS and not element.names.isdisjoint(_STORY_NAMES)
        if tag in ("article", "main") or is_story or parent in in_article:
            in_article.add(element)
    excluded = boilerplate | {
        element for element in in_article_header if element.tag not in HEADING_TAGS
    }
    return [
        block
        for block in page.blocks
        if block.element not in excluded or _is_lead_paragraph(block, in_article_header)
    ]


def _is_paragraph(block: Block) -> bool:
    return (
        len(block.text) - block.link_chars >= _MIN_PARAGRAPH_CHARS
        and block.element.tag not in HEADING_TAGS
    )


def _is_lead_paragraph(block: Block, in_article_header: set[Element]) -> bool:
    return (
        block.element in in_article_header
        and block.element.tag == "p"
        and _is_paragraph(block)
    )


class BoilerplateCandidates:
    """Potential boilerplate: ``elements`` that contain text and are forms or have a boilerplate name."""

    def __init__(self, page: Page, blocks: list[Block]):
        self.page = page
        self.blocks = blocks
        self.measures = TextMetrics(page, blocks)
        flagged = (
            elem
            for elem in page.elements
            if elem.tag == "form" or not elem.names.isdisjoint(_BOILERPLATE_NAMES)
        )
        self.elements = {
            elem
            for elem in flagged
            if self.measures.chars[elem] and elem.tag not in _BOILERPLATE_EXEMPT_TAGS
        }
        if self.elements:
            self._paragraphs = page.totals(
                (block.element, 1) for block in blocks if _is_paragraph(block)
            )
            self._headings = page.totals(
                (block.element, 1)
                for block in blocks
                if block.element.tag in HEADING_TAGS
            )
            self._forms = page.totals(
                (elem, 1) for elem in page.elements if elem.tag == "form"
            )
            self._claims = page.totals(
                (elem, elem.tag == "h1" or has_article_hint(elem))
                for elem in page.elements
            )

    def weights(self) -> dict[Element, float]:
        """Return the score multiplier for each element.

        A candidate is weighted by 0.1, capped so that it never counts for more than a tenth of the rest of the page.
        If it may wrap the article (it contains a headline or similar hint and no other prose precedes it), its
        weight is at least its fraction of the page's non-link text.
        """
        page_chars = self.measures.prose(self.page.elements[0])
        weights = {None: 1.0}
        flagged = set(self.elements)
        for element in self.page.elements:
            if element.parent in flagged:
                flagged.add(element)
        paragraphs = (block.element for block in self.blocks if _is_paragraph(block))
        first_prose = next(
            (element for element in paragraphs if element not in flagged), None
        )
        before_prose = True
        for element in self.page.elements:
            weights[element], before_prose = (
                weights[element.parent],
                before_prose and element is not first_prose,
            )
            if element in self.elements:
                element_chars = max(self.measures.prose(element), 1)
                weight = _BOILERPLATE_PENALTY * min(
                    1, max(page_chars - element_chars, 1) / element_chars
                )
                may_wrap = before_prose and (
                    self._claims[element]
                    or first_prose is None
                    and self._paragraphs[element] > 1
                )
                weights[element] *= (
                    max(weight, element_chars / max(page_chars, 1))
                    if may_wrap
                    else weight
                )
        return weights

    def acquit_around(self, best: Element, article: Element) -> list[Block]:
        """Return the non-boilerplate blocks, given the best container and its enclosing article."""
        ancestors = set(best.lineage()) if self._could_be_article(best) else set()
        section_parents = {
            element.parent for element in ancestors if element.tag == "section"
        }
        in_article, boilerplate = {article}, set()
        for element in self.page.elements:
            if (
                element.parent in in_article
                or element.parent in section_parents
                and element.tag == "section"
            ):
                in_article.add(element)
            if element.parent in boilerplate:
                boilerplate.add(element)
            elif element in self.elements and element not in ancestors:
                if not (
                    element in in_article and self._reads_as_prose(element, article)
                ):
                    boilerplate.add(element)
        return [block for block in self.blocks if block.element not in boilerplate]

    def _could_be_article(self, element: Element) -> bool:
        """Return whether the container is a plausible article rather than a notice on an article-less page."""
        has_text_tags = any(
            block.element.tag in PARAGRAPH_TAGS and _is_paragraph(block)
            for block in self.blocks
        )
        return (
            has_text_tags
            or self._paragraphs[element] > 1
            or bool(self._claims[element] or self._headings[element])
        )

    def _reads_as_prose(self, element: Element, article: Element) -> bool:
        """Return whether a candidate inside the article is structured like article content."""
        is_non_content = (
            element.names <= _NON_CONTENT_NAMES
            or not element.classes.isdisjoint(_NON_CONTENT_NAMES)
        )
        if (
            is_non_content
            or self._forms[element]
            or self.measures.link_density(element) >= _MAX_LINK_DENSITY
        ):
            return False
        if element.tag == "section" or element.tag in PARAGRAPH_TAGS:
            return (
                element.classes.isdisjoint(_BOILERPLATE_NAMES)
                or self._paragraphs[element] > 0
            )
        return article.tag not in PAGE_TAGS and self._paragraphs[element] > (
            self._headings[element] == 0
        )
