"""A lenient HTML parser that produces block-level elements and their text blocks.

Parsing is non-recursive and runs in linear time, even for deeply nested or truncated pages.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Element categories of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)
TABLE_PART_TAGS = frozenset("tbody td th thead tr".split())
PAGE_TAGS = ("", "html", "body")
# Inline elements with these class names are excluded from the surrounding text.
PROMO_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement promo sharing sponsored".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Skip modifier classes such as "has-sidebar" or "tag-cookies", which do not identify the element's purpose.
_NAME_WORD = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+(?![a-z]))"
)
_OVERLONG_NUMBER = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element. ``classes`` holds its class, role and itemprop tokens; ``names`` adds its id tokens."""

    tag: str
    parent: "Element | None"
    names: frozenset[str] = frozenset()
    classes: frozenset[str] = frozenset()

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of text between block boundaries or line breaks, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    muted: bool = False
    in_link: bool = False


class _Attributes(NamedTuple):
    names: frozenset[str] = frozenset()
    classes: frozenset[str] = frozenset()
    hidden: bool = False
    has_target: bool = False


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(token.lower() for token in _NAME_WORD.findall(names) if token)


def _parse_attributes(attributes: str) -> _Attributes:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = _tokenize_names(
        " ".join(
            values[name] for name in ("class", "role", "itemprop") if name in values
        )
    )
    hidden_by_style = "style" in values and _HIDING_STYLE.search(values["style"])
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )
    return _Attributes(
        classes | _tokenize_names(values.get("id", "")),
        classes,
        hidden,
        "href" in values,
    )


class Page:
    """A parsed page with its ``elements`` (parents before children) and visible ``blocks`` in document order."""

    def __init__(self, source: str):
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", self.elements[0])]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        parts = _MARKUP.split(source.removeprefix("\ufeff"))
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._break()

    def totals(self, values: Iterable[tuple[Element, int]]) -> dict[Element, int]:
        """Sum the values over each element's subtree, including the element itself."""
        sums = dict.fromkeys(self.elements, 0)
        for element, value in values:
            sums[element] += value
        for element in self.elements[:0:-1]:
            sums[element.parent] += sums[element]
        return sums

    def _text(self, text: str) -> None:
        if not self._open[-1].muted:
            self._pieces.append(
                html.unescape(
                    _OVERLONG_NUMBER.sub(r"\1", text) if "&#" in text else text
                )
            )
            if self._open[-1].in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _break(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        self._open[-1].element, text, min(self._link_chars, len(text))
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or tag == "head"
            or tag in NON_TEXT_TAGS
            and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._break()
            return
        names, classes, hidden, has_href = (
            _parse_attributes(attributes) if attributes else _Attributes()
        )
        if tag in INLINE_TAGS or tag in NON_TEXT_TAGS:
            in_code = self._depths["pre"] or self._depths["code"]
            hidden = (
                hidden
                or tag in NON_TEXT_TAGS
                or not (in_code or classes.isdisjoint(PROMO_NAMES))
            )
            element = self._open[-1].element
        elif self._depths["svg"] or self._depths["select"]:
            return
        else:
            self._break()
            while self._open[-1].element.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._open[-1].element.tag)
            element = Element(tag, self._open[-1].element, names, classes)
            self.elements.append(element)
        parent = self._open[-1]
        self._open.append(
            _OpenElement(
                tag,
                element,
                hidden or parent.muted,
                has_href if tag == "a" else parent.in_link,
            )
        )
        self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in ("p", "br"):
            self._break()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1].element is not self._open[-2].element:
                self._break()
            self._depths[self._open.pop().tag] -= 1


class TextMetrics:
    """Total and link character counts for each element's subtree, computed from the given blocks."""

    def __init__(self, page: Page, blocks: list[Block]):
        self.chars = page.totals((element, len(text)) for element, text, _ in blocks)
        self.link_chars = page.totals(
            (element, link_chars) for element, _, link_chars in blocks
        )

    def prose(self, element: Element) -> int:
        return self.chars[element] - self.link_chars[element]

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)
