"""Detect reader comments that have no identifying class or id.

A long thread has more text and commas than the article above it, so it must be removed before content scoring.
Threads are detected by their heading or by their structure: similar sibling containers with different bylines.
"""

import re
from collections import Counter, defaultdict
from itertools import accumulate

from sessionrank.llm.html_tree import HEADING_TAGS, Block, Element, Page

# Comment thread headings in English, German, French and Spanish.
_THREAD_HEADING = re.compile(
    r"(\d+ |readers?'? |user |leave a |add a )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|\d+ (responses?|reply|replies|thoughts?)( (to|on) [\"\u201c\u00ab].*)?|leave a reply",
    re.IGNORECASE,
)
_POSTING_VERB = re.compile(
    r"\b(says|said|wrote|writes|posted|replied|ago|sagt|schrieb|dit|dice)\b",
    re.IGNORECASE,
)
# English month and weekday names, time markers and ordinal suffixes.
_DATE_WORD = re.compile(
    r"\b(jan(uary)?|feb(ruary)?|mar(ch)?|apr(il)?|may|june?|july?|aug(ust)?|sep(t|tember)?|oct(ober)?|(nov|dec)(ember)?"
    r"|(mon|tues|wednes|thurs|fri|satur|sun)day|[ap]m|at|on|updated)\b|(?<=\d)(st|nd|rd|th|[ap]m)\b",
    re.IGNORECASE,
)
_RECORD_TAGS = ("article", "div", "li")
_MAX_BYLINE_CHARS, _MAX_NAME_WORDS = 80, 3
# With fewer records than this, every byline must contain a posting verb for them to count as a thread.
_MIN_RECORDS = 4
# Minimum number of prose characters that must precede a comment.
_MIN_ARTICLE_CHARS = 100


def _are_bylines(lines: list[Block]) -> bool:
    """Check whether the first (or last) lines of similar records look like bylines from multiple authors."""
    if len(lines) < 2 or any(
        len(line.text) > _MAX_BYLINE_CHARS or line.element.tag in ("h2", "h3")
        for line in lines
    ):
        return False
    if all(_POSTING_VERB.search(line.text) for line in lines):
        return True
    names = [
        tuple(re.findall(r"[^\W\d]\w*", _DATE_WORD.sub("", line.text)))
        for line in lines
    ]
    are_names = all(0 < len(name) <= _MAX_NAME_WORDS for name in names)
    return are_names and len(lines) >= _MIN_RECORDS and len(set(names)) > 1


def _block_ranges(page: Page, blocks: list[Block]) -> dict[Element, range]:
    """Map each element that contains blocks to the range of their indices."""
    starts = {}
    counts = Counter(block.element for block in blocks)
    for position, block in enumerate(blocks):
        starts.setdefault(block.element, position)
    for element in page.elements[:0:-1]:
        if element in starts:
            starts[element.parent] = min(
                starts[element], starts.get(element.parent, len(blocks))
            )
            counts[element.parent] += counts[element]
    return {
        element: range(start, start + counts[element])
        for element, start in starts.items()
    }


def remove_comment_threads(page: Page, blocks: list[Block]) -> list[Block]:
    """Drop blocks in comment threads. Bylined entries in the article's own container, as in a diary, are kept."""
    ranges = _block_ranges(page, blocks)
    prose_chars = (
        0 if element.tag in HEADING_TAGS else len(text) - link_chars
        for element, text, link_chars in blocks
    )
    search_start = 1 + sum(
        total < _MIN_ARTICLE_CHARS for total in accumulate(prose_chars)
    )
    ends = [0] * len(blocks)

    def get_enclosing_range(element: Element) -> range:
        while element.parent and len(ranges[element]) == 1:
            element = element.parent
        return ranges[element]

    # A thread with a heading ends at the next sibling heading of the same level, or at the end of its container.
    next_heading = {}
    for position in reversed(range(search_start, len(blocks))):
        element, text, _ = blocks[position]
        if element.tag in HEADING_TAGS:
            if _THREAD_HEADING.fullmatch(text):
                ends[position] = next_heading.get(
                    (element.parent, element.tag), get_enclosing_range(element).stop
                )
            next_heading[element.parent, element.tag] = position

    sibling_groups = defaultdict(list)
    for element, span in ranges.items():
        if element.tag in _RECORD_TAGS and span.start >= search_start and len(span) > 1:
            sibling_groups[element.parent, element.tag, element.classes].append(span)
    headlines = [block for block in blocks[:search_start] if block.element.tag == "h1"]
    article_range = (
        get_enclosing_range((headlines or blocks[:search_start])[-1].element)
        if sibling_groups
        else ()
    )
    for records in sibling_groups.values():
        has_bylines = any(
            _are_bylines([blocks[span[index]] for span in records]) for index in (0, -1)
        )
        if has_bylines and records[0].start not in article_range:
            for span in records:
                ends[span.start] = max(ends[span.start], span.stop)
    return [
        block
        for position, (block, end) in enumerate(zip(blocks, accumulate(ends, max)))
        if position >= end
    ]
