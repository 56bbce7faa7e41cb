"""Parse HTML, including malformed markup, into a flat list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Elements whose content is not rendered as text, void elements, and block-level elements.
_NON_CONTENT_TAGS = (
    "script style title noscript template textarea select iframe object svg".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav
    ol p pre section summary table td th tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are implicitly closed by the next start tag of the same name.
_ITEM_TAGS = frozenset("dd dt li td th".split())

# Enclosing elements that are recorded as a block's region.
REGIONS = ("aside", "footer", "form", "header", "nav")

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<unseen>{"|".join(_NON_CONTENT_TAGS)})(?=[\s>])[^>]*+(?<!/).*?(?:</(?P=unseen)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)


class ElementContext(NamedTuple):
    """Properties that text inherits from its enclosing elements.

    ``depth`` is the number of open block-level elements, and ``region`` is the innermost open
    element listed in ``REGIONS``.
    """

    tag: str = ""
    is_hidden: bool = False
    in_link: bool = False
    is_heading: bool = False
    depth: int = 0
    region: str = ""

    def enter(self, tag: str, attribute_text: str) -> ElementContext:
        attributes = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        style = attributes.get("style", "").replace(" ", "")
        return ElementContext(
            tag,
            self.is_hidden or "hidden" in attributes or "display:none" in style,
            self.in_link or tag == "button" or (tag == "a" and "href" in attributes),
            tag in _HEADING_TAGS or (self.is_heading and tag not in _BLOCK_TAGS),
            self.depth + (tag in _BLOCK_TAGS),
            tag if tag in REGIONS else self.region,
        )


class TextBlock(NamedTuple):
    """A text block. ``shared_depth`` counts block-level ancestors shared with the previous one."""

    text: str
    link_density: float
    place: ElementContext
    shared_depth: int


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Split visible text at block-level tags, decoding entities and collapsing whitespace."""
    blocks = []
    fragments = []
    link_chars = 0
    block_context = None
    shared_depth = 0
    for text, context in _iter_text_runs(html):
        if text is None:
            if block_context:
                block_text = " ".join("".join(fragments).split())
                blocks.append(
                    TextBlock(
                        block_text,
                        min(link_chars / len(block_text), 1),
                        block_context,
                        shared_depth,
                    )
                )
                shared_depth = block_context.depth
            fragments = []
            link_chars = 0
            block_context = None
            shared_depth = min(shared_depth, context.depth)
        elif not context.is_hidden:
            fragments.append(text)
            link_chars += len(text.strip()) if context.in_link else 0
            block_context = (
                block_context if block_context or text.isspace() else context
            )
    return blocks


def _iter_text_runs(html: str) -> Iterator[tuple[str | None, ElementContext]]:
    """Yield ``(text, context)`` for each text run and ``(None, context)`` at block boundaries.

    At a boundary, the context describes the elements that remain open. An end tag also closes any
    unclosed descendants, and unmatched end tags are ignored. A paragraph is implicitly closed when
    another block starts.
    """
    stack = [ElementContext()]
    open_tags = Counter()
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if text := _unescape_html(html[position : match.start()]):
            yield text, stack[-1]
        position = match.end()
        tag = (match["tag"] or "").lower()
        closes_same_tag = match["end"] or (tag in _ITEM_TAGS and stack[-1].tag == tag)
        tag_to_close = tag if closes_same_tag else "p" if tag in _BLOCK_TAGS else None
        remaining = open_tags[tag_to_close] - 1
        while open_tags[tag_to_close] > max(remaining, 0):
            open_tags[stack.pop().tag] -= 1
        if tag in _BLOCK_TAGS or tag == "br":
            yield " " if tag == "br" else None, stack[-1]
        if (
            tag
            and tag not in _VOID_TAGS
            and not match["end"]
            and tag not in _NON_CONTENT_TAGS
        ):
            stack.append(stack[-1].enter(tag, match["attributes"]))
            open_tags[tag] += 1
    if text := _unescape_html(html[position:]):
        yield text, stack[-1]
    yield None, stack[0]


def _unescape_html(text: str) -> str:
    """Decode HTML entities, replacing oversized numeric references with U+FFFD.

    Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
    """
    if "&" not in text:
        return text
    return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
