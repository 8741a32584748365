"""Lenient HTML parser that extracts a page's element tree and the text blocks in each element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories: void, inline, not rendered as text, and implicitly closed by a later start tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!]")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``names`` holds its class, id and role tokens; ``box`` is the block element it belongs to."""

    tag: str
    parent: Element | None
    names: frozenset[str] = frozenset()
    hidden: bool = False
    in_link: bool = False
    box: Element | None = None


@dataclass(slots=True)
class Block:
    """A contiguous run of text between block element boundaries."""

    element: Element
    text: str
    link_chars: int


def parse_outline(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements (pre-order, root first) and the visible text blocks, both in document order."""
    builder = _OutlineBuilder()
    if truncated_tag := _TAG_START_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    # HTMLParser raises on unknown marked sections and oversized numeric character references, which browsers accept.
    builder.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html).replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _OutlineBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = Element("body", None)
        self._owner = self._current.box = self._current
        self.elements, self.blocks = [self._current], []
        self._open = Counter()
        self._texts = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if tag == "a":
            self.handle_endtag("a")
        while is_block and self._is_ended_by(tag):
            self.handle_endtag(self._current.box.tag)
        parent = self._current
        attributes = {name: value or "" for name, value in attrs}
        hidden = parent.hidden or tag in _HIDDEN_TAGS or _is_hidden(attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._current = Element(
            tag, parent, hidden=hidden, in_link=in_link, box=parent.box
        )
        self._open[tag] += 1
        if is_block or tag in _HIDDEN_TAGS:
            self._current.box = self._current
        if is_block and not hidden:
            self.end_block()
            self._current.names = _extract_names(attributes)
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.box is closed and not closed.hidden:
                self.end_block()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._owner = self._current.box
            self._texts.append(data)
            if self._current.in_link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(Block(self._owner, text, self._link_chars))
        self._texts, self._link_chars = [], 0

    def _is_ended_by(self, tag: str) -> bool:
        return self._current.box.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
            self._current.box.tag, ()
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _extract_names(attributes: dict[str, str]) -> frozenset[str]:
    raw_names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return frozenset(map(str.lower, _NAME_PART_PATTERN.findall(raw_names)))
