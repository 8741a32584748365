"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score is propagated to its nearest ancestors. A
container's score is discounted by its link density. The highest-scoring container is kept, along with any siblings
that appear to continue the same article. Pages are processed independently, so no shuffle is needed.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyfolio.llm.html_tree import Block, Element, parse_outline

# Tags and class, id or role tokens that identify boilerplate and main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_COMMENT_NAMES = frozenset(["comment", "comments"])
_CONTENT_TAGS = frozenset(["article", "main"])
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dt figcaption li p pre".split()
)
_TABLE_CELL_TAGS = frozenset("td th tr".split())
_BODY_TEXT_TAGS = _PARAGRAPH_TAGS | frozenset("dl figure ol table ul".split())

_CHARS_PER_POINT = 100
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_CONTENT_FACTOR = 2
_SIBLING_SCORE_RATIO = 0.2
_MAX_SIBLING_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Character references are decoded, and whitespace between words and blocks is collapsed to one space. Null HTML
    and boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis, with no
    length or depth limit. Score ties go to the first container, and duplicate rows are preserved.
    """
    return pages.select("page_id", "url", main_text_column(col("html")).alias("text"))


def main_text_column(html: Column) -> Column:
    """Extract the main text from an HTML column."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_main_text(page.as_py() or "") for page in pages], pa.string()
        )

    return extract(html)


def parse_main_text(html: str) -> str:
    elements, blocks = parse_outline(html)
    boilerplate = _find_boilerplate(elements)
    blocks = [
        block
        for block in blocks
        if block.element not in boilerplate or _is_headline(block.element, boilerplate)
    ]
    scores = _TreeScores(elements, blocks)
    content_roots = scores.best_with_siblings()
    content_elements = _with_descendants(elements, content_roots)
    content_elements -= _with_descendants(
        elements, set(filter(scores.is_menu, content_elements - content_roots))
    )
    return " ".join(block.text for block in blocks if block.element in content_elements)


class _TreeScores:
    def __init__(self, elements: list[Element], blocks: list[Block]):
        self._elements = elements
        self._points = Counter()
        self._chars = Counter()
        self._link_chars = Counter()
        for block in blocks:
            self._chars[block.element] += len(block.text)
            self._link_chars[block.element] += block.link_chars
            points = 1 + block.text.count(",") + len(block.text) / _CHARS_PER_POINT
            container = (
                _get_parent_block(block.element)
                if block.element.tag in _PARAGRAPH_TAGS
                else block.element
            )
            for weight in _ANCESTOR_WEIGHTS:
                if container:
                    self._points[container] += points * weight
                    container = _get_parent_block(container)
        for element in reversed(elements[1:]):
            self._chars[_get_parent_block(element)] += self._chars[element]
            self._link_chars[_get_parent_block(element)] += self._link_chars[element]

    def link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def is_menu(self, element: Element) -> bool:
        return (
            element.tag not in _PARAGRAPH_TAGS | _TABLE_CELL_TAGS
            and self.link_density(element) >= _MENU_LINK_DENSITY
        )

    def score(self, element: Element) -> float:
        factor = _CONTENT_FACTOR if _is_content(element) else 1
        return factor * self._points[element] * (1 - self.link_density(element))

    def best_with_siblings(self) -> set[Element]:
        best = max(
            (element for element in self._elements if element in self._points),
            key=self.score,
            default=None,
        )
        if best is None or self.score(best) <= 0:
            return set()
        min_score = _SIBLING_SCORE_RATIO * self.score(best)
        best = self._widened(best)
        siblings = (
            element
            for element in self._elements[1:]
            if _get_parent_block(element) is _get_parent_block(best)
        )
        return {
            best,
            *(
                element
                for element in siblings
                if self._continues(best, element, min_score)
            ),
        }

    def _widened(self, best: Element) -> Element:
        """Return the article enclosing ``best``, falling back to the outermost wrapper with no text of its own."""
        article = best
        while article and article.tag != "article":
            article = _get_parent_block(article)
        if article:
            return article
        while (parent := _get_parent_block(best)) and (
            best.tag in _BODY_TEXT_TAGS or self._chars[parent] == self._chars[best]
        ):
            best = parent
        return best

    def _continues(self, best: Element, sibling: Element, min_score: float) -> bool:
        if self.link_density(sibling) > _MAX_SIBLING_LINK_DENSITY:
            return False
        if best.tag in _CONTENT_TAGS:
            return sibling.tag == "h1" or (
                sibling.tag == best.tag and self.score(sibling) >= min_score
            )
        return (
            sibling.tag in _BODY_TEXT_TAGS
            or _is_header(sibling)
            or self.score(sibling) >= min_score
        )


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Find boilerplate such as menus, ads and comments. Main content wrappers are exempt regardless of their names."""
    flagged = {
        element
        for element in elements
        if element.tag in _BOILERPLATE_TAGS or element.names & _BOILERPLATE_NAMES
    }
    boilerplate = _with_descendants(elements, flagged)
    definite_boilerplate = _with_descendants(
        elements, set(filter(_is_never_a_wrapper, flagged))
    )
    content_elements = [
        element
        for element in elements
        if _is_content(element) and element not in definite_boilerplate
    ]
    if not content_elements or not boilerplate.issuperset(content_elements):
        return boilerplate
    wrapper = min(
        content_elements, key=lambda element: element.tag not in _CONTENT_TAGS
    )
    while wrapper:
        flagged.discard(wrapper)
        wrapper = _get_parent_block(wrapper)
    return _with_descendants(elements, flagged)


def _is_content(element: Element) -> bool:
    has_content_name = (
        element.names & _CONTENT_NAMES and not element.names & _BOILERPLATE_NAMES
    )
    return element.tag in _CONTENT_TAGS or bool(has_content_name)


def _is_never_a_wrapper(element: Element) -> bool:
    return (element.tag in _BOILERPLATE_TAGS and element.tag != "form") or bool(
        element.names & _COMMENT_NAMES
    )


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.names


def _is_headline(element: Element, boilerplate: set[Element]) -> bool:
    """Return whether this is a heading in an article's own header, the only part of that header kept as main text."""
    header = _get_parent_block(element)
    if element.tag not in _HEADING_TAGS or not _is_header(header):
        return False
    return (
        _is_content(_get_parent_block(header))
        and _get_parent_block(header) not in boilerplate
    )


def _with_descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if _get_parent_block(element) in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _get_parent_block(element: Element) -> Element | None:
    """Return the nearest block-level ancestor."""
    return element.parent and element.parent.box
