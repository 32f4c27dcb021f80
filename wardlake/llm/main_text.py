"""Extract a page's main text by mapping it onto the site's style tree and pruning low-importance subtrees.

Site statistics cannot identify boilerplate on single-page sites, or boilerplate that differs on every page, such as
reader comments. Subtrees explicitly marked up as boilerplate, and link lists, are therefore always excluded.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from wardlake.llm.html_blocks import FLOW_TAGS, Block, Dom, Element

KEEP_RATIO = 0.75
"""A subtree is kept if its root or any descendant reaches this fraction of the article's importance."""

MIN_IMPORTANCE = 0.2
"""Minimum importance for a page's best subtree to count as an article, unless it is marked up as one."""

ATTENUATION = 0.9
"""Decay factor per distinct style of a node: its presentation entropy is weighted by `1 - ATTENUATION**styles`."""

MENU_LINK_DENSITY = 0.6
MIN_MENU_LINKS = 2
ARTICLE_BONUS = 3

# Tags, and common id, class and role keywords, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer footer masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
_CONTENT_TAGS = ("article", "main")


class NodeImportance(NamedTuple):
    """Statistics for one node across a site's pages. Entropies range from 0 (constant) to 1 (always different)."""

    styles: int
    presentation: float
    content: float
    novel_bytes: float


def _sum_by_subtree(dom: Dom, values: Mapping[Element, int]) -> dict[Element, int]:
    """Sum per-element values over each element's subtree."""
    totals = dict.fromkeys(dom.elements, 0) | values
    for element in dom.elements[:0:-1]:
        totals[element.parent] += totals[element]
    return totals


def _text_size_by_element(blocks: list[Block]) -> dict[Element, int]:
    sizes = {}
    for block in blocks:
        sizes[block.element] = sizes.get(block.element, 0) + len(block.text)
    return sizes


def _find_link_lists(dom: Dom) -> set[Element]:
    """Return the elements with high link density, ignoring the text of nested link lists."""
    text_sizes, link_sizes, link_counts = (
        dict.fromkeys(dom.elements, 0) for _ in range(3)
    )
    for block in dom.blocks:
        text_sizes[block.element] += len(block.text)
        link_sizes[block.element] += block.linked
    link_lists = set()
    for element in dom.elements[:0:-1]:
        link_counts[element] += element.links
        is_link_list = (
            link_counts[element] >= MIN_MENU_LINKS
            and link_sizes[element] > MENU_LINK_DENSITY * text_sizes[element]
        )
        if element.tag in ("p", "h1", *_CONTENT_TAGS):
            text_sizes[element.parent] += text_sizes[element]
        elif is_link_list:
            link_lists.add(element)
        else:
            for totals in (text_sizes, link_sizes, link_counts):
                totals[element.parent] += totals[element]
    return link_lists


def _find_explicit_boilerplate(dom: Dom) -> set[Element]:
    """Return boilerplate elements and their descendants. Main content wrappers are never flagged by tag or name."""
    sizes = _sum_by_subtree(dom, _text_size_by_element(dom.blocks))
    main_counts, h1_counts = (
        _sum_by_subtree(dom, {el: 1 for el in dom.elements if el.tag == tag})
        for tag in ("main", "h1")
    )
    boilerplate = _find_link_lists(dom)
    in_content = set()
    for element in dom.elements[1:]:
        if element.tag in _CONTENT_TAGS or element.parent in in_content:
            in_content.add(element)
        is_page_header = (
            "header" in (element.tag, *element.names) and element not in in_content
        )
        is_flagged = (
            is_page_header
            or element.tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_KEYWORDS.isdisjoint(element.names)
        )
        wraps_page = (
            main_counts[element]
            or h1_counts[element]
            and 2 * sizes[element] > sizes[dom.elements[0]]
        )
        if element.parent in boilerplate or is_flagged and not wraps_page:
            boilerplate.add(element)
    return boilerplate


class _ScoredPage:
    """A page with explicit boilerplate removed and a composite `importance` score for each subtree that has text."""

    def __init__(self, dom: Dom, site_stats: Mapping[int, NodeImportance]):
        boilerplate = _find_explicit_boilerplate(dom)
        self.dom = dom
        self.blocks = [
            block for block in dom.blocks if block.element not in boilerplate
        ]
        self.importance: dict[Element, float] = {}
        self.peak: dict[Element, float] = defaultdict(float)
        self._site, self._own = site_stats, _text_size_by_element(self.blocks)
        sizes = _sum_by_subtree(dom, self._own)
        weighted_sums = defaultdict(float)
        for element in filter(sizes.get, reversed(dom.elements)):
            stats = self._known(element)
            content = (
                weighted_sums[element] + stats.content * self._own.get(element, 0)
            ) / sizes[element]
            presentation = (1 - ATTENUATION**stats.styles) * stats.presentation
            self.importance[element] = 1 - (1 - content) * (1 - presentation)
            self.peak[element] = max(self.peak[element], self.importance[element])
            self.peak[element.parent] = max(
                self.peak[element.parent], self.peak[element]
            )
            weighted_sums[element.parent] += self.importance[element] * sizes[element]

    def _known(self, element: Element) -> NodeImportance:
        """Return an element's site statistics, treating nodes missing from the layout as unique to this page."""
        return self._site.get(element.node) or NodeImportance(
            1, 0.0, 1.0, self._own.get(element, 0)
        )

    def under(self, *roots: Element) -> set[Element]:
        subtree = set(roots)
        for element in self.dom.elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree

    def body(self) -> Element:
        """Return the container whose own paragraphs contribute the most novel text across the site's pages."""
        containers = {}
        for element in self.dom.elements:
            is_paragraph = (
                element.tag in FLOW_TAGS
                or not element.children
                and element.tag not in _CONTENT_TAGS
            )
            containers[element] = (
                containers[element.parent]
                if is_paragraph and element.parent
                else element
            )
        novel_bytes = defaultdict(dict)
        for element in self._own:
            dedup_key = element.node if element.node in self._site else element
            novel_bytes[containers[element]][dedup_key] = self._known(
                element
            ).novel_bytes

        articles = [el for el in self.importance if el.tag == "article"]
        h1_counts = _sum_by_subtree(
            self.dom, Counter(el for el in self._own if el.tag == "h1")
        )
        in_titled_article = self.under(*(el for el in articles if h1_counts[el]))
        in_content = self.under(
            *(el for el in self.importance if el.tag in _CONTENT_TAGS)
        )

        def score_container(container: Element) -> tuple[bool, float]:
            has_title_and_paragraph = {"h1", "p"} <= {
                child.tag for child in container.children
            }
            bonus = ARTICLE_BONUS ** (
                has_title_and_paragraph + (container in in_content)
            )
            return container in in_titled_article, bonus * self.importance[
                container
            ] * sum(novel_bytes[container].values())

        return max(novel_bytes, key=score_container)


def _select_article_blocks(
    page: _ScoredPage, body: Element, threshold: float
) -> list[Block]:
    """Return the blocks of the enclosing `article`, or else those from the headline through the body's last section."""
    if article := next((el for el in body.lineage() if el.tag == "article"), None):
        article_elements = page.under(article)
        return [block for block in page.blocks if block.element in article_elements]
    if page.peak[body] < MIN_IMPORTANCE:
        return []
    has_sections = body.parent and (body.names or body.tag == "section")
    article_elements = page.under(
        *(
            (el for el in body.parent.children if el.look == body.look)
            if has_sections
            else [body]
        )
    )
    body_indices = [
        index
        for index, block in enumerate(page.blocks)
        if block.element in article_elements
    ]
    h1_indices = [
        index
        for index, block in enumerate(page.blocks[: body_indices[-1] + 1])
        if block.element.tag == "h1" and page.importance[block.element] >= threshold
    ]
    return page.blocks[min([body_indices[0], *h1_indices[-1:]]) : body_indices[-1] + 1]


def main_text(dom: Dom, site_stats: Mapping[int, NodeImportance]) -> bytes:
    """Return the article's blocks joined by spaces in document order, or empty bytes if the page has no article.

    Plain paragraphs and headings in the article body are kept even if they also appear in other articles.
    """
    page = _ScoredPage(dom, site_stats)
    if not page.blocks:
        return b""
    body = page.body()
    threshold = KEEP_RATIO * page.importance[body]
    plain_elements = {body} if body.parent else set()
    for element in dom.elements:
        if (
            element.parent in plain_elements
            and element.tag in FLOW_TAGS
            and not element.names
        ):
            plain_elements.add(element)
    blocks = _select_article_blocks(page, body, threshold)
    return b" ".join(
        block.text
        for block in blocks
        if block.element in plain_elements or page.peak[block.element] >= threshold
    )
