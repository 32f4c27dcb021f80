"""Parse an HTML page into a tree of block elements and their text. Malformed markup never raises.

Inline tags are stripped. Comments, scripts, styles and hidden elements are dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Standard HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption thead tbody tr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section summary table"
    " td tfoot th".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"

# For elements with optional end tags, maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1\s*+>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def hash63(data: bytes, seed: int = 0) -> int:
    """Return a 63-bit hash that fits in a Spark long."""
    return xxh3_64_intdigest(data, seed) >> 1


class Element:
    """A block element. `names` holds the words of its id, class and role; `node` is its id in the site's layout.

    Elements on different pages share a node id if their DOM paths have the same signatures. Flow elements such as
    paragraphs and list items share one with matching siblings, since their count is not part of the layout.
    """

    def __init__(
        self, tag: str, names: tuple[str, ...] = (), parent: Element | None = None
    ):
        self.tag = tag
        self.names = names
        self.parent = parent
        self.look = " ".join((tag, *names))
        self.children: list[Element] = []
        self.node = self.links = 0
        self._looks: dict[str, int] = {}
        if parent:
            ordinal = parent._looks[self.look] = (
                1 if tag in FLOW_TAGS else parent._looks.get(self.look, 0) + 1
            )
            self.node = hash63(f"{self.look} {ordinal}".encode(), parent.node)
            parent.children.append(self)

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, nearest first."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of UTF-8 text directly inside an element, with the number of its characters that are link text."""

    element: Element
    text: bytes
    linked: int


class Dom:
    """A parsed page. `elements` (parents before children) and `blocks` are both in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked, self._in_link = 0, False
        self._unseen: list[str] = []

        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, raw_attributes = match.groups()
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if is_end_tag:
                    self._end(tag)
                else:
                    self._start(tag, raw_attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._unseen:
            self._run.append(unescape(text))
            self._linked += len(text.strip()) * self._in_link

    def _end_block(self) -> None:
        if self._run and (text := b" ".join("".join(self._run).encode().split())):
            self.blocks.append(Block(self._current, text, self._linked))
        self._run, self._linked = [], 0

    def _close(self) -> str:
        """Close the innermost open element and return its tag."""
        if self._unseen:
            tag = self._unseen.pop()
        else:
            self._end_block()
            # An unclosed link ends with the element in which it was opened.
            self._in_link &= not self._current.links
            tag, self._current = self._current.tag, self._current.parent
        self._open_tags[tag] -= 1
        return tag

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._close() != tag:
                continue
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self._add_text(" ")

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or tag == "svg" and raw_attributes.endswith("/"):
            self._add_text(" " if tag in ("br", "hr") else "")
            return
        is_block = tag in FLOW_TAGS or tag in _CONTAINER_TAGS
        while is_block and (
            open_tag := self._unseen[-1] if self._unseen else self._current.tag
        ):
            if (
                open_tag != "p"
                and open_tag not in HEADING_TAGS
                and open_tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                break
            self._close()

        is_hidden, names = (
            _read_attributes(raw_attributes) if raw_attributes else (False, ())
        )
        if is_hidden or tag in _IGNORED_TAGS or self._unseen:
            self._unseen.append(tag)
            self._open_tags[tag] += 1
        elif is_block:
            self._end_block()
            self._current = Element(tag, names, self._current)
            self.elements.append(self._current)
            self._open_tags[tag] += 1
        elif tag == "a" and "href" in raw_attributes.lower():
            self._in_link = True
            self._current.links += 1


def _read_attributes(raw_attributes: str) -> tuple[bool, tuple[str, ...]]:
    """Return whether a start tag's attributes hide the element, and the distinct words of its id, class and role."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    words = _NAME_WORD_PATTERN.findall(
        " ".join([attributes.get(name, "") for name in ("id", "class", "role")])
    )
    is_hidden = (
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return is_hidden, tuple(sorted({word.lower() for word in words}))
