"""Parse a web page into visible text blocks, each linked to its DOM element."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags, grouped by their role in text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Optional end tags: maps a start tag to (tags it implicitly closes, tags that bound the scope of that close).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
    "body": (("head",), ()),
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element that spans the page's blocks ``first .. end - 1``."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    depth: int
    hidden: bool
    first: int
    end: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A paragraph, heading, list item or other run of text, with the innermost element that contains all of it."""

    text: str
    link_share: float
    element: Element

    def box(self) -> Element:
        """Return the block's containing element, skipping up to four inline wrappers."""
        element = self.element
        while element.tag in _INLINE_TAGS and element.depth > self.element.depth - 4:
            element = element.parent
        return element


@dataclass
class Page:
    """A page's blocks and elements, both in document order. The first element is the root."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace within each block."""
    parser = _BlockParser()
    # The standard parser rejects unknown marked sections and overlong numeric references, which browsers tolerate.
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.replace("<![", "<!-[")))
    parser.close()
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._stack = [Element("", {}, None, 0, False, 0)]
        self._page = Page(elements=self._stack.copy())
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0
        # The element containing all buffered text, and the minimum stack depth since the current block began.
        self._holder: Element | None = None
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._pieces[-1:] == ["\v"]):
                self._end_block()
            elif tag == "br" and self._pieces:
                self._pieces.append("\v")
            return
        attributes = dict(attrs)
        hidden = tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        if (
            tag not in _INLINE_TAGS
            and tag not in _INVISIBLE_TAGS
            and not self._stack[-1].hidden
        ):
            self._end_block()
            self._close(self._innermost(("p",)))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._close(close_depth if close_depth > scope_depth else 0)
        parent = self._stack[-1]
        element = Element(
            tag,
            attributes,
            parent,
            len(self._stack),
            hidden or parent.hidden,
            len(self._page.blocks),
        )
        self._depths[tag].append(element.depth)
        self._stack.append(element)
        self._page.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and tag not in _INVISIBLE_TAGS
            and not self._stack[-1].hidden
        ):
            self._end_block()
        self._close(self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,)))

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if current.hidden:
            if current.tag == "title" and not self._page.title:
                self._page.title = " ".join(data.split())
        elif data.strip():
            if self._holder is None:
                self._shallowest = current.depth
            self._holder = self._stack[self._shallowest]
            self._linked += (
                len(data.strip()) if self._depths["a"] and self._is_in_link() else 0
            )
            self._pieces.append(data)
        elif self._pieces and self._pieces[-1] != "\v":
            self._pieces.append(" ")

    def finish(self) -> Page:
        self._end_block()
        for element in self._stack:
            element.end = len(self._page.blocks)
        return self._page

    def _is_in_link(self) -> bool:
        return "href" in self._stack[self._depths["a"][-1]].attributes

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close(self, depth: int) -> None:
        """Close the open element at ``depth`` and its descendants. Depth 0 is a no-op."""
        while 0 < depth < len(self._stack):
            element = self._stack.pop()
            element.end = len(self._page.blocks) + (self._holder is not None)
            self._depths[element.tag].pop()
            self._shallowest = min(self._shallowest, element.depth - 1)

    def _end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self._page.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), self._holder)
            )
            self._pieces, self._linked, self._holder = [], 0, None


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
