"""Parse HTML into text blocks, their enclosing elements and the tags between them."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Void elements have no end tag. Inline elements do not end a text block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that are implicitly closed by the next sibling with the same tag.
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
# Controls and graphics, whose text is not page content.
_SKIPPED_TAGS = frozenset("button select svg template".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s>])(?![^>]*/>)
        (?P<raw_text>.*?)(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# No code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's blocks from ``first`` to ``stop`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    depth: int = 0
    in_link: bool = False
    hidden: bool = False
    first: int = 0
    stop: int = 0

    def holds(self, block_idx: int) -> bool:
        return self.first <= block_idx < self.stop


class Block(NamedTuple):
    """Whitespace-normalized text between two non-inline tags.

    Attributes:
        element: the innermost element containing all of the block's words.
        tags: the tags between the previous block and this one, such as ``/p`` and ``li``.
        joint: the lowest common ancestor of the previous block and this one.
    """

    text: str
    words: int
    link_words: int
    element: Element
    tags: list[str]
    joint: Element


class Page(NamedTuple):
    """A parsed page's title, blocks and elements, with parents listed before their children."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(source: bytes) -> Page:
    """Parse an HTML page, tolerating truncated input and missing end tags.

    Scripts, styles, HTML comments, controls and hidden elements produce no text.
    """
    parser, title = _PageParser(), ""
    for text, match in _pieces(
        _OVERLONG_CHAR_REF.sub("�", source.decode(errors="replace"))
    ):
        if text:
            parser.add_text(html.unescape(text))
        if match and match["tag"]:
            parser.add_tag(match["tag"].lower(), match["closing"], match["attributes"])
        elif match and not title and (match["raw"] or "").lower() == "title":
            title = html.unescape(match["raw_text"].partition(">")[2])
    parser.finish()
    return Page(" ".join(title.split()), parser.blocks, parser.elements)


def _pieces(source: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (preceding text, match) for each markup token, then (trailing text, None)."""
    position = 0
    for match in _MARKUP.finditer(source):
        yield source[position : match.start()], match
        position = match.end()
    yield source[position:], None


class _PageParser:
    """Incremental parser that tracks the open elements and the current text block."""

    def __init__(self) -> None:
        root = Element("", {})
        self.blocks, self.elements = [], [root]
        self._innermost, self._open_tags = root, Counter()
        # The innermost element that has remained open since the last word.
        self._joint = root
        self._tags = []
        self._texts = []
        self._begun = None
        self._link_words = 0

    def add_text(self, text: str) -> None:
        element = self._innermost
        if element.hidden:
            return
        self._texts.append(text)
        if not text.strip():
            return
        if self._begun is None:
            self._begun = [element, self._tags, self._joint]
        elif self._joint.depth < self._begun[0].depth:
            self._begun[0] = self._joint
        self._joint, self._tags = element, []
        self._link_words += len(text.split()) if element.in_link else 0

    def add_tag(self, tag: str, closing: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
            self._tags.append(closing + tag)
            if not closing and tag != "br":
                self._close("p")
                if tag in _ITEM_TAGS and tag == self._innermost.tag:
                    self._close(tag)
        if closing:
            self._close(tag)
        elif tag not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            pairs = _ATTRIBUTE.findall(attributes)
            self._open(tag, {name.lower(): value.strip("\"'") for name, value in pairs})

    def finish(self) -> None:
        self._end_block()
        while self._innermost:
            self._innermost.stop, self._innermost = (
                len(self.blocks),
                self._innermost.parent,
            )

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._innermost
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        hidden = parent.hidden or tag in _SKIPPED_TAGS or "hidden" in attributes
        if tag not in ("html", "body") and _DISPLAY_NONE.search(
            attributes.get("style", "")
        ):
            hidden = True
        self._innermost = Element(
            tag, attributes, parent, parent.depth + 1, in_link, hidden, len(self.blocks)
        )
        self.elements.append(self._innermost)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, self._innermost.stop = self._innermost.tag, len(self.blocks)
            self._open_tags[closed_tag] -= 1
            self._innermost = self._innermost.parent

    def _end_block(self) -> None:
        if self._begun:
            words = "".join(self._texts).split()
            link_words = min(self._link_words, len(words))
            self.blocks.append(
                Block(" ".join(words), len(words), link_words, *self._begun)
            )
        self._texts, self._begun, self._link_words = [], None, 0
