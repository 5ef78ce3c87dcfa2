"""Lenient HTML parser that splits a page into text blocks and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Void elements never have content. Block-level elements start and end a text block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Controls and embedded media, whose content is not part of the surrounding text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# These patterns never backtrack, so matching is linear in page size. The capture groups are `raw`,
# the slash, the tag name and the attributes. Comments, declarations and raw text elements do not
# capture a tag name.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:[^-]++|-(?!->))*+(?:-->)?|(?:[!?]|/(?![a-z]))[^>]*+>?"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    rf"{_ATTRIBUTES}>?(?:[^<]++|<(?!/(?P=raw)[\s/>]))*+"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.ASCII | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_NUMERIC_ENTITY = re.compile("&#[0-9]{100,}")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element containing the blocks in the index range [`start`, `end`)."""

    tag: str
    attributes: dict[str, str]
    start: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    link_density: float
    tag: str
    # Number of block-level ancestors shared with the previous block.
    shared_depth: int


def split_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and block-level elements, both in document order.

    An element is closed by its end tag, the end of an ancestor or the end of the page. Unmatched
    end tags are ignored, and inline end tags do not end a block.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for slash, tag, raw_attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    for element in parser.stack:
        element.end = len(parser.blocks)
    return parser.blocks, parser.elements


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its own `hidden` attribute or inline style."""
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


@dataclass(slots=True)
class _BlockParser:
    """Parser state for a single pass over a page's tags and text."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    stack: list[Element] = field(default_factory=list)
    open_tags: Counter = field(default_factory=Counter)
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    shared_depth: int = 0
    # Unclosed links and hidden or non-text inline elements end with their enclosing block element.
    link_depth: int | None = None
    silent_depth: int | None = None
    silent_tags: list[str] = field(default_factory=list)

    def add_text(self, text: str) -> None:
        if self.silent_depth is None:
            text = (
                unescape(_OVERLONG_NUMERIC_ENTITY.sub("&#0", text))
                if "&" in text
                else text
            )
            self.pieces.append(text)
            if self.link_depth is not None:
                self.link_chars += len(" ".join(text.split()))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.stack and self.stack[-1].tag in (
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                self._pop()
            if tag not in _VOID_TAGS:
                self.stack.append(
                    Element(tag, _parse_attributes(raw_attributes), len(self.blocks))
                )
                self.elements.append(self.stack[-1])
                self.open_tags[tag] += 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag not in _VOID_TAGS and not (
            tag == "svg" and raw_attributes.endswith("/")
        ):
            self._open_inline(tag, _parse_attributes(raw_attributes))

    def close(self, tag: str) -> None:
        if tag in HEADING_TAGS and self.stack and self.stack[-1].tag in HEADING_TAGS:
            tag = self.stack[-1].tag
        if self.open_tags[tag]:
            self.end_block()
            while self._pop().tag != tag:
                pass
        elif tag in ("p", "br"):
            self.pieces.append(" ")
        elif self.silent_depth is not None and tag == self.silent_tags[-1]:
            self.silent_tags.pop()
            self.silent_depth = self.silent_depth if self.silent_tags else None
        elif tag == "a":
            self.link_depth = None

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            tag = self.stack[-1].tag if self.stack else ""
            self.blocks.append(
                Block(text, self.link_chars / len(text), tag, self.shared_depth)
            )
            self.shared_depth = len(self.stack)
        self.pieces, self.link_chars = [], 0

    def _open_inline(self, tag: str, attributes: dict[str, str]) -> None:
        if self.silent_depth is not None:
            if tag == self.silent_tags[-1]:
                self.silent_tags.append(tag)
        elif tag in _NON_TEXT_TAGS or is_hidden(attributes):
            self.silent_depth, self.silent_tags = len(self.stack), [tag]
        elif tag == "a" and "href" in attributes:
            self.link_depth = len(self.stack)

    def _pop(self) -> Element:
        element = self.stack.pop()
        element.end, depth = len(self.blocks), len(self.stack)
        self.open_tags[element.tag] -= 1
        self.shared_depth = min(self.shared_depth, depth)
        if self.link_depth == depth + 1:
            self.link_depth = None
        if self.silent_depth == depth + 1:
            self.silent_depth = None
        return element


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
