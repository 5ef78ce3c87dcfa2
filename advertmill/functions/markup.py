"""Extract elements from HTML that may be malformed.

Tag and attribute names are case-insensitive. Comments, scripts and styles are skipped. An element
ends at its own end tag, at an ancestor's end tag or at the end of the document; unmatched end tags
are ignored. As in browsers, '/>' only closes void elements.

Spark's XPath functions reject such pages, and matching end tags requires a stack, so
`extract_records` is an Arrow UDF. It tokenizes each page with a single regex, which is several
times faster than `html.parser`. Scripts cannot nest, so `extract_script_texts` needs no UDF.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from advertmill.functions import ColumnOrName

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# These patterns behave the same in Python and Java. None backtracks, so they run in linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_SCRIPT_TEXT = r"(?:[^<]++|<(?!/(?i:script)[\s/>]))*+"
_STYLE_TEXT = r"(?:[^<]++|<(?!/(?i:style)[\s/>]))*+"
_SKIPPED_MARKUP = "|".join(
    [
        r"!--(?:[^-]++|-(?!->))*+(?:-->)?",
        r"(?:[!?]|/(?![a-zA-Z]))[^>]*+>?",
        rf"(?i:script)(?=[\s/>]){_ATTRIBUTES}>?{_SCRIPT_TEXT}",
        rf"(?i:style)(?=[\s/>]){_ATTRIBUTES}>?{_STYLE_TEXT}",
    ]
)

_TAG = re.compile(
    rf"<(?:{_SKIPPED_MARKUP}|(/?[a-zA-Z][^\s/>]*+{_ATTRIBUTES}>?))", re.ASCII
)
_TAG_PARTS = re.compile(r"(/?)([^\s/>]+)(.*)", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""", re.ASCII
)
_ENTITY_IN_ATTRIBUTE = re.compile(r"&(#\w+;?|\w++(?:;|(?!=)))", re.ASCII)
_OVERLONG_NUMERIC_ENTITY = re.compile("&#[0-9]{100,}")
_SLICE_BYTES = 2**20


class Selector(NamedTuple):
    """Selects elements by tag, exact attribute value, or both. Names must be lowercase."""

    tag: str | None = None
    attribute: str | None = None
    value: str = ""

    def matches(self, tag: str, raw_attributes: str) -> bool:
        """Check whether a start tag matches, given its name and unparsed attribute string."""
        if (
            self.attribute
            and self.value not in raw_attributes
            and "&" not in raw_attributes
        ):
            return False
        return self.tag in (None, tag) and (
            not self.attribute
            or _get_attribute_value(raw_attributes, self.attribute) == self.value
        )


class Field(NamedTuple):
    """A value to extract: the first matching element's text, or its attribute named by `read`."""

    selector: Selector
    read: str | None = None


@dataclass(slots=True)
class _Element:
    """A matched element; `start` and `end` are indices into the page's list of text nodes."""

    selector: Selector
    tag: str
    start: int
    end: int


def extract_records(
    html: ColumnOrName,
    fields: Mapping[str, Field],
    item: Selector | None = None,
    within: Selector | None = None,
) -> Column:
    """Return an array with one struct of `fields` per `item` element, parsing each page once.

    Fields are matched against the item and its descendants, and are null when missing. `within`
    restricts items to the first element it matches. Without `item`, the whole page is a single
    item. Invalid UTF-8 bytes are dropped, and null is treated as an empty page.

    Pages and records use several times more memory as Python objects than in Arrow, so each batch
    is processed and yielded in slices of whole pages.
    """
    fields = dict(fields)
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    def html_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for pages in _decoded_slices(batch):
                # The parser caches every tag it sees, so recreate it per slice to bound memory.
                parser = _RecordParser(fields.values(), item, within)
                yield pa.array([parser.read(page) for page in pages], arrow_type)

    return F.arrow_udf(html_records, from_arrow_type(arrow_type))(html)


def extract_texts(html: ColumnOrName, selectors: Mapping[str, Selector]) -> Column:
    """Return a struct with the text of each selector's first match, or null where there is none."""
    fields = {name: Field(selector) for name, selector in selectors.items()}
    return F.get(extract_records(html, fields), 0)


def extract_script_texts(html: ColumnOrName, attribute: str, value: str) -> Column:
    """Return the contents of script elements with the given attribute value, in document order."""
    literal = rf"\Q{value}\E"
    target_attr = rf"""(?i:\Q{attribute}\E)\s*+=\s*+(?:"{literal}"|'{literal}'|{literal}(?=[\s>]))"""
    other_attr = (
        rf"""(?!{target_attr})[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
    )
    start_tag = (
        rf"(?i:script)(?=[\s/])(?:[\s/]++|{other_attr})*+{target_attr}{_ATTRIBUTES}>"
    )
    # Fast path: try a well-formed tag and its trailing text first. This does not affect the result.
    simple_tag = r"""<(?![sS][cCtT])/?[a-z][^>=]*+(?:="[^"]*+"[^>=]*+)*+>[^<]*+"""
    skip_pattern = rf"{simple_tag}|[^<]++|<(?!{start_tag})(?:{_SKIPPED_MARKUP}|/?[a-zA-Z]{_ATTRIBUTES}>?)?+"
    return F.regexp_extract_all(
        html, F.lit(rf"\G(?:{skip_pattern})*+<{start_tag}({_SCRIPT_TEXT})")
    )


def _decoded_slices(batch: pa.Array) -> Iterator[list[str]]:
    """Yield a batch's decoded pages in order, ending each slice once it reaches `_SLICE_BYTES`."""
    pages, size_bytes = [], 0
    for value in batch.cast(pa.large_binary()):
        raw = value.as_py() or b""
        pages.append(raw.decode(errors="ignore"))
        size_bytes += len(raw)
        if size_bytes >= _SLICE_BYTES:
            yield pages
            pages, size_bytes = [], 0
    if pages:
        yield pages


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric entities too long for Python to parse become U+FFFD."""
    return unescape(_OVERLONG_NUMERIC_ENTITY.sub("&#0", text)) if "&" in text else text


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute without mistaking '&region=1' in a URL for '&reg'."""
    return (
        _decode_entities(match[0])
        if match[1][0] == "#" or match[1] in html5
        else match[0]
    )


def _get_attribute_value(source: str, attribute: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source):
        if name.lower() == attribute:
            value = double_quoted or single_quoted or unquoted
            return (
                _ENTITY_IN_ATTRIBUTE.sub(_decode_attribute_entity, value)
                if "&" in value
                else value
            )
    return None


class _RecordParser:
    """Parses pages into the records described in `extract_records`. Reusable across pages."""

    def __init__(
        self, fields: Iterable[Field], item: Selector | None, within: Selector | None
    ):
        self.fields = list(fields)
        self.item = item
        self.within = within
        self.selectors = {item, within, *(field.selector for field in self.fields)} - {
            None
        }
        # Cache parsed tags: pages from the same site repeat the same few tags.
        self.meanings = {}

    def read(self, page: str) -> list[tuple]:
        text_nodes, elements = self._scan(page)
        if self.within:
            elements = next(_iter_subtrees(elements, self.within), [])
        items = _iter_subtrees(elements, self.item) if self.item else [elements]
        return [
            tuple(_extract_field_value(f, subtree, text_nodes) for f in self.fields)
            for subtree in items
        ]

    def _interpret(self, tag: str) -> tuple[str, bool, bool, list[Selector]]:
        """Parse a tag into (name, opens an element, closes an element, matching selectors)."""
        slash, name, raw_attributes = _TAG_PARTS.match(tag).groups()
        name = name.lower()
        if slash or not raw_attributes.endswith(">"):
            return name, False, raw_attributes.endswith(">"), []
        matches = [
            selector
            for selector in self.selectors
            if selector.matches(name, raw_attributes)
        ]
        return name, True, name in _VOID_TAGS, matches

    def _scan(self, page: str) -> tuple[list[str], list[_Element]]:
        """Return a page's text nodes and its matched elements in document order."""
        tokens = _TAG.split(page)
        text_nodes, elements = tokens[::2], []
        name_stack = []
        match_stack = []
        open_counts = defaultdict(int)
        for index, tag in enumerate(tokens[1::2], start=1):
            if tag is None:
                continue
            if (parsed_tag := self.meanings.get(tag)) is None:
                parsed_tag = self.meanings[tag] = self._interpret(tag)
            name, opens, closes, selectors = parsed_tag
            if opens:
                matches = selectors and [
                    _Element(s, tag, index, len(text_nodes)) for s in selectors
                ]
                elements += matches
                name_stack.append(name)
                match_stack.append(matches)
                open_counts[name] += 1
            while closes and open_counts[name]:
                for element in match_stack.pop():
                    element.end = index
                open_counts[closed_name := name_stack.pop()] -= 1
                closes = closed_name != name
        return text_nodes, elements


def _iter_subtrees(
    elements: list[_Element], selector: Selector
) -> Iterator[list[_Element]]:
    """Yield one list per element matching the selector: the element and its descendants."""
    starts = [element.start for element in elements]
    for root in elements:
        if root.selector == selector:
            yield elements[
                bisect_left(starts, root.start) : bisect_right(starts, root.end)
            ]


def _extract_field_value(
    field: Field, elements: list[_Element], text_nodes: list[str]
) -> str | None:
    for element in elements:
        if element.selector == field.selector:
            if field.read:
                return _get_attribute_value(
                    _TAG_PARTS.match(element.tag)[3], field.read
                )
            return "".join(
                map(_decode_entities, text_nodes[element.start : element.end])
            )
    return None
