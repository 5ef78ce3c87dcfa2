"""Main-text extraction from web pages by two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently, using its length, link density, stop-word
density and enclosing markup. The second resolves ambiguous blocks from their nearest good or bad
neighbours, so a short paragraph in an article is kept while a caption in a menu is dropped.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, compress, filterfalse, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from advertmill.llm.batches import sanitize_text, with_arrow_columns
from advertmill.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    is_hidden,
    split_blocks,
)
from advertmill.llm.stop_words import STOP_WORDS

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?",
    re.IGNORECASE,
)
_MIN_ARTICLE_TEXT_RATIO = 0.25
_IDENTIFIER_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PUNCTUATION = ".,;:!?\"'()«»“”„¿¡"


class BlockLabel(Enum):
    """Label assigned to a block by the first, context-free pass."""

    GOOD = auto()
    BAD = auto()
    # Ambiguous labels: borderline prose, or not enough evidence to classify.
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds, as character counts and character or word ratios.

    Inside an article or main element, a higher link density is allowed, and low stop-word density
    makes a block ambiguous instead of bad, since it may be a table, code or another language.
    """

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.7
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> BlockLabel:
        """Classify a block without considering its neighbours."""
        link_limit = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.link_density > link_limit and not (in_article and block.tag == "h1"):
            return BlockLabel.BAD
        if block.tag == "h1":
            return BlockLabel.GOOD
        if not in_article and block.text.startswith("©"):
            return BlockLabel.BAD
        if len(block.text) < self.short_length:
            return BlockLabel.SHORT
        words = [word.strip(_PUNCTUATION) for word in block.text.lower().split()]
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_density < self.low_stop_density:
            return BlockLabel.SHORT if in_article else BlockLabel.BAD
        is_prose = (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        )
        return BlockLabel.GOOD if is_prose else BlockLabel.NEAR_GOOD


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's article blocks in order, joined by single spaces.

    Null or empty pages, and pages without an article, produce ''. Pages are never truncated, and
    duplicate rows are preserved. An existing `text` column is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[main_text(page, rules) for page in html_batch.to_pylist()]]

    return with_arrow_columns(pages, sanitize_text(html), extract_batch, "text string")


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the article text from a single HTML page."""
    blocks, elements = split_blocks(html)
    boilerplate_mask = _flag_boilerplate_blocks(blocks, elements)
    article_blocks = _find_article_blocks(blocks, elements, boilerplate_mask)
    in_article = bool(article_blocks)
    if in_article:
        # Boilerplate inside an article, such as an advert, must not affect its neighbours' labels.
        blocks, boilerplate_mask = article_blocks, [False] * len(article_blocks)
    flagged = zip(blocks, boilerplate_mask)
    labels = [
        BlockLabel.BAD if bad else rules.classify(block, in_article)
        for block, bad in flagged
    ]
    good_mask = resolve_ambiguous_labels(blocks, labels, in_article)
    return " ".join(block.text for block in compress(blocks, good_mask))


def resolve_ambiguous_labels(
    blocks: list[Block], labels: list[BlockLabel], in_article: bool
) -> list[bool]:
    """Return a mask of good blocks, resolving ambiguous ones from their good or bad neighbours.

    Article boundaries count as good neighbours, and page boundaries as bad ones. A heading or
    lead-in takes the label of the block it introduces. Otherwise, one good neighbour is enough
    inside an article. Outside one, the neighbour that is closer in the DOM tree determines the
    label; on a tie, paragraphs and near-good blocks are kept.
    """
    good_mask = [label is BlockLabel.GOOD for label in labels]
    resolved_mask = [label in (BlockLabel.GOOD, BlockLabel.BAD) for label in labels]
    padded_good_mask = [in_article, *good_mask, in_article]
    depths = [*(block.shared_depth for block in blocks), 0]
    for is_resolved, run in groupby(range(len(blocks)), resolved_mask.__getitem__):
        if is_resolved:
            continue
        indices = list(run)
        start, end = indices[0], indices[-1] + 1
        prev_good = padded_good_mask[start]
        next_good = padded_good_mask[end + 1]
        prev_depths = accumulate(depths[start:end], min)
        next_depths = reversed(list(accumulate(depths[end:start:-1], min)))
        for i, prev_depth, next_depth in zip(indices, prev_depths, next_depths):
            block, near_good = blocks[i], labels[i] is BlockLabel.NEAR_GOOD
            is_lead_in = not near_good and (
                block.tag in HEADING_TAGS or block.text.endswith(":")
            )
            if is_lead_in and i == end - 1:
                good_mask[i] = next_good
            elif in_article:
                good_mask[i] = prev_good or next_good or near_good
            elif prev_good == next_good or prev_depth != next_depth:
                good_mask[i] = prev_good if prev_depth > next_depth else next_good
            else:
                good_mask[i] = near_good or block.tag == "p"
    return good_mask


def _flag_boilerplate_blocks(
    blocks: list[Block], elements: list[Element]
) -> list[bool]:
    """Return a mask of the blocks whose enclosing markup identifies them as boilerplate.

    An element that looks like boilerplate but contains the main content, or the headline and most
    of the text, is treated as a layout wrapper instead, e.g. 'has-sidebar' or a page-wide form.
    """
    n_blocks = len(blocks)
    headline_mask = [block.tag == "h1" for block in blocks]
    text_ratio = _make_ratio_fn(list(map(_non_link_text_length, blocks)))
    headline_ratio = _make_ratio_fn(headline_mask)
    article_mask = _coverage_mask(
        [e for e in elements if _is_article(e) and headline_ratio(e)], n_blocks
    )
    content_ratios = _make_ratio_fn(article_mask), _make_ratio_fn(
        _coverage_mask(filter(_is_main, elements), n_blocks)
    )
    lacks_headline = not any(headline_mask)

    def is_wrapper(element: Element) -> bool:
        if element.tag in ("html", "body") or any(
            ratio(element) == 1 for ratio in content_ratios
        ):
            return True
        is_candidate = headline_ratio(element) > 0 or (
            lacks_headline and _is_article(element)
        )
        return is_candidate and text_ratio(element) > 0.5

    boilerplate = [
        element
        for element in elements
        if _is_boilerplate(element) and not is_wrapper(element)
    ]
    header_mask = _coverage_mask(filter(_is_header, boilerplate), n_blocks)
    other_mask = _coverage_mask(
        [*filterfalse(_is_header, boilerplate), *_find_comment_sections(blocks)],
        n_blocks,
    )
    # An article's own header is boilerplate, except for its headline.
    return [
        in_other or (in_header and not (in_article and is_headline))
        for in_other, in_header, in_article, is_headline in zip(
            other_mask, header_mask, article_mask, headline_mask
        )
    ]


def _find_article_blocks(
    blocks: list[Block], elements: list[Element], boilerplate_mask: list[bool]
) -> list[Block]:
    """Return the non-boilerplate blocks of the page's article or main elements, if any.

    Elements with no headline and only a small fraction of the text are skipped as teasers.
    """
    text_ratio = _make_ratio_fn(
        [
            0 if bad else _non_link_text_length(b)
            for b, bad in zip(blocks, boilerplate_mask)
        ]
    )
    headline_ratio = _make_ratio_fn([block.tag == "h1" for block in blocks])
    for predicate in (_is_article, _is_main):
        containers = [
            element
            for element in filter(predicate, elements)
            if text_ratio(element)
            > (0 if headline_ratio(element) else _MIN_ARTICLE_TEXT_RATIO)
        ]
        if containers:
            flagged = zip(
                blocks, _coverage_mask(containers, len(blocks)), boilerplate_mask
            )
            return [
                block
                for block, in_container, bad in flagged
                if in_container and not bad
            ]
    return []


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_density)


def _find_comment_sections(blocks: list[Block]) -> Iterator[Element]:
    """Yield each section from a heading like '3 comments' to the end of its enclosing element."""
    end = 0
    for start, block in enumerate(blocks[:-1]):
        if (
            start >= end
            and block.tag in HEADING_TAGS
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            depth, remaining = blocks[start + 1].shared_depth, range(
                start + 1, len(blocks)
            )
            end = next(
                (i for i in remaining if blocks[i].shared_depth < depth), len(blocks)
            )
            yield Element("section", {}, start, end)


def _make_ratio_fn(weights: list[float]) -> Callable[[Element], float]:
    """Return a function that computes an element's fraction of the total per-block `weights`."""
    cumsum = [0, *accumulate(weights)]
    return lambda element: (cumsum[element.end] - cumsum[element.start]) / (
        cumsum[-1] or 1
    )


def _coverage_mask(elements: Iterable[Element], n_blocks: int) -> list[bool]:
    """Return a mask of length `n_blocks` marking the blocks contained in any of `elements`."""
    deltas = [0] * (n_blocks + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _get_identifier_words(element: Element) -> set[str]:
    identifiers = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    return set(map(str.lower, _IDENTIFIER_WORDS.findall(identifiers)))


def _is_boilerplate(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS or not element.attributes:
        return element.tag in _BOILERPLATE_TAGS
    return is_hidden(element.attributes) or bool(
        _get_identifier_words(element) & _BOILERPLATE_KEYWORDS
    )


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in _get_identifier_words(element)


def _is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"
