"""Detection and masking of personal data (PII).

Four kinds have a strict format and are matched by regex. A semi-Markov model then labels the rest
of the text with the kinds that can only be inferred from token shape and context: `name`,
`address`, `tel` (numbers without a country code), `mailbox` (spelt-out e-mail), `ssn`, `iban`,
`birthdate`, `device` (IPv6 and MAC addresses) and `secret` (passwords and access keys).
"""

import re
import uuid
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.llm.batches import sanitize_text, with_arrow_columns
from advertmill.llm.span_examples import generate_examples
from advertmill.llm.span_features import TRIGGER_PATTERN, Span
from advertmill.llm.span_model import SpanModel, fit_span_model


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _passes_luhn(match: str) -> bool:
    digits = _digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _has_phone_length(match: str) -> bool:
    return 10 <= len(_digits(match)) <= 15


# Regex and validator for each kind. The first two patterns also consume incomplete matches, which
# their validators then reject; retrying at every position inside one would take quadratic time.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _passes_luhn),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _has_phone_length),
}
PATTERN_KINDS = tuple(_PATTERNS)

_SLICE_SIZE = 2**20


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, text: str = "text"
) -> DataFrame:
    """Add a `spans` column with each match's `kind`, `start` and exclusive `end` in code points.

    Spans are sorted by start, with ties in `PATTERN_KINDS` order. Spans of different kinds may
    overlap, e.g. a card number inside a key. Null and empty texts have no spans, long texts are not
    truncated, and duplicate rows are preserved. An existing `spans` column is replaced.
    """
    model = model or default_span_model()
    schema = "spans array<struct<kind: string, start: int, end: int>>"
    return with_arrow_columns(
        docs,
        sanitize_text(text),
        lambda texts: [find_spans(texts, model)],
        schema,
        _SLICE_SIZE,
    )


def mask_personal_data(
    docs: DataFrame, model: SpanModel | None = None, text: str = "text"
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as '[EMAIL]'.

    Overlapping spans are merged into one placeholder. Texts without spans, including nulls, are
    unchanged, as are all other columns and the row count.
    """
    model, temp_col = model or default_span_model(), f"masked_{uuid.uuid4().hex}"

    def mask_batch(texts: pa.Array) -> list[list[str | None]]:
        text_spans = zip(texts, find_spans(texts, model))
        return [
            [
                _mask_spans(raw.as_py(), spans) if spans else None
                for raw, spans in text_spans
            ]
        ]

    masked = with_arrow_columns(
        docs, sanitize_text(text), mask_batch, f"{temp_col} string", _SLICE_SIZE
    )
    return masked.withColumn(text, F.coalesce(temp_col, text)).drop(temp_col)


def find_spans(texts: pa.Array, model: SpanModel) -> list[list[Span]]:
    """Return the PII spans of each text, sorted by start offset."""
    spans = [[] for _ in range(len(texts))]
    rows = np.flatnonzero(pc.match_substring_regex(texts, f"@|{TRIGGER_PATTERN}"))
    candidates = texts.take(rows).to_pylist()
    matches = [pattern_spans(text) for text in candidates]
    for row, regex_spans, model_spans in zip(
        rows, matches, model.find(candidates, matches)
    ):
        spans[row] = sorted(regex_spans + model_spans, key=lambda span: span.start)
    return spans


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches of each kind that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def fit_personal_data_model(
    labelled: DataFrame, max_examples: int = 20_000
) -> SpanModel:
    """Train a span model on up to `max_examples` labelled sentences (`text`, `spans`)."""
    distinct_rows = labelled.select(sanitize_text(), "spans").distinct()
    sample = (
        distinct_rows.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    )
    entities = [
        [
            Span(*span)
            for span in spans or []
            if span and span[0] not in (None, *PATTERN_KINDS)
        ]
        for _, spans in sample
    ]
    return _fit_model([text for text, _ in sample], entities)


@cache
def default_span_model(examples: int = 5_000) -> SpanModel:
    """Return a corpus-independent model trained on `examples` synthetic sentences."""
    return _fit_model(*generate_examples(examples))


def _fit_model(texts: list[str], entities: list[list[Span]]) -> SpanModel:
    return fit_span_model(
        texts, entities, taken=[pattern_spans(text) for text in texts]
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
