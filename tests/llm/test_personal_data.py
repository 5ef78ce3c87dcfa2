"""Test PII patterns against reference regexes, and the span model against brute force and held-out text.

All names, numbers, addresses and credentials in this file are synthetic.
"""

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from advertmill.llm import queries
from advertmill.llm.personal_data import (
    PATTERN_KINDS,
    default_span_model,
    find_personal_data,
    find_spans,
    fit_personal_data_model,
    mask_personal_data,
    pattern_spans,
)
from advertmill.llm.span_examples import generate_examples
from advertmill.llm.span_model import viterbi_decode, compute_marginals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
    get_sample_data_dir,
    load_sample_texts,
    generate_random_texts,
)
from tests.support import create_df


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_valid_card(match: str) -> bool:
        luhn_terms = (
            str(int(d) * (1 + i % 2)) for i, d in enumerate(extract_digits(match)[::-1])
        )
        return (
            14 <= len(extract_digits(match)) <= 19
            and sum(map(int, "".join(luhn_terms))) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_segmentations(
    scores: np.ndarray, min_start: int = 0
) -> Iterator[list[tuple]]:
    """Yield every set of non-overlapping (start, length, kind) segments for one passage."""
    n_tokens, max_length, n_kinds = scores.shape
    yield []
    for start in range(min_start, n_tokens):
        for length in range(1, min(max_length, n_tokens - start) + 1):
            for rest in enumerate_segmentations(scores, start + length):
                yield from ([(start, length, kind), *rest] for kind in range(n_kinds))


def total(
    segmentation: list[tuple], scores: np.ndarray, transitions: np.ndarray
) -> float:
    transition_scores = (
        transitions[a[2], b[2]] for a, b in pairwise(segmentation) if sum(a[:2]) == b[0]
    )
    return sum(
        scores[start, length - 1, kind] for start, length, kind in segmentation
    ) + sum(transition_scores)


def test_pattern_spans_match_reference():
    fragments = [
        *"@@..-+_( )1é\n",
        "a",
        "b.c",
        "255",
        "256",
        "0007",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    texts = generate_random_texts([*fragments, "+1 (555) 010-0199", "٣"], 20_000, 16)
    expected = [find_reference_spans(text) for text in texts]
    assert [pattern_spans(text) for text in texts] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(PATTERN_KINDS)


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(5, 3, 2))
    transitions = rng.normal(size=(2, 2))
    scores[np.add.outer(range(5), range(3)) >= 5] = -np.inf
    scored_paths = [
        (total(path, scores, transitions), path)
        for path in enumerate_segmentations(scores)
    ]

    segments = [
        (s + length_index + 1, s, kind, x)
        for (s, length_index, kind), x in np.ndenumerate(scores)
    ]
    best_path = [
        (s, end - s, kind) for end, s, kind, _ in viterbi_decode(segments, transitions)
    ]
    assert best_path == max(scored_paths)[1]

    expected = np.zeros_like(scores)
    normaliser = sum(math.exp(score) for score, _ in scored_paths)
    for score, path in scored_paths:
        for start, length, kind in path:
            expected[start, length - 1, kind] += math.exp(score) / normaliser
    assert np.allclose(compute_marginals(scores[None], transitions)[0][0], expected)


def test_model_exact_match_precision_and_recall_on_held_out_entities():
    texts, entities = generate_examples(1_500, seed=1)
    predicted, expected = (
        {
            (n, *s)
            for n, spans in enumerate(spans_per_text)
            for s in spans
            if s.kind not in PATTERN_KINDS
        }
        for spans_per_text in (
            find_spans(pa.array(texts), default_span_model()),
            entities,
        )
    )
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_masks_pii_and_preserves_clean_text(spark):
    masked_by_input = {
        "😀 Write to jo.doe@mail.example or 10.1.2.3.": "😀 Write to [EMAIL] or [IP].",
        "Please ask Dr. Quennell about it": "Please ask Dr. [NAME] about it",
        "as Laura Venn, 12 Mill Road, told us": "as [NAME], [ADDRESS], told us",
        "You can call (555) 010-0199 today": "You can call [TEL] today",
        "They were born on 3 May 1980 there": "They were born on [BIRTHDATE] there",
        "then password=0123abcd4567ef89ab works": "then password=[SECRET] works",
        "mail jo [at] inbox [dot] org please": "mail [MAILBOX] please",
        "overlap root@10.1.2.3.example end": "overlap [EMAIL] end",
        f"{generate_prose(1, 50_000)} 4111-1111-1111-1111": f"{generate_prose(1, 50_000)} [CARD]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Licensed under the Example License, Version 2.0.",
        "In 1999 the firm sold 1,200 units for $45.50 each, up 12% since 3 May 1998.",
        "The secret is out: a token gesture, and the name of the game at 10:30.",
        'Match "P1" with attr=P2, read it as "utf-8" or raise "UnboundLocalError" in 3 cases.',
        "9" * 200_000,
        "a" * 200_000 + "@",
    ]
    result = mask_personal_data(
        create_documents_df(spark, [*masked_by_input, *clean_texts])
    )
    assert collect_by_doc_id(result, "text") == [
        *masked_by_input.values(),
        *clean_texts,
    ]


def test_spans_use_code_point_offsets_and_break_ties_by_kind(spark):
    (spans,) = collect_by_doc_id(
        find_personal_data(create_documents_df(spark, ["😀é 1.2.3.4@a.bc"])), "spans"
    )
    assert list(map(tuple, spans)) == [("email", 3, 15), ("ip", 3, 10)]


def test_trains_model_on_custom_entity_types(spark):
    rows = [(f"badge {n}-{n} x", [("badge", 6, 13)]) for n in range(100, 300)]
    rows += [(f"room {n} x", None) for n in range(200)] + [(None, [None])]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_personal_data_model(create_df(spark, schema, rows))
    result = mask_personal_data(
        create_documents_df(spark, ["a badge 555-777 in room 3 ok"]), model
    )
    assert collect_by_doc_id(result, "text") == ["a badge [BADGE] in room 3 ok"]


def test_report_query_adds_only_credentials_to_pattern_spans(spark):
    def serialize_spans(spans: list[tuple]) -> str:
        return ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )

    columns = (*(f"n_{kind}" for kind in PATTERN_KINDS), "base_sha256", "spans")
    rows = collect_by_doc_id(
        queries.personal_data_report(spark, get_sample_data_dir()), *columns
    )
    for text, (*counts, digest, reported_spans) in zip(
        load_sample_texts(), rows, strict=True
    ):
        base_spans = find_reference_spans(text)
        secret_matches = re.finditer(r'password=(\w+)|token = "(\w+)"|(AKIA\w+)', text)
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in PATTERN_KINDS
        ]
        assert (
            digest == hashlib.sha256(serialize_spans(base_spans).encode()).hexdigest()
        )
        assert reported_spans == serialize_spans(
            base_spans + [("secret", *m.span(m.lastindex)) for m in secret_matches]
        )
