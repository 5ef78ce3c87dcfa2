"""Candidate span generation and span-level feature extraction for the span model.

PII is assumed to occur near a trigger, such as a digit, a given name, a title or a cue word, so
only the passages around triggers are tokenized. A candidate is any sequence of up to
`MAX_SPAN_TOKENS` tokens on one line that is not just lowercase prose.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from advertmill.llm.arrays import Ragged, splitmix64

MAX_SPAN_TOKENS = 12
FEATURE_BITS = 17

# Common English, German, French and Spanish given names.
GIVEN_NAMES = """Alice Amanda Andreas Andrew Anthony Antonio Barbara Carlos Carmen Charles Charlotte
    Christopher Claire Daniel David Elizabeth Emily Emma Francisco François George Hans Isabel
    Jacques James Jane Javier Jennifer Jessica John Jorge Joseph Juan Julia Jürgen Karen Kevin Klaus
    Laura Linda Lisa Lucía Luis Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Miguel
    Nancy Nathalie Nicolas Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine
    Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang""".split()

# Words that suggest an entity when capitalised.
CAPITALISED_WORDS = {
    "given": GIVEN_NAMES,
    "title": "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra".split(),
    "street": "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way".split(),
    "month": """January February March April May June July August September October November
        December""".split(),
}
# Words that typically precede an entity (case-insensitive).
CUE_WORDS = {
    "naming": "attn dear heiße llamo m'appelle name signed".split(),
    "calling": "call cell fax mobile phone tel telefon telephone teléfono téléphone".split(),
    "birth": "birth birthday born dob geboren nacido née".split(),
    "secret": "api_key apikey bearer contraseña passwd password passwort pwd secret token".split(),
}
# Words that are part of an entity (case-insensitive).
ENTITY_PART_WORDS = {
    "at": ["at"],
    "dot": ["dot"],
    "domain": "com edu info io net org".split(),
    "road": "avenida calle chemin rue".split(),
    "copula": "is ist est".split(),
}
STREET_SUFFIXES = ("straße", "strasse", "gasse", "weg", "platz")
# Prefixes of common access key formats.
KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "xoxb-")

# This pattern is valid for both Python and Arrow.
TRIGGER_PATTERN = r"[0-9]\S*|\b(?:{})|\b(?:{}|(?i:{}))\b".format(
    "|".join(KEY_PREFIXES),
    "|".join(GIVEN_NAMES + CAPITALISED_WORDS["title"]),
    "|".join(CUE_WORDS["naming"] + CUE_WORDS["secret"] + ENTITY_PART_WORDS["dot"]),
)

_TRIGGER_REGEX = re.compile(TRIGGER_PATTERN, re.ASCII)
_CONTEXT_BEFORE, _CONTEXT_AFTER = 60, 70
_REST_OF_WORD = re.compile(r"\S*")
_TOKEN = re.compile(
    r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b|\w++(?:[.@%+/'-]\w++)*+|\S"
)
_CAPITALISED_ROLES = {
    word: role for role, words in CAPITALISED_WORDS.items() for word in words
}
_ROLES = {
    word: role
    for role, words in (CUE_WORDS | ENTITY_PART_WORDS).items()
    for word in words
}
_GLUED, _SPACED, _NEW_LINE = range(3)
_CUE_WINDOW = 4


class Span(NamedTuple):
    """A typed half-open range [start, end) of code point offsets."""

    kind: str
    start: int
    end: int


class SpanLattice:
    """Tokenized passages for a batch of texts. Candidates exclude tokens inside `taken` spans."""

    def __init__(self, texts: Sequence[str], taken: Sequence[Sequence[Span]]):
        words, rows, passage_lengths = [], [], []
        for text_idx, (text, spans) in enumerate(zip(texts, taken)):
            is_taken = bytearray(len(text))
            for _, start, end in spans:
                is_taken[start:end] = b"\1" * (end - start)
            for passage_start, passage_end in _find_candidate_passages(text):
                prev_end, token_offset = passage_start, len(words)
                for token in _TOKEN.finditer(text, passage_start, passage_end):
                    start, end = token.span()
                    whitespace = text[prev_end:start]
                    gap = (
                        _NEW_LINE
                        if "\n" in whitespace
                        else _SPACED if whitespace else _GLUED
                    )
                    words.append(token[0])
                    rows.append(
                        (text_idx, start, end, gap, 0 not in is_taken[start:end])
                    )
                    prev_end = end
                passage_lengths.append(len(words) - token_offset)
        self.text, self.starts, self.ends, self._gaps, self._taken = _to_column_arrays(
            rows, 5
        )
        token_ids, vocabulary = pd.factorize(np.array(words, object))
        self.passages = Ragged.of_lengths(token_ids, passage_lengths)
        self._gaps[self.passages.offsets[:-1]] = _NEW_LINE
        features = _to_column_arrays(
            [_extract_token_features(word) for word in vocabulary], 7
        )[:, token_ids]
        self._roles, self._shapes, self._prefixes, self._cues, self._digits = features[
            :5
        ]
        self._telling, self._alphanumeric = features[5:] > 0
        self._roles[self._taken > 0] = 1

    def candidates(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, first token indices, feature buckets) for the candidates of each length."""
        n_tokens = len(self.starts)
        prev_role, prev2_role, next_role = (
            self._shifted(self._roles, shift) for shift in (-1, -2, 1)
        )
        next_gap = self._shifted(self._gaps + 1, 1)
        cue = np.zeros(n_tokens, np.int64)
        for distance in range(_CUE_WINDOW, 0, -1):
            closer_cue = self._shifted(self._cues, -distance)
            cue = np.where(closer_cue > 0, closer_cue, cue)
        can_continue = np.append((self._gaps != _NEW_LINE) & (self._taken == 0), False)

        first = np.flatnonzero(self._taken == 0)
        shape_hashes, role_hashes = np.zeros((2, len(first)), np.uint64)
        n_digits, n_informative, role_bits = np.zeros((3, len(first)), np.int64)
        for length in range(1, MAX_SPAN_TOKENS + 1):
            last = first + length - 1
            inner_gap = self._gaps[last] * (length > 1)
            shape_hashes = splitmix64(
                shape_hashes ^ splitmix64(3 * self._shapes[last] + inner_gap)
            )
            role_hashes = splitmix64(role_hashes ^ splitmix64(self._roles[last]))
            n_digits = n_digits + self._digits[last]
            n_informative = n_informative + self._telling[last]
            role_bits = role_bits | 1 << self._roles[last] % 61
            is_candidate = self._alphanumeric[last] & (
                (n_informative > 0) | (cue[first] > 0)
            )
            head = first[is_candidate]
            tail = last[is_candidate]
            log_width = np.log2(self.ends[tail] - self.starts[head]).astype(np.int64)
            templates = [
                (),
                (shape_hashes[is_candidate],),
                (role_hashes[is_candidate],),
                (role_bits[is_candidate],),
                (log_width, np.minimum(n_digits[is_candidate], 24), cue[head]),
                (self._shapes[head],),
                (self._shapes[tail],),
                (self._prefixes[head], np.full(len(head), length)),
                (self._roles[head], self._roles[tail]),
                (cue[head], shape_hashes[is_candidate]),
                (cue[head], role_hashes[is_candidate]),
                (prev_role[head], self._gaps[head], self._roles[head]),
                (cue[head], prev2_role[head], prev_role[head], self._gaps[head]),
                (self._roles[tail], next_gap[tail], next_role[tail]),
                (role_hashes[is_candidate], next_role[tail]),
                (prev_role[head], role_hashes[is_candidate]),
            ]
            yield length, head, _hash_feature_templates(templates, len(head))
            extendable = can_continue[last + 1]
            first = first[extendable]
            shape_hashes = shape_hashes[extendable]
            role_hashes = role_hashes[extendable]
            n_digits = n_digits[extendable]
            n_informative = n_informative[extendable]
            role_bits = role_bits[extendable]

    def _shifted(self, values: np.ndarray, shift: int) -> np.ndarray:
        """Return the value `shift` positions ahead of each token, or 0 if outside its passage."""
        passage_ids = self.passages.owners
        offsets = self.passages.offsets
        neighbour_idx = np.arange(len(values)) + shift
        in_passage = (neighbour_idx >= offsets[passage_ids]) & (
            neighbour_idx < offsets[passage_ids + 1]
        )
        return np.where(in_passage, np.roll(values, -shift), 0)


def _find_candidate_passages(text: str) -> list[list[int]]:
    """Return merged [start, end) context windows around triggers, aligned to word boundaries."""
    passages = [[0, 0]]
    for trigger in _TRIGGER_REGEX.finditer(text):
        prev_end = passages[-1][1]
        if trigger.end() + _CONTEXT_AFTER > prev_end:
            start = text.rfind(
                " ", prev_end, max(prev_end, trigger.start() - _CONTEXT_BEFORE)
            )
            if start >= 0:
                passages.append([start, start])
            passages[-1][1] = _REST_OF_WORD.match(
                text, trigger.end() + _CONTEXT_AFTER
            ).end()
    return passages if passages[0][1] else passages[1:]


def _extract_token_features(word: str) -> tuple[int, ...]:
    """Return hashed role, shape, prefix and cue, digit count, and informative/alphanumeric flags."""
    lower = word.lower()
    n_digits = sum(map(str.isdigit, word))
    char_shapes = "".join(map(_char_shape, word))
    is_code_like = (n_digits and lower != word.upper()) or (
        len(word) >= 16 and not word[1:].islower()
    )
    if is_code_like:
        role = "key" if word.startswith(KEY_PREFIXES) else "code"
        shape = f"{sorted(set(char_shapes))}{len(word).bit_length()}{char_shapes.startswith('AA99')}"
    elif n_digits:
        role = "number" if word.isdigit() else "numbers"
        shape = char_shapes[:24]
    else:
        default_role = (
            "initial"
            if char_shapes == "A"
            else "Aa" if word.istitle() else char_shapes[0]
        )
        street_role = word.istitle() and lower.endswith(STREET_SUFFIXES) and "road"
        role = shape = (
            _CAPITALISED_ROLES.get(word)
            or _ROLES.get(lower)
            or street_role
            or default_role
        )
    ends_alnum = word[-1].isalnum()
    is_informative = ends_alnum and role not in ("a", "at", "copula")
    categoricals = (
        role,
        shape,
        word[:3] if is_code_like else "",
        role if role in CUE_WORDS else "",
    )
    return (
        *(zlib.crc32(value.encode()) for value in categoricals),
        n_digits,
        is_informative,
        ends_alnum,
    )


def _char_shape(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else character


def _hash_feature_templates(
    templates: list[tuple[np.ndarray, ...]], n_candidates: int
) -> np.ndarray:
    buckets = np.empty((len(templates), n_candidates), np.int32)
    for template_idx, features in enumerate(templates):
        hashes = splitmix64(np.full(n_candidates, template_idx))
        for feature in features:
            hashes = splitmix64(hashes ^ feature.astype(np.uint64))
        buckets[template_idx] = hashes >> 64 - FEATURE_BITS
    return buckets


def _to_column_arrays(rows: list[tuple], n_columns: int) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, n_columns).T.copy()
