"""Vectorized counts and ratios for measuring text quality over a batch of texts."""

import string
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from advertmill.llm.arrays import Ragged, split_words
from advertmill.llm.stop_words import STOP_WORDS

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


class TextStatistics:
    """Statistics for a batch of texts, each returned as an array with one entry per text.

    Words are split on ASCII whitespace and lines on line feeds.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.bytes = Ragged.of_strings(texts)
        self.words = split_words(texts)

    @property
    def n_words(self) -> np.ndarray:
        """Number of words."""
        return self.words.lengths

    @property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        return self._sum_over_words(pc.utf8_length(self.words.distinct))

    @property
    def n_symbols(self) -> np.ndarray:
        """Number of `SYMBOLS` characters, which are common in markup but rare in prose."""
        return self._count_characters(SYMBOLS)

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        keys = _encode_pair_keys(self._lines.owners, self._lines.values)
        return self._lines.sums(pd.Index(keys).duplicated())

    @property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by any trigram that occurs more than once in the same text."""
        words = self.words
        starts = np.flatnonzero(
            words.windows_fit(REPEAT_WINDOW) & (self._occurrences > 1)
        )
        ngram_ids = self._local_words[starts]
        # An n-gram can only repeat if its prefix does, so each step prunes the candidates.
        for offset in range(1, REPEAT_WINDOW):
            ngram_ids = pd.factorize(
                _encode_pair_keys(ngram_ids, words.values[starts + offset])
            )[0]
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(words.values), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[starts + offset] = True
        return words.sums(is_covered)

    def features(self) -> dict[str, np.ndarray]:
        """Return text sizes and per-character, per-word and per-line ratios (all 0 for empty text)."""
        words = self.words
        vocabulary = self.words.distinct
        n_lines = self._lines.lengths
        n_chars = pc.utf8_length(self.texts).to_numpy()
        normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
        same_as_next = words.windows_fit(2) & (
            words.values == np.roll(words.values, -1)
        )
        per_character = {
            "symbols": self.n_symbols,
            "digits": self._count_characters(string.digits),
            "capitals": self._count_characters(string.ascii_uppercase),
            "exclamations": self._count_characters("!?"),
        }
        per_word = {
            "word_length": self.word_chars,
            "full_stops": self._count_characters("."),
            "commas": self._count_characters(","),
            "stop_words": self._sum_over_words(
                pc.is_in(normalized, pa.array(sorted(STOP_WORDS)))
            ),
            "plain_words": self._sum_over_words(pc.utf8_is_alpha(vocabulary)),
            "letterless_words": self._sum_over_words(pc.equal(normalized, "")),
            "shouted_words": self._sum_over_words(pc.utf8_is_upper(vocabulary)),
            "long_words": self._sum_over_words(
                pc.greater(pc.utf8_length(vocabulary), 20)
            ),
            "words_used_once": words.sums(self._occurrences == 1),
            "word_concentration": words.sums(self._occurrences - 1)
            / np.maximum(self.n_words, 1),
            "stuttered_words": words.sums(same_as_next),
            "repeat_words": self.n_repeat_words,
        }
        per_line = {"line_length": self.n_words, "dup_lines": self.n_dup_lines}
        features = {"n_chars": n_chars, "n_words": self.n_words}
        totals = n_chars, self.n_words, n_lines
        for counts, total in zip((per_character, per_word, per_line), totals):
            features |= {
                name: count / np.maximum(total, 1) for name, count in counts.items()
            }
        return features

    @cached_property
    def _local_words(self) -> np.ndarray:
        """An ID for each word occurrence, unique per (text, word) pair."""
        return pd.factorize(_encode_pair_keys(self.words.owners, self.words.values))[0]

    @cached_property
    def _occurrences(self) -> np.ndarray:
        """The frequency of each word within its own text."""
        return np.bincount(self._local_words)[self._local_words]

    @cached_property
    def _lines(self) -> Ragged:
        """The dictionary-encoded non-blank lines of each text; identical lines share an ID."""
        lines = pc.split_pattern(self.texts, "\n")
        flat_lines = lines.flatten()
        line_ids = flat_lines.dictionary_encode().indices.to_numpy()
        has_word = np.asarray(pc.not_equal(pc.ascii_ltrim_whitespace(flat_lines), ""))
        return Ragged.of_lengths(line_ids, lines.value_lengths()).where(has_word)

    def _count_characters(self, characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        is_match = np.frombuffer(
            self.bytes.values.tobytes().translate(lookup_table), bool
        )
        return np.diff(np.flatnonzero(is_match).searchsorted(self.bytes.offsets))

    def _sum_over_words(self, per_distinct_word: pa.Array) -> np.ndarray:
        return self.words.sums(np.asarray(per_distinct_word).take(self.words.values))


def _encode_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair of indices as a unique integer key. Both indices must be below 2^31."""
    return first * 2_654_435_761 + second
