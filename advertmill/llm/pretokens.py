"""BPE pre-tokenization: splitting texts into the pre-tokens within which merges are applied.

Both supported split patterns depend only on the classes of adjacent characters, so they are
vectorised over a whole batch instead of being evaluated as a regular expression per text.
"""

import re
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from advertmill.llm.arrays import (
    EncodedSegments,
    Ragged,
    run_start_mask,
    split_at_mask,
    is_whitespace,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# English contraction suffixes that both patterns keep attached to their apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# The two supported normaliser and pre-tokenizer configs, as they appear in a tokenizer file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": _BYTE_LEVEL | {"use_regex": True},
}
_LOWERCASE_WORDS_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
}


class PreTokenizer:
    """Normalises and splits texts according to a tokenizer config. Special tokens are not split."""

    def __init__(self, description: dict, special_tokens: Sequence[str]):
        config = {name: description[name] for name in _BYTE_LEVEL_CONFIG}
        if config not in (_BYTE_LEVEL_CONFIG, _LOWERCASE_WORDS_CONFIG):
            raise ValueError(f"unsupported normaliser or split pattern: {config}")
        self.keeps_spaces = config == _BYTE_LEVEL_CONFIG
        self.specials = pa.array(special_tokens, pa.large_string())
        longest_first = sorted(map(re.escape, special_tokens), key=len, reverse=True)
        self.special_pattern = re.compile("|".join(longest_first).encode() or b"(?!)")
        self.classes = _build_character_classes()

    def split(self, texts: pa.Array) -> EncodedSegments:
        """Split each text into pre-tokens."""
        chunks = self._chunks(Ragged.of_strings(texts))
        is_special = pc.is_in(chunks.distinct, self.specials)
        distinct = chunks.distinct
        if not self.keeps_spaces:
            distinct = pc.if_else(
                is_special, distinct, _normalize_and_lowercase(distinct)
            )
        chunk_splits = self._apply_pattern(
            Ragged.of_strings(distinct), np.flatnonzero(is_special)
        )
        pretokens = chunks.substitute(chunk_splits)
        return EncodedSegments(
            pretokens.values, pretokens.offsets, chunk_splits.distinct
        )

    def _chunks(self, texts: Ragged) -> EncodedSegments:
        """Split at special tokens, and also at whitespace if the config discards it."""
        n_bytes = len(texts.values)
        keep_mask = (
            np.ones(n_bytes, bool)
            if self.keeps_spaces
            else ~is_whitespace(texts.values)
        )
        starts = run_start_mask(keep_mask)
        data = texts.values.data
        for begin, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
            for match in self.special_pattern.finditer(data, begin, end):
                starts[match.start() : match.end()] = False
                starts[match.start()] = starts[match.end() % n_bytes] = True
        return split_at_mask(texts, starts, keep_mask)

    def _apply_pattern(
        self, chunks: Ragged, special_rows: np.ndarray
    ) -> EncodedSegments:
        data = chunks.values
        is_lead_byte = data & 0xC0 != 0x80
        classes = self._classes_of_bytes(data, is_lead_byte)
        is_space = classes == _SPACE
        starts = run_start_mask(classes)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[chunks.offsets] = True
        starts |= is_boundary[:-1]
        if self.keeps_spaces:
            # Split off the last character of a whitespace run; a plain space joins the next token.
            last_spaces = np.flatnonzero(
                is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
            )
            starts[last_spaces + 1] = data[last_spaces] != ord(" ")
            while not (at_lead_byte := is_lead_byte[last_spaces]).all():
                last_spaces -= ~at_lead_byte
            starts[last_spaces] = True
        else:
            starts |= is_lead_byte & (classes == _NUMBER)
        _merge_contractions(chunks, starts)
        for row in special_rows:
            starts[chunks.offsets[row] + 1 : chunks.offsets[row + 1]] = False
        return split_at_mask(chunks, starts, None if self.keeps_spaces else ~is_space)

    def _classes_of_bytes(
        self, data: np.ndarray, is_lead_byte: np.ndarray
    ) -> np.ndarray:
        classes = np.empty(len(data), np.uint8)
        classes[is_lead_byte] = self.classes.take(
            _to_code_points(str(data.data, "utf-8"))
        )
        continuation_indices = np.flatnonzero(~is_lead_byte)
        for _ in range(3):
            classes[continuation_indices] = classes[continuation_indices - 1]
        return classes


def _merge_contractions(chunks: Ragged, starts: np.ndarray) -> None:
    """Update `starts` so that a leading apostrophe and a contraction suffix form one pre-token."""
    quotes = np.flatnonzero(starts & (chunks.values == ord("'")))
    remaining_bytes = (
        chunks.offsets[chunks.offsets.searchsorted(quotes, "right")] - quotes - 1
    )
    for suffix in _CONTRACTIONS:
        matches = quotes[remaining_bytes >= len(suffix)]
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[chunks.values[matches + offset] == byte]
        starts[matches + 1] = False
        ends = matches + len(suffix) + 1
        starts[ends[ends < len(starts)]] = True


def _normalize_and_lowercase(words: pa.Array) -> pa.Array:
    """NFC-normalise and lowercase words. Only non-Latin-1 words depend on the Unicode version."""
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    non_latin1 = pc.match_substring_regex(words, r"[^\x00-\xff]")
    normalized = [
        normalizer.normalize_str(word) for word in words.filter(non_latin1).to_pylist()
    ]
    return pc.replace_with_mask(
        pc.utf8_lower(words), non_latin1, pa.array(normalized, words.type)
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_character_classes() -> np.ndarray:
    """Map every code point to its character class, using the Unicode tables of `tokenizers`."""
    code_points = np.delete(
        np.arange(sys.maxunicode + 1, dtype="<u4"), np.s_[0xD800:0xE000]
    )
    parts = [
        part.tobytes().decode("utf-32-le") for part in np.array_split(code_points, 64)
    ]
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, complement in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_chars = map(
            normalizers.Replace(Regex(complement), "").normalize_str, parts
        )
        classes[_to_code_points("".join(class_chars))] = char_class
    return classes
