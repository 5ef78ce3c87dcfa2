"""Load a byte-level BPE vocabulary from a tokenizer file and apply its merges exactly."""

import heapq
import json
import os
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from advertmill.llm.arrays import Ragged, run_start_mask
from advertmill.llm.pretokens import PreTokenizer

# Larger than the default slice size, because each distinct word is encoded only once per slice.
TOKENIZER_SLICE_SIZE = 2**22

# Vectorized BPE applies one merge per word per pass, so longer words are merged individually.
LONG_WORD_BYTES = 128

# Tokenizer files map these bytes to the same code point, and the rest in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
}

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_MATCH_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@cache
def load_vocabulary(path: str) -> "Vocabulary":
    """Load a tokenizer file. Tasks receive its arrays (a few MB) and need no access to the file."""
    return Vocabulary(json.loads(Path(path).read_text("utf-8")))


class Vocabulary:
    """BPE tokens and ranked merges as arrays. A word is a row of `symbols`: one token id per byte."""

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description["added_tokens"]
        options = [model.get(name) for name in _UNSUPPORTED_OPTIONS]
        options += [
            token[name] for token in added_tokens for name in _UNSUPPORTED_MATCH_OPTIONS
        ]
        if model["type"] != "BPE" or any(options):
            raise ValueError(
                "only plain byte-level BPE with literal special tokens is supported"
            )
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        self.pre_tokenizer = PreTokenizer(description, list(special_tokens))
        self.special_ids = np.array(list(special_tokens.values()), np.int32)
        self.decoder = (description["decoder"] or {}).get("type")

        ids = model["vocab"] | special_tokens
        suffix = model["end_of_word_suffix"] or ""
        names = sorted(ids, key=ids.get)
        if [ids[name] for name in names] != list(range(len(names))):
            raise ValueError("token ids must count up from 0 without gaps")
        token_bytes = [
            (
                name.encode()
                if name in special_tokens
                else _token_to_bytes(name.removesuffix(suffix))
            )
            for name in names
        ]
        self.size = len(names)
        self.names = pa.array(names, pa.large_string())
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.ends_word = np.array([name.endswith(suffix) for name in names])
        alphabet = sorted(
            map(chr, [*_PRINTABLE_BYTES, *_CODE_POINT_TO_BYTE]), key=_token_to_bytes
        )
        self._inner_symbols = np.array([ids[char] for char in alphabet], np.int32)
        self._final_symbols = np.array(
            [ids[char + suffix] for char in alphabet], np.int32
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32)
        self.left, self.right, self.merged = merges.reshape(-1, 3).T.copy()
        self.no_merge = len(merges)
        self._pairs = pd.Index(self.pair_keys(self.left, self.right))

    def pair_keys(self, first: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Encode each (integer, token id) pair as a unique int64 key."""
        return first.astype(np.int64) * self.size + token_ids

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `no_merge` if it has no merge rule."""
        indices = self._pairs.get_indexer(self.pair_keys(left, right))
        return np.where(indices < 0, self.no_merge, indices)

    def symbols(self, pretokens: pa.Array) -> Ragged:
        """Convert pre-tokens to symbols. A special token is a single symbol and is never merged."""
        words = self._spell(pretokens, np.ones(len(pretokens), bool))
        special_idx = pc.index_in(pretokens, self.pre_tokenizer.specials)
        if special_idx.null_count == len(special_idx):
            return words
        is_regular = np.asarray(special_idx.is_null())
        words.values[words.offsets[:-1][~is_regular]] = self.special_ids[
            special_idx.drop_null()
        ]
        return words.where(is_regular[words.owners] | run_start_mask(words.owners))

    def spellings(self) -> Ragged:
        """Return the byte-level symbols of every token, indexed by token id."""
        return self._spell(self.token_bytes, self.ends_word)

    def encodes_to_itself(self) -> np.ndarray:
        """Return a mask of the tokens whose symbols merge back into exactly that token.

        Vocabulary membership is not enough: earlier merges may combine the symbols differently.
        """
        merged = self.merge(self.spellings())
        return (merged.lengths == 1) & (
            merged.values[merged.offsets[:-1]] == np.arange(self.size)
        )

    def merge(self, words: Ragged) -> Ragged:
        """Apply BPE to each word, merging the lowest-ranked, leftmost pair until none remains."""
        symbols = words.values.copy()
        is_long = words.lengths > LONG_WORD_BYTES
        for row in np.flatnonzero(is_long):
            symbols[words.offsets[row] : words.offsets[row + 1]] = self._merge_long(
                words[row]
            )
        positions = np.flatnonzero(~is_long[words.owners])
        lengths = words.lengths[~is_long & (words.lengths > 0)]
        # For each position, the merge rank of its symbol paired with the next one in the word.
        ranks = self.ranks(symbols[positions], symbols[np.roll(positions, -1)])
        while len(positions):
            ends = lengths.cumsum()
            ranks[ends - 1] = self.no_merge
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - lengths
            )
            can_merge = best >> 32 < self.no_merge
            merge_idx = best[can_merge] & 0xFFFFFFFF
            merged = symbols[positions[merge_idx]] = self.merged[ranks[merge_idx]]
            ranks[merge_idx - 1] = self.ranks(symbols[positions[merge_idx - 1]], merged)
            ranks[merge_idx] = self.ranks(
                merged, symbols[positions.take(merge_idx + 2, mode="clip")]
            )
            symbols[positions[merge_idx + 1]] = -1
            active = np.repeat(can_merge, lengths)
            active[merge_idx + 1] = False
            positions = positions[active]
            ranks = ranks[active]
            lengths = lengths[can_merge] - 1
        return Ragged(symbols, words.offsets).where(symbols >= 0)

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        pairs = zip(self.left.tolist(), self.right.tolist())
        return {pair: rank for rank, pair in enumerate(pairs)}

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Apply BPE to one word in O(n log n) using a heap. Consumed symbols are set to -1."""
        symbols, length = word.tolist(), len(word)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < length:
                pair = symbols[left], symbols[right]
                if pair in self._rank_of:
                    heapq.heappush(heap, (self._rank_of[pair], left, right, pair))

        for pos in range(length):
            push_candidate(pos, pos + 1)
        while heap:
            rank, left, right, pair = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = int(self.merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols

    def _spell(self, strings: pa.Array, ends_word: np.ndarray) -> Ragged:
        raw = Ragged.of_strings(strings)
        symbols = self._inner_symbols[raw.values]
        last_idx = raw.offsets[1:][ends_word] - 1
        symbols[last_idx] = self._final_symbols[raw.values[last_idx]]
        return Ragged(symbols, raw.offsets)


def bytes_to_token(word: bytes) -> str:
    """Convert raw bytes to the byte-level alphabet that tokenizer files use for token strings."""
    return word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def _token_to_bytes(name: str) -> bytes:
    return name.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
