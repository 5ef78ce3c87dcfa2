"""Speculative byte-pair encoding (BPE) and decoding.

A token sequence is the BPE encoding of a word if and only if each token encodes to itself and each
adjacent pair encodes to that pair (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). The encoder proposes tokens by greedy longest match, verifies all adjacent pairs in a batch
at once, and falls back to step-by-step merging only for words that fail verification.
"""

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.llm.arrays import Ragged
from advertmill.llm.batches import sanitize_text, with_arrow_columns
from advertmill.llm.vocabulary import (
    LONG_WORD_BYTES,
    TOKENIZER_SLICE_SIZE,
    Vocabulary,
    load_vocabulary,
)


def encode(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add an `ids` column of token ids, matching `tokenizers` without added special tokens.

    Null and empty texts produce an empty array, texts are never truncated, and duplicate rows are
    preserved. An existing `ids` column is replaced.
    """
    encoder = _load_encoder(tokenizer_path)
    return with_arrow_columns(
        df,
        sanitize_text(text_col),
        lambda texts: [encoder.encode(texts).to_lists()],
        "ids array<int>",
        TOKENIZER_SLICE_SIZE,
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode a column of token ids, including special tokens, into a `decoded` column.

    Null and out-of-vocabulary ids are skipped. A null or empty array decodes to ''.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    valid_ids = F.filter(
        ids_col, lambda token_id: token_id.between(0, vocabulary.size - 1)
    )
    return with_arrow_columns(
        df,
        valid_ids,
        lambda id_lists: [_decode(vocabulary, Ragged.of_lists(id_lists))],
        "decoded string",
    )


def round_trip(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Run `encode` and then `decode` in a single pass to show where tokenization is lossy."""
    encoder = _load_encoder(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = encoder.encode(texts)
        return ids.to_lists(), _decode(encoder.vocabulary, ids)

    schema = "ids array<int>, decoded string"
    return with_arrow_columns(
        df, sanitize_text(text_col), encode_and_decode, schema, TOKENIZER_SLICE_SIZE
    )


class SpeculativeEncoder:
    """BPE encoder backed by a trie of self-encoding tokens and each token's merge rank."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ranks = np.arange(vocabulary.no_merge)
        self._made_by = np.full(vocabulary.size, -1)
        self._made_by[vocabulary.merged] = ranks
        max_part_ranks = np.maximum(
            self._made_by[vocabulary.left], self._made_by[vocabulary.right]
        )
        if (self._made_by[vocabulary.merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, ranked after those of its parts"
            )

        # Node 0 is the trie root, and edge n leads to node n + 1.
        edges = {}
        node_to_token = {}
        token_symbols = vocabulary.spellings()
        for token in np.flatnonzero(vocabulary.encodes_to_itself()):
            node = 0
            for symbol in token_symbols[token].tolist():
                node = edges.setdefault((node, symbol), len(edges) + 1)
            node_to_token[node] = token
        self._edges = pd.Index(vocabulary.pair_keys(*np.array(list(edges)).T))
        self._token_at = np.full(len(edges) + 1, -1, np.int32)
        self._token_at[list(node_to_token)] = list(node_to_token.values())

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        pretokens = self.vocabulary.pre_tokenizer.split(texts)
        words = self.vocabulary.symbols(pretokens.distinct)
        proposed = self.propose(words)
        failed = ~self.verify(proposed)
        fallback = self.vocabulary.merge(words.where(failed[words.owners]))
        encodings = Ragged.of_lengths(
            np.append(proposed.values, fallback.values),
            np.append(proposed.lengths, fallback.lengths),
        )
        encoding_idx = np.arange(len(words)) + len(words) * failed
        return Ragged(encoding_idx[pretokens.values], pretokens.offsets).substitute(
            encodings
        )

    def propose(self, words: Ragged) -> Ragged:
        """Tokenize each word from left to right by greedy longest match.

        Very long words are split into chunks that are matched in parallel. `verify` also checks the
        token pairs at chunk boundaries.
        """
        tokens = np.full(len(words.values), -1, np.int32)
        chunk_starts = np.arange(0, len(tokens), LONG_WORD_BYTES)
        chunk_starts = chunk_starts[
            words.lengths[words.owners[chunk_starts]] > LONG_WORD_BYTES
        ]
        bounds = np.sort(np.append(words.offsets, chunk_starts))
        starts, ends = bounds[:-1], bounds[1:]
        while (is_active := starts < ends).any():
            starts, ends = starts[is_active], ends[is_active]
            tokens[starts], lengths = self._longest_matches(words.values, starts, ends)
            starts = starts + lengths
        return Ragged(tokens, words.offsets).where(tokens >= 0)

    def verify(self, proposed: Ragged) -> np.ndarray:
        """Return a mask of the words whose adjacent token pairs are all compatible."""
        pair_starts = np.flatnonzero(proposed.windows_fit(2))
        compatible = self.compatible(
            proposed.values[pair_starts], proposed.values[pair_starts + 1]
        )
        return (
            np.bincount(
                proposed.owners[pair_starts[~compatible]], minlength=len(proposed)
            )
            == 0
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs whose concatenated symbols encode to the same pair.

        Merges are undone in reverse order. A pair is incompatible if, at any step, the two parts at
        the token boundary have a merge that would take priority over the one just undone.
        """
        vocabulary = self.vocabulary
        result = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), vocabulary.no_merge)
        while len(pending):
            has_conflict = vocabulary.ranks(left, right) < rank_limit
            result[pending[has_conflict]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            # Among merges of equal rank, the leftmost is applied first.
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, vocabulary.right[left_rank], left)
            right = np.where(undo_left, right, vocabulary.left[right_rank])
            is_active = ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            rank_limit = rank_limit[is_active]
        return result

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all `starts` at once; return the longest tokens and their lengths."""
        tokens = symbols[starts]
        lengths = np.ones(len(starts), np.int64)
        pending = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        while len(pending):
            positions = starts[pending] + depth
            depth = depth + 1
            nodes = (
                self._edges.get_indexer(
                    self.vocabulary.pair_keys(nodes, symbols[positions])
                )
                + 1
            )
            node_tokens = self._token_at[nodes]
            matched = pending[node_tokens >= 0]
            tokens[matched], lengths[matched] = node_tokens[node_tokens >= 0], depth
            is_active = (nodes > 0) & (positions + 1 < ends[pending])
            pending = pending[is_active]
            nodes = nodes[is_active]
        return tokens, lengths


def _decode(vocabulary: Vocabulary, ids: Ragged) -> pa.Array:
    """Concatenate token bytes, or join token strings with spaces if no decoder is configured."""
    if vocabulary.decoder not in (None, "ByteLevel"):
        raise ValueError(f"unsupported decoder {vocabulary.decoder}")
    id_to_token, separator = (
        (vocabulary.token_bytes, "") if vocabulary.decoder else (vocabulary.names, " ")
    )
    tokens = pa.LargeListArray.from_arrays(ids.offsets, id_to_token.take(ids.values))
    joined = pc.binary_join(tokens, pa.scalar(separator, id_to_token.type))
    if not vocabulary.decoder:
        return joined
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


@cache
def _load_encoder(path: str) -> SpeculativeEncoder:
    return SpeculativeEncoder(load_vocabulary(path))
