"""A semi-Markov conditional random field over typed spans (Sarawagi and Cohen, 2004).

A labelling of a passage is a set of non-overlapping typed segments. Its score is the sum of the
segments' feature weights, plus a transition weight for each pair of adjacent segments; tokens
outside all segments score 0. Boundaries and types are decoded jointly to maximise the total score.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from advertmill.llm.span_features import (
    FEATURE_BITS,
    MAX_SPAN_TOKENS,
    SpanLattice,
    Span,
)

_PASSAGES_PER_BATCH = 32


@dataclass(frozen=True)
class SpanModel:
    """Feature weights by (hash bucket, kind) and transition weights by pair of adjacent kinds."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def find(
        self, texts: Sequence[str], taken: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return the highest-scoring labelling of each text, excluding tokens inside `taken` spans."""
        lattice = SpanLattice(texts, taken)
        predictions = [[] for _ in texts]
        # Removing a segment loses at most two transition weights, so segments that score below
        # this bound cannot be part of an optimal labelling and are safe to prune.
        min_score = -2 * self.transitions.max(initial=0)
        segments = []
        for length, heads, buckets in lattice.candidates():
            scores = self.scores(buckets)
            rows, kinds = np.nonzero(scores > min_score)
            # Offset by the passage index so segments from different passages are never adjacent.
            starts = heads[rows] + lattice.passages.owners[heads[rows]]
            columns = starts + length, starts, kinds, scores[rows, kinds], heads[rows]
            segments += zip(*(column.tolist() for column in columns))
        for end, start, kind, _, head in viterbi_decode(segments, self.transitions):
            bounds = int(lattice.starts[head]), int(
                lattice.ends[head + end - start - 1]
            )
            predictions[lattice.text[head]].append(Span(self.kinds[kind], *bounds))
        return predictions

    def scores(self, buckets: np.ndarray) -> np.ndarray:
        """Score each (candidate, kind) pair by summing bucket weights over all feature templates."""
        return sum(
            self.weights.take(template_buckets, axis=0) for template_buckets in buckets
        )


def viterbi_decode(segments: list[tuple], transitions: np.ndarray) -> list[tuple]:
    """Return the highest-scoring non-overlapping subset of (end, start, kind, score, ...) segments."""
    segments = sorted(segments)
    ends = [segment[0] for segment in segments]
    # best_ending_at[i] holds the score and backpointer of the best path that ends with segment i.
    # best_prefix[n] holds the score and last segment of the best path over the first n segments.
    best_ending_at, best_prefix = [], [(0.0, -1)]
    for idx, (_, start, kind, score, *_) in enumerate(segments):
        adjacent = range(bisect_left(ends, start), bisect_right(ends, start))
        adjacent_paths = [
            (best_ending_at[i][0] + transitions[segments[i][2], kind], i)
            for i in adjacent
        ]
        prev_score, backpointer = max([best_prefix[adjacent.start], *adjacent_paths])
        best_ending_at.append((prev_score + score, backpointer))
        best_prefix.append(
            max(best_prefix[-1], (prev_score + score, idx), key=lambda entry: entry[0])
        )
    path, idx = [], best_prefix[-1][1]
    while idx >= 0:
        path.append(segments[idx])
        idx = best_ending_at[idx][1]
    return path[::-1]


def fit_span_model(
    texts: Sequence[str],
    entities: Sequence[Sequence[Span]],
    taken: Sequence[Sequence[Span]],
    epochs: int = 3,
    learning_rate: float = 0.4,
) -> SpanModel:
    """Fit a span model by maximising the conditional likelihood of `entities` with AdaGrad.

    Entities that are not candidates, such as those longer than `MAX_SPAN_TOKENS`, are treated as
    unlabelled text.
    """
    kinds = tuple(sorted({span.kind for spans in entities for span in spans}))
    if not kinds:
        raise ValueError("the examples hold no entity to learn from")
    weights = np.zeros((2**FEATURE_BITS, len(kinds)), np.float32)
    model = SpanModel(kinds, weights, np.zeros((len(kinds), len(kinds))))
    batches = _build_training_batches(SpanLattice(texts, taken), entities, kinds)
    weight_grad_sq = np.full_like(weights, 0.1)
    transition_grad_sq = np.ones_like(model.transitions)
    for buckets, score_indices, gold, gold_transitions in batches * epochs:
        passage_ids, starts, length_indices = score_indices
        shape = (
            passage_ids.max() + 1,
            (starts + length_indices).max() + 1,
            MAX_SPAN_TOKENS,
            len(kinds),
        )
        scores = np.full(shape, -np.inf)
        scores[score_indices] = model.scores(buckets)
        marginals, expected_transitions = compute_marginals(scores, model.transitions)

        active_buckets, inverse = np.unique(buckets.ravel(), return_inverse=True)
        residuals = np.tile((gold - marginals[score_indices]).T, len(buckets))
        gradient = np.column_stack(
            [np.bincount(inverse, kind_residuals) for kind_residuals in residuals]
        )
        weight_grad_sq[active_buckets] += gradient**2
        weights[active_buckets] += (
            learning_rate * gradient / np.sqrt(weight_grad_sq[active_buckets])
        )
        gradient = gold_transitions - expected_transitions
        transition_grad_sq += gradient**2
        model.transitions[:] += learning_rate * gradient / np.sqrt(transition_grad_sq)
    return model


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over `scores`, indexed by (passage, first token, length - 1, kind).

    Return each segment's marginal probability and the expected transition counts between kinds.
    """
    n_passages, n_tokens, max_length, n_kinds = scores.shape
    # State 0 represents a token outside all segments.
    potentials = np.exp(np.pad(transitions, ((1, 0), (1, 0))))
    alpha = np.full((n_passages, n_tokens + max_length, n_kinds + 1), -np.inf)
    alpha[:, 0, 0] = 0
    alpha_start, beta_start = np.empty((2, n_passages, n_tokens, n_kinds + 1))
    for pos in range(n_tokens):
        alpha_start[:, pos] = _log_matmul(alpha[:, pos], potentials)
        alpha[:, pos + 1, 0] = alpha_start[:, pos, 0]
        alpha_window = alpha[:, pos + 1 : pos + 1 + max_length, 1:]
        np.logaddexp(
            alpha_window,
            alpha_start[:, pos, None, 1:] + scores[:, pos],
            out=alpha_window,
        )
    log_z = np.logaddexp.reduce(alpha[:, n_tokens], axis=1)[:, None, None]

    beta = np.zeros_like(alpha)
    marginals = np.empty_like(scores)
    for pos in reversed(range(n_tokens)):
        suffix_scores = scores[:, pos] + beta[:, pos + 1 : pos + 1 + max_length, 1:]
        marginals[:, pos] = np.exp(
            alpha_start[:, pos, None, 1:] + suffix_scores - log_z
        )
        beta_start[:, pos, 0] = beta[:, pos + 1, 0]
        beta_start[:, pos, 1:] = np.logaddexp.reduce(suffix_scores, axis=1)
        beta[:, pos] = _log_matmul(beta_start[:, pos], potentials.T)
    transition_log_probs = (
        (alpha[:, :n_tokens, 1:] - log_z)[..., None]
        + transitions
        + beta_start[:, :, None, 1:]
    )
    return marginals, np.exp(transition_log_probs).sum(axis=(0, 1))


def _log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = log_values.max(axis=1, keepdims=True)
    return np.log(np.exp(log_values - row_max) @ matrix) + row_max


def _build_training_batches(
    lattice: SpanLattice, entities: Sequence[Sequence[Span]], kinds: tuple[str, ...]
) -> list:
    """Return (feature buckets, score indices, one-hot labels, transition counts) per passage batch."""
    lengths, heads, buckets = zip(*lattice.candidates())
    length_indices = np.repeat(lengths, [len(group) for group in heads]) - 1
    heads, buckets = np.concatenate(heads), np.concatenate(buckets, axis=1)
    passage_ids = lattice.passages.owners[heads]
    label_by_span = {
        (text_idx, start, end): kinds.index(kind)
        for text_idx, spans in enumerate(entities)
        for kind, start, end in spans
    }
    key_columns = (
        lattice.text[heads],
        lattice.starts[heads],
        lattice.ends[heads + length_indices],
    )
    labels = np.array(
        [
            label_by_span.get(key, -1)
            for key in zip(*(column.tolist() for column in key_columns))
        ]
    )
    gold = (labels[:, None] == np.arange(len(kinds))).astype(float)
    batches = []
    for batch_id in np.unique(passage_ids // _PASSAGES_PER_BATCH):
        rows = np.flatnonzero(passage_ids // _PASSAGES_PER_BATCH == batch_id)
        starts = heads[rows] - lattice.passages.offsets[passage_ids[rows]]
        gold_rows = rows[labels[rows] >= 0]
        adjacency = (heads[gold_rows] + length_indices[gold_rows] + 1)[
            :, None
        ] == heads[gold_rows]
        score_indices = (
            passage_ids[rows] % _PASSAGES_PER_BATCH,
            starts,
            length_indices[rows],
        )
        batches.append(
            (
                buckets[:, rows],
                score_indices,
                gold[rows],
                gold[gold_rows].T @ adjacency @ gold[gold_rows],
            )
        )
    return batches
