"""Quality filtering with heuristic rules and a likelihood ratio against a trusted corpus.

Unigrams and bigrams are hashed into buckets, and one multinomial is estimated from the trusted
documents and another from the whole raw corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). A document's score is the mean log-likelihood ratio of its n-grams
under the two distributions. It is 0 for text that is equally frequent in both, and strongly
negative for text that is frequent in the raw corpus but absent from the trusted subset.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.llm.arrays import (
    Ragged,
    run_start_mask,
    split_at_mask,
    hash_strings,
    hash_windows,
)
from advertmill.llm.batches import (
    iter_bounded_slices,
    sanitize_text,
    with_arrow_columns,
)
from advertmill.llm.text_statistics import TextStatistics

BUCKET_BITS = 18

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACE, _WORD, _MARK = range(3)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if bytes([byte]).isspace()
        else _WORD if byte > 127 or chr(byte).isalnum() else _MARK
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. They do not depend on corpus size."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def apply_quality_rules(
    docs: DataFrame,
    weights: np.ndarray,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Evaluate the quality rules for each row, using the weights from `fit_log_ratios`.

    Adds the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`, then
    `base_failed` (too short or too repetitive), `kept` (passes both the base rules and the
    `log_ratio` threshold) and `log_ratio`. Thresholds are inclusive. Null and empty texts get 0 for
    all metrics and fail as too short. Long texts are not truncated, and duplicate rows get
    identical results. Existing columns with these names are replaced.
    """

    def evaluate_batch(texts: pa.Array) -> list[np.ndarray]:
        statistics = TextStatistics(texts)
        counts = {name: getattr(statistics, name) for name in _BASE_COUNTS}
        too_short = counts["n_words"] < rules.min_words
        repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        base_failed = too_short | repetitive
        log_ratio = mean_log_ratio(texts, weights)
        passed = ~base_failed & (log_ratio >= rules.min_log_ratio)
        return [*counts.values(), base_failed, passed, log_ratio]

    schema = "".join(f"{name} long, " for name in _BASE_COUNTS)
    schema += "base_failed boolean, kept boolean, log_ratio double"
    return with_arrow_columns(docs, sanitize_text(text), evaluate_batch, schema)


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, prior_count: float = 10.0, text: str = "text"
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in `trusted` to its probability in `raw`.

    Both sets of counts are scaled to the smaller corpus and smoothed by adding `prior_count`, so
    rare n-grams get weights near 0. If either DataFrame is empty, all weights are 0. Counts are
    pre-aggregated per partition, and only the 2^18 bucket totals are collected to the driver.
    """
    trusted_counts = _count_buckets(trusted, text)
    raw_counts = _count_buckets(raw, text)
    min_total = min(trusted_counts.sum(), raw_counts.sum())
    observed, expected = (
        c * min_total / max(c.sum(), 1) for c in (trusted_counts, raw_counts)
    )
    return np.log((observed + prior_count) / (expected + prior_count))


def mean_log_ratio(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the mean weight of each text's n-grams, or 0 if it has none."""
    ngrams = hash_ngrams(texts)
    total = sum(buckets.sums(weights[buckets.values], np.float64) for buckets in ngrams)
    return total / np.maximum(sum(buckets.lengths for buckets in ngrams), 1)


def hash_ngrams(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Hash each text's unigrams and bigrams into buckets. A run of punctuation is one token."""
    text_bytes = Ragged.of_strings(texts)
    classes = np.frombuffer(
        text_bytes.values.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    tokens = split_at_mask(text_bytes, run_start_mask(classes), classes != _SPACE)
    token_hashes = hash_strings(tokens.distinct).take(tokens.values)
    unigrams, bigrams = (
        Ragged((ngram_hashes >> 64 - BUCKET_BITS).view(np.int64), tokens.offsets)
        for ngram_hashes in (token_hashes, hash_windows(token_hashes, 2))
    )
    return unigrams, bigrams.where(tokens.windows_fit(2))


def _count_buckets(docs: DataFrame, text: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for batch in batches:
            for texts in iter_bounded_slices(batch[0]):
                for buckets in hash_ngrams(texts):
                    counts += np.bincount(buckets.values, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select(sanitize_text(text)).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(2**BUCKET_BITS)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts
