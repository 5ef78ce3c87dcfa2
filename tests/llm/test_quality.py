"""Test quality rules against reference counts, and the classifier's held-out accuracy."""

import math
import re
from collections import Counter
from itertools import chain
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from advertmill.llm import queries
from advertmill.llm.boosting import BoostingParams, fit_boosted_trees
from advertmill.llm.quality_classifier import fit_quality_classifier, score_quality
from advertmill.llm.quality_rules import (
    BUCKET_BITS,
    apply_quality_rules,
    fit_log_ratios,
    mean_log_ratio,
)
from advertmill.sources.files import input_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
    get_sample_data_dir,
    load_sample_labels,
    load_sample_texts,
    generate_random_texts,
)
from tests.llm.exact import words
from tests.support import create_df

BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
ZERO_WEIGHTS = np.zeros(2**BUCKET_BITS)


def base_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic prose with noise symbols inserted between words."""
    return [" | ", "### ", "!! "][seed % 3].join(generate_prose(seed).split())


def test_counts_match_reference(spark):
    fragments = [
        "a ",
        "b ",
        "a b c ",
        "é",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        " ",
        "#<",
        "😀",
    ]
    half_repeated = " ".join(map(str, [*range(25), *range(25), *range(100, 150)]))
    boundary_texts = [
        generate_prose(1, 49),
        generate_prose(1, 50),
        half_repeated,
        half_repeated[:-4],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *generate_random_texts(fragments, 2_000, 40),
    ]
    result = apply_quality_rules(create_documents_df(spark, texts), ZERO_WEIGHTS)
    expected = [(*counts, not counts[-1]) for counts in map(base_counts, texts)]
    assert collect_by_doc_id(result, *BASE_COLUMNS, "kept") == expected


def test_log_ratio_matches_unhashed_multinomials(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    texts = ["a b, c a b", "b c é", "a!! b!! c!!", "", "c"]
    trusted_counts, raw_counts = (
        Counter(chain(*map(extract_ngrams, corpus))) for corpus in (texts[:2], texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((trusted_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
        for ngram in raw_counts
    }
    expected = [
        mean([log_ratios[ngram] for ngram in extract_ngrams(text)] or [0])
        for text in texts
    ]
    weights = fit_log_ratios(
        create_documents_df(spark, texts[:2]),
        create_documents_df(spark, texts),
        prior_count=1,
    )
    assert mean_log_ratio(pa.array(texts), weights).tolist() == pytest.approx(expected)


@pytest.mark.parametrize("size", [60, 3_000])
def test_default_threshold_filters_low_quality_text_at_any_corpus_size(spark, size):
    docs = create_documents_df(
        spark,
        [
            generate_low_quality_text(n) if n % 7 == 0 else generate_prose(n)
            for n in range(size)
        ],
    )
    weights = fit_log_ratios(docs.where("doc_id % 7 IN (1, 2)"), docs)
    assert collect_by_doc_id(apply_quality_rules(docs, weights), "kept") == [
        n % 7 > 0 for n in range(size)
    ]


def test_empty_training_data_yields_neutral_models(spark):
    docs = create_documents_df(spark, [generate_prose(1), None])
    labels = create_df(spark, "doc_id long, quality int", [])
    assert not fit_log_ratios(docs.limit(0), docs).any()
    assert not fit_log_ratios(docs, docs.limit(0)).any()
    scored = score_quality(docs, fit_quality_classifier(docs, labels))
    assert collect_by_doc_id(scored, "score", "predicted") == [(0.5, 1)] * 2


def test_rule_query_keeps_exactly_high_quality_documents_passing_base_rules(spark):
    rows = collect_by_doc_id(
        queries.quality_verdicts(spark, get_sample_data_dir()), *BASE_COLUMNS, "kept"
    )
    assert [row[:-1] for row in rows] == [
        base_counts(text) for text in load_sample_texts()
    ]
    for doc_id, quality in load_sample_labels().items():
        *_, base_failed, kept = rows[doc_id]
        assert kept == (quality == 1 and not base_failed)


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(1).normal(size=(3_000, 4))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 1] > -0.5)).astype(float)
    model = fit_boosted_trees(
        samples[:2_000], labels[:2_000], BoostingParams(feature_share=1)
    )
    scores = model.probabilities(samples[2_000:])
    assert np.mean((scores >= 0.5) == labels[2_000:]) > 0.97
    for sample, score in zip(samples[2_000:2_020], scores):
        log_odds = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            log_odds += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_classifier_handles_edge_case_labels_and_any_partitioning(spark):
    docs = create_documents_df(
        spark,
        [
            generate_prose(n) if n % 4 else generate_low_quality_text(n)
            for n in range(400)
        ]
        + EDGE_CASE_TEXTS,
    )
    valid_labels = [(n, int(n % 4 > 0)) for n in range(200)]
    edge_case_labels = [(None, 1), (201, None), (202, 7), (0, 1), (10**6, 0)]
    labels = create_df(
        spark, "doc_id long, quality int", valid_labels * 2 + edge_case_labels
    )
    scores, repartitioned_scores = (
        collect_by_doc_id(
            score_quality(
                docs, fit_quality_classifier(train_df, labels, max_examples=120)
            ),
            "score",
        )
        for train_df in (docs, docs.union(docs).repartition(5))
    )
    assert (
        scores == repartitioned_scores
        and all(0 < score < 1 for score in scores)
        and scores[400] == scores[401]
    )
    assert [score >= 0.5 for score in scores[200:400]] == [
        n % 4 > 0 for n in range(200, 400)
    ]


def test_score_query_is_accurate_on_held_out_labels_without_leakage(spark, tmp_path):
    result = queries.quality_scores(spark, get_sample_data_dir())
    rows = collect_by_doc_id(result, "held_out", "predicted", "score")
    held_out = [
        (rows[n][1], quality)
        for n, quality in load_sample_labels().items()
        if rows[n][0]
    ]
    for label in (0, 1):
        assert (
            mean(
                predicted == label
                for predicted, true_label in held_out
                if true_label == label
            )
            >= 0.9
        )

    flipped_quality = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    docs, labels = (
        queries.read_table(spark, get_sample_data_dir(), t)
        for t in ("documents", "labels")
    )
    docs.write.parquet(input_path(tmp_path, "documents"))
    labels.withColumn("quality", flipped_quality).write.parquet(
        input_path(tmp_path, "labels")
    )
    assert (
        collect_by_doc_id(
            queries.quality_scores(spark, tmp_path), "held_out", "predicted", "score"
        )
        == rows
    )
