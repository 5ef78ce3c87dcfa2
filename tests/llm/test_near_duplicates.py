"""Test the similarity join against a brute-force comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from advertmill.llm import cliques, near_duplicates, queries, tiles
from advertmill.llm.arrays import Ragged
from advertmill.llm.chosen_paths import ChosenPathLSH
from advertmill.llm.near_duplicates import drop_near_duplicates, jaccard_join
from advertmill.llm.shingles import (
    compute_intersection_sizes,
    build_shingle_sets,
    compute_minhash_signatures,
)
from advertmill.operators import sizing
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_prose,
    get_sample_data_dir,
    load_sample_texts,
)
from tests.llm.exact import compute_clusters_and_degrees, jaccard_similarity, shingles
from tests.support import assert_same_rows, create_df


def generate_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}-{number}" for number in range(start, stop))


CLUSTER_TEXTS = [
    replace_random_words(generate_prose(1), 1 + seed % 4, seed) for seed in range(120)
]
CHAIN_TEXTS = [
    generate_numbered_words("link", start, start + 104) for start in range(0, 300, 10)
]
SHARED_PASSAGE_TEXTS = [
    f"{generate_prose(2, 100)} {generate_prose(seed, 60)}" for seed in range(10, 310)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *CLUSTER_TEXTS,
    *CLUSTER_TEXTS[:5],
    CLUSTER_TEXTS[0].upper(),
    *CHAIN_TEXTS,
    *SHARED_PASSAGE_TEXTS,
]


def test_join_query_finds_all_similar_pairs(spark):
    result = queries.near_duplicate_classes(spark, get_sample_data_dir())
    assert collect_by_doc_id(
        result, "class_id", "n_links"
    ) == compute_clusters_and_degrees(load_sample_texts())


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_clusters_chains_and_edge_cases_match_reference(spark, threshold):
    result = jaccard_join(
        create_documents_df(spark, TEXTS), ChosenPathLSH(threshold, recall=0.99999)
    )
    assert collect_by_doc_id(
        result, "class_id", "n_links"
    ) == compute_clusters_and_degrees(TEXTS, threshold)


def test_large_data_code_paths_match_reference(spark, monkeypatch, as_on_large_data):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 16)
    monkeypatch.setattr(cliques, "HUGE_BUCKET", 3)
    monkeypatch.setattr(sizing, "BROADCAST_BYTE_LIMIT", -1)
    result = jaccard_join(
        create_documents_df(spark, TEXTS), ChosenPathLSH(recall=0.99999, small_bucket=4)
    )
    assert collect_by_doc_id(
        result, "class_id", "n_links"
    ) == compute_clusters_and_degrees(TEXTS)


@pytest.fixture
def screened(monkeypatch):
    """Lower the bucket and tile size limits, and record how many rows each join sends to screening."""
    row_counts = []

    def screen_spy(df, min_agreement):
        row_counts.append(df.count())
        return tiles.screen(df, min_agreement)

    monkeypatch.setattr(cliques, "HUGE_BUCKET", 400)
    monkeypatch.setattr(tiles, "BLOCK_SETS", 100)
    monkeypatch.setattr(near_duplicates, "screen", screen_spy)
    return row_counts


def test_near_threshold_variants_of_absent_template_skip_pairwise_screening(
    spark, screened
):
    template, n_docs = generate_prose(1), 2_000
    texts = [replace_random_words(template, 2, seed) for seed in range(n_docs)]
    assert 0.8 < jaccard_similarity(shingles(texts[0]), shingles(texts[1])) < 0.85
    result = jaccard_join(create_documents_df(spark, texts))
    assert_same_rows(
        result.groupBy("class_id", "n_links").count(), [(0, n_docs - 1, n_docs)]
    )
    assert screened == [0]


def test_screening_scales_linearly_on_large_cluster(spark, screened):
    template, n_docs = generate_prose(1, 120), 3_000
    near_duplicates_df = spark.range(1, n_docs + 1).selectExpr(
        "id AS doc_id", f"'{template} ' || id AS text"
    )
    result = jaccard_join(
        near_duplicates_df.union(
            create_documents_df(spark, [replace_random_words(template, 2, 0)])
        )
    )
    assert_same_rows(
        result.groupBy("class_id", "n_links").count(), [(0, n_docs, n_docs + 1)]
    )
    assert screened[0] < 2 * ChosenPathLSH().runs * n_docs


def test_matches_pairs_at_threshold_but_not_below(spark):
    def make_pair(prefix: str, shared_shingles: int) -> list[str]:
        return [
            generate_numbered_words(prefix, 0, 104),
            generate_numbered_words(prefix, 0, shared_shingles + 4),
        ]

    texts = [
        text
        for n in range(3_000)
        for text in make_pair(f"w{n}", 80 if n < 2_000 else 79)
    ]
    degrees = collect_by_doc_id(
        jaccard_join(create_documents_df(spark, texts)), "n_links"
    )
    assert sum(degrees[:4_000]) >= 0.999 * 4_000 and not any(degrees[4_000:])


def test_splits_sparse_buckets_but_not_dense_buckets(spark):
    def find_large_buckets(texts: list[str], passes: int) -> set:
        signatures = enumerate(
            compute_minhash_signatures(build_shingle_sets(pa.array(texts), 5))
        )
        rows = [(doc_id, 1, signature.tobytes()) for doc_id, signature in signatures]
        signatures_df = create_df(
            spark, "doc_id long, size long, signature binary", rows
        )
        buckets = ChosenPathLSH(small_bucket=30, passes=passes).buckets(signatures_df)
        return set(buckets.where("members > 30").select("bucket").collect())

    sparse = find_large_buckets(SHARED_PASSAGE_TEXTS, 1)
    dense = find_large_buckets(CLUSTER_TEXTS, 1)
    assert sparse and sparse.isdisjoint(find_large_buckets(SHARED_PASSAGE_TEXTS, 3))
    assert dense and dense <= find_large_buckets(CLUSTER_TEXTS, 3)


def test_higher_recall_requires_more_runs():
    runs = [ChosenPathLSH(recall=recall).runs for recall in (0.5, 0.9, 0.999)]
    assert runs == sorted(set(runs)) and ChosenPathLSH(threshold=1).runs == 1
    with pytest.raises(ValueError):
        ChosenPathLSH(recall=1)


def test_intersection_sizes_match_numpy():
    rng = np.random.default_rng(1)
    sets = [
        np.unique(rng.integers(30_000, size=size)) for size in [0, 1, *[2_000] * 150]
    ]
    all_sets, first_sets = (
        Ragged.of_lists(pa.array(arrays)) for arrays in (sets, sets[:9])
    )
    expected = np.array(
        [[len(np.intersect1d(left, right, True)) for right in sets] for left in sets]
    )
    assert (compute_intersection_sizes(all_sets, all_sets) == expected).all()
    assert (compute_intersection_sizes(first_sets, all_sets) == expected[:9]).all()


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    expected = [
        (-3, text_a, "a", None),
        (7, text_b, "c", 1),
        (None, text_a, "d", 2),
        (9, None, None, 3),
    ]
    duplicates = [
        (4, replace_random_words(text_a, 1, 0), "b", 0),
        expected[1],
        (7, text_b, "z", 1),
        (10, "", "e", 4),
    ]
    docs = create_df(
        spark, f"{DOCUMENT_SCHEMA}, class_id string, whole long", expected + duplicates
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(result, expected)
    assert jaccard_join(docs.limit(0)).isEmpty()
