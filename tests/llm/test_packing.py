"""Test that sequence packing places each token exactly once, pads little and follows best fit."""

import random
from collections import defaultdict

import pytest

from advertmill.llm import queries
from advertmill.llm.packing import (
    SEQUENCE_LENGTHS,
    best_fit_decreasing,
    build_packed_sequences,
    pack_documents,
    estimate_training_costs,
)
from tests.llm.corpus import collect_by_doc_id, get_sample_data_dir
from tests.support import assert_same_rows, create_df

TOKEN_COUNT_SCHEMA = "doc_id long, n_tokens long"


def sum_contiguous_spans(spans: list[tuple[int, int]]) -> int:
    """Assert that the (start, size) spans are contiguous from 0 and return their total size."""
    end = 0
    for start, size in sorted(spans):
        assert start == end and size > 0
        end += size
    return end


def validate_packing_and_get_fill_ratio(chunks: list, doc_sizes: list[int]) -> float:
    """Validate a packing against the document sizes and return the non-padding fraction."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in chunks:
        by_document[chunk.doc_id].append((chunk.token_start, chunk.n_tokens))
        sequence_key = chunk.sequence_id, chunk.sequence_length
        by_sequence[sequence_key].append((chunk.sequence_offset, chunk.n_tokens))
    assert [
        sum_contiguous_spans(by_document[doc_id]) for doc_id in range(len(doc_sizes))
    ] == doc_sizes
    assert len(chunks) == sum(-(-size // max(SEQUENCE_LENGTHS)) for size in doc_sizes)
    assert len(by_sequence) == len({sequence_id for sequence_id, _ in by_sequence})
    for (_, length), spans in by_sequence.items():
        assert length == min(
            n for n in SEQUENCE_LENGTHS if n >= sum_contiguous_spans(spans)
        )
    return sum(doc_sizes) / sum(length for _, length in by_sequence)


def test_best_fit_opens_cheapest_length_and_shrinks_last_bin():
    costs = {4: 5.0, 10: 10.0, 20: 30.0}
    bin_indices, offsets, lengths = best_fit_decreasing([15, 7, 6, 4, 3, 3, 3], costs)
    assert bin_indices == [0, 1, 2, 2, 1, 0, 3] and offsets == [0, 0, 0, 6, 7, 15, 0]
    assert lengths == [20, 10, 10, 4]


def test_sharded_fill_ratio_is_close_to_global_packing(spark):
    rng = random.Random(1)
    sizes = [1 + int(rng.lognormvariate(6, 1.2)) for _ in range(20_000)] + [
        700
    ] * 10_000
    sizes += [8_192, 8_193, 1_000_000]
    docs = create_df(spark, TOKEN_COUNT_SCHEMA, enumerate(sizes))
    chunks = pack_documents(docs).collect()
    _, _, lengths = best_fit_decreasing(
        sorted((c.n_tokens for c in chunks), reverse=True), estimate_training_costs()
    )
    assert (
        validate_packing_and_get_fill_ratio(chunks, sizes)
        > sum(sizes) / sum(lengths) - 0.001
    )
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) == 8
    assert_same_rows(pack_documents(docs.repartition(3)), chunks)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, 0), (2, 0, 0), (3, -5, 0), (None, 6, 0), (4, 3, 0), (4, 3, 0)]
    docs = create_df(spark, f"{TOKEN_COUNT_SCHEMA}, sequence_id long", rows)
    expected = [
        (None, 0, 6, 0, 0, 10, 6),
        (4, 0, 3, 0, 6, 10, 3),
        (4, 0, 3, 1, 0, 4, 3),
    ]
    assert_same_rows(pack_documents(docs, {4: 5, 10: 10}), expected)
    assert pack_documents(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(docs, {})


def test_duplicate_rows_do_not_skew_shards(spark):
    duplicates = spark.range(9_000).selectExpr("1 AS doc_id", "100 AS n_tokens")
    shards = pack_documents(duplicates, shard_pieces=1_000).selectExpr(
        "sequence_id >> 32 AS shard"
    )
    shard_sizes = [size for _, size in shards.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 9_000 and max(shard_sizes) < 1_200


def test_packing_query_includes_all_tokens_and_eos(spark):
    counts = collect_by_doc_id(
        queries.token_counts(spark, get_sample_data_dir()), "n_tokens"
    )
    chunks = queries.packed_sequences(spark, get_sample_data_dir()).collect()
    assert (
        validate_packing_and_get_fill_ratio(chunks, [count + 1 for count in counts])
        > 0.99
    )


def test_packed_sequences_contain_each_chunk_at_its_offset(spark):
    rows = [(n, list(range(100 * n + 1, 100 * n + 1 + n))) for n in range(40)]
    rows += [rows[5], (5, [7, 7]), (None, [8, 9, 8]), (50, None)]
    docs = create_df(spark, "doc_id long, ids array<int>", rows).selectExpr(
        "*", "'x' AS pieces"
    )
    plan = pack_documents(
        docs.selectExpr("doc_id", "size(ids) AS n_tokens"), {8: 9.0, 16: 17.0}
    )
    actual = []
    for _, ids, chunks in build_packed_sequences(plan, docs, pad_id=0).collect():
        n_tokens = sum(chunk.n_tokens for chunk in chunks)
        assert len(ids) == (8 if n_tokens <= 8 else 16) and not any(ids[n_tokens:])
        actual += [
            (doc_id, ids[offset : offset + size]) for offset, size, doc_id in chunks
        ]
    expected = [
        (doc_id, ids[start : start + 16])
        for doc_id, ids in rows
        for start in range(0, len(ids or []), 16)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_pads_chunks_with_missing_tokens(spark):
    plan = pack_documents(
        create_df(spark, "doc_id long, n_tokens long", [(1, 3), (2, 2)]), {6: 1.0}
    )
    docs = create_df(spark, "doc_id long, ids array<int>", [(2, [4, 5])])
    assert build_packed_sequences(plan, docs, pad_id=9).first().ids == [
        9,
        9,
        9,
        4,
        5,
        9,
    ]
    assert build_packed_sequences(plan.limit(0), docs, pad_id=9).isEmpty()
