"""Test each pipeline stage on the sample corpus and on edge-case inputs."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from advertmill.llm import queries
from advertmill.llm.personal_data import pattern_spans
from advertmill.scratch import checkpoint_to_parquet
from advertmill.sources.files import input_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    get_sample_data_dir,
    load_sample_labels,
    load_sample_texts,
)
from tests.llm.exact import compute_clusters_and_degrees, words
from tests.support import assert_same_rows, create_df

CONFLICTING_COLUMN_NAMES = (
    "kept score predicted n_words whole spans class_id listed_id n_tokens".split()
)


@pytest.fixture(scope="module")
def tables(spark):
    """Return the sample documents followed by the output of each stage."""
    results = [queries.read_table(spark, get_sample_data_dir())]
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            checkpoint_to_parquet(stage(spark, results[-1], get_sample_data_dir()))
        )
    return results


def collect_texts_by_id(docs) -> dict[int, str]:
    return dict(sorted(docs.select("doc_id", "text").collect()))


def test_stages_before_packing_preserve_document_schema(tables):
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    assert all(table.exceptAll(tables[0]).isEmpty() for table in tables[:4])


def test_filters_drop_only_low_quality_and_short_documents(tables):
    texts = collect_texts_by_id(tables[0])
    filtered_texts = collect_texts_by_id(tables[2])
    for doc_id, quality in load_sample_labels().items():
        assert (doc_id in filtered_texts) == (
            quality == 1 and len(words(texts[doc_id])) >= 50
        )


def test_classifier_alone_drops_low_quality_documents(spark, tables):
    filtered_texts = collect_texts_by_id(
        corpus_pipeline.filter_by_classifier(spark, tables[0], get_sample_data_dir())
    )
    is_correct = [
        (doc_id in filtered_texts) == (quality == 1)
        for doc_id, quality in load_sample_labels().items()
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_deduplication_keeps_first_document_per_cluster(tables):
    before = collect_texts_by_id(tables[2])
    expected_ids = {
        list(before)[index]
        for index, _ in compute_clusters_and_degrees(list(before.values()))
    }
    assert collect_texts_by_id(tables[3]).keys() == expected_ids and len(
        expected_ids
    ) < len(before)


def test_masking_changes_only_texts_with_pii(tables):
    before = collect_texts_by_id(tables[3])
    after = collect_texts_by_id(tables[4])
    pii_doc_ids = {
        doc_id
        for doc_id, text in before.items()
        if pattern_spans(text) or re.search("=|AKIA", text)
    }
    assert (
        {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
        == pii_doc_ids
        != set()
    )
    assert not any(map(pattern_spans, after.values()))
    assert tables[4].where("n_chars != length(text)").isEmpty()


def test_pipeline_packs_all_retained_documents(spark, tables):
    assert_same_rows(tables[5].select("doc_id").distinct(), tables[4].select("doc_id"))
    assert_same_rows(
        corpus_pipeline.run_pipeline(spark, get_sample_data_dir()), tables[5]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tables, name, stage
):
    clean_text = load_sample_texts()[
        min(collect_texts_by_id(tables[4].where("text NOT LIKE '%[%'")))
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (-1, clean_text),
        (-1, clean_text),
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own")) | {
        "lang": F.lit(None).cast("string")
    }
    docs = create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns)
    result = stage(spark, docs, get_sample_data_dir())
    duplicate_rows = [row for row in result.collect() if row.doc_id == -1]
    if name == "packing":
        assert [chunk.token_start for chunk in duplicate_rows].count(0) == 2
    else:
        expected = docs.where("doc_id = -1").take(1 if name == "near_duplicates" else 2)
        assert result.dtypes == docs.dtypes and duplicate_rows == expected


def test_pipeline_handles_empty_tables(spark, tmp_path, tables):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(spark, get_sample_data_dir(), name).limit(0)
        empty_df.write.parquet(input_path(tmp_path, name))
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result.isEmpty() and result.dtypes == tables[5].dtypes
