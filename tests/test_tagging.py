"""Tests for keyword tagging with both inlined and joined dictionaries."""

import pytest

from advertmill import schemas
from advertmill.operators.tagging import (
    PROGRAMMING,
    SKILL,
    Dictionaries,
    explode_labels,
    match_keyword_tokens,
    tag_all_dictionaries,
)
from tests.odd_tables import DICTIONARY_ENTRIES
from tests.support import assert_same_rows, create_df


@pytest.fixture(params=[1_000, 0], ids=["embedded", "joined"])
def dictionaries_of(spark, request):
    return lambda entries: Dictionaries(
        create_df(spark, schemas.DICTIONARIES, entries), request.param
    )


def texts(spark, *descriptions):
    return create_df(
        spark,
        "job_description string",
        [(description,) for description in descriptions],
    )


def test_matches_whole_words_after_removing_punctuation(spark, dictionaries_of):
    expected = [
        ("TQL, adder and GRIDWISE; gridsheet.", "Gridwise", "Adder:TQL", ""),
        ("Adder/TQL", "", "", ""),
        ("K++ developer", "", "K", ""),
        ("ké", "", "", ""),
        ("cinder\u00a0Ørsund indexa", "Cinder:Indexa:Ørsund", "AdderCinder", ""),
        ("Bachelor's or diploma", "", "", "Certificate"),
        (None, "", "", ""),
        (None, "", "", ""),
    ]
    descriptions_df = texts(spark, *(row[0] for row in expected))
    assert_same_rows(
        tag_all_dictionaries(descriptions_df, dictionaries_of(DICTIONARY_ENTRIES)),
        expected,
    )


def test_adds_tag_column_for_each_custom_dictionary(spark, dictionaries_of):
    dictionaries = dictionaries_of(
        [("Soft skill", "kind", "Kindness"), ("skill", "kind", "Other")]
    )
    tagged_df = tag_all_dictionaries(texts(spark, "Be kind"), dictionaries).drop(
        "job_description"
    )
    assert tagged_df.first().asDict() == {
        "skill": "",
        "programming": "",
        "qualification": "",
        "soft_skill_tags": "Kindness",
        "skill_tags": "Other",
    }


def test_match_keyword_tokens_returns_tokens_instead_of_labels(spark, dictionaries_of):
    descriptions_df = texts(spark, "gridwise tql gridsheet tql ")
    dictionaries = dictionaries_of(DICTIONARY_ENTRIES)
    matched_df = match_keyword_tokens(
        descriptions_df, dictionaries, {SKILL: "a", PROGRAMMING: "b"}
    )
    assert_same_rows(matched_df.select("a", "b"), [("gridsheet gridwise", "tql")])


def test_explode_labels_returns_one_row_per_distinct_label(spark, dictionaries_of):
    descriptions_df = texts(spark, "Indexa, cinder, TQL, indexa", None)
    labels_df = explode_labels(
        descriptions_df, dictionaries_of(DICTIONARY_ENTRIES), SKILL
    )
    assert_same_rows(labels_df.select("label"), [("Cinder",), ("Indexa",)])


def test_empty_dictionaries_produce_empty_tags(spark, dictionaries_of):
    tagged_df = tag_all_dictionaries(texts(spark, "a"), dictionaries_of([]))
    assert_same_rows(tagged_df, [("a", "", "", "")])
