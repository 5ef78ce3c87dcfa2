"""Contract tests shared by all operators that add columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from advertmill.llm.boosting import fit_boosted_trees
from advertmill.llm.encoding import round_trip
from advertmill.llm.fingerprints import Fingerprinter
from advertmill.llm.main_text import extract_main_text
from advertmill.llm.personal_data import find_personal_data
from advertmill.llm.quality_classifier import score_quality
from advertmill.llm.quality_rules import BUCKET_BITS, apply_quality_rules
from advertmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from advertmill.llm.token_counts import count_tokens
from advertmill.llm.vocabulary import resolve_tokenizer_path
from tests.support import assert_same_rows, create_df

OPERATORS = {
    "counts": lambda df: count_tokens(
        df, resolve_tokenizer_path(BYTE_TOKENIZER), "body"
    ),
    "round_trip": lambda df: round_trip(
        df, resolve_tokenizer_path(WORD_TOKENIZER), "body"
    ),
    "fingerprints": lambda df: Fingerprinter().add_fingerprints(df, "body"),
    "personal_data": lambda df: find_personal_data(df, text="body"),
    "classifier": lambda df: score_quality(
        df, fit_boosted_trees(np.zeros(0), np.zeros(0)), "body"
    ),
    "rules": lambda df: apply_quality_rules(df, np.zeros(2**BUCKET_BITS), text="body"),
    "main_text": lambda df: extract_main_text(df, html="body"),
}


@pytest.fixture(params=OPERATORS)
def operator(request):
    return OPERATORS[request.param]


@pytest.fixture
def rows(spark):
    values = [
        (1, "<h1>a b", "x"),
        (1, "<h1>a b", "x"),
        (None, None, None),
        (2, "", "y"),
    ]
    return create_df(spark, "doc_id long, body string, `dotted.name` string", values)


def test_preserves_input_rows_and_columns(operator, rows):
    assert_same_rows(operator(rows).select("doc_id", "body", "`dotted.name`"), rows)


def test_overwrites_existing_output_columns(operator, rows):
    expected = operator(rows)
    conflicting_df = rows.withColumns(dict.fromkeys(expected.columns[3:], F.lit("old")))
    assert operator(conflicting_df).dtypes == expected.dtypes
    assert_same_rows(operator(conflicting_df), expected)


def test_empty_input_has_same_output_schema(operator, rows):
    result = operator(rows.repartition(2).where("rand() > 1"))
    assert result.collect() == [] and result.dtypes == operator(rows).dtypes


def test_treats_null_as_empty_and_replaces_invalid_utf8(spark, operator):
    def apply_operator(*text_exprs: str):
        df = spark.range(1).selectExpr(
            f"explode(array({', '.join(text_exprs)})) AS body"
        )
        return operator(df).drop("body")

    assert_same_rows(
        apply_operator("NULL", "string(X'61FF62')"), apply_operator("''", "'a�b'")
    )
