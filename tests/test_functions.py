"""Tests for text, date and JSON column expressions."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from advertmill.functions import dates, documents, text
from advertmill.functions.leaves import leaf_counts, leaf_values
from advertmill.operators.columns import coerce_dates, tags_to_arrays, tags_to_strings
from tests.support import evaluate_column_function, create_df


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.normalize_text,
            {"Café, Adder/TQL.": "café adder tql ", "": "", None: None},
        ),
        (
            text.label_search_term,
            {"KPI-Officer": "Kpi officer", "é-A": "É a", None: "Unknown"},
        ),
        (
            text.normalize_work_type,
            {"Full Time ": "full time ", "A, B": "Mixed", None: None},
        ),
        (text.slug, {" Saint Ébrine": "-saint-ébrine"}),
        (
            text.digits_as_long,
            {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "7\n": None},
        ),
        (
            text.displayed_count,
            {" 1,234\u00a0": 1234, "1 234": None, "-1": None, "": None},
        ),
        (
            text.job_id_in_link,
            {"/job/12?x=/job/3": 12, "/job/a/job/3": None, "/job/12#a": None},
        ),
        (text.split_tags, {" A :B b::A": ["A", "B b"], "": [], " : ": [], None: []}),
        (
            dates.leading_iso_date,
            {"2024-02-29T10": date(2024, 2, 29), "2023-02-29": None},
        ),
        (
            dates.day_first_date,
            {"03/04/2024 23:59:59": date(2024, 4, 3), "03/04/2024": None},
        ),
    ],
)
def test_column_function_returns_expected_values(spark, function, cases):
    assert evaluate_column_function(spark, function, cases) == list(cases.values())


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.text("aZ_9 \t\n,-/'éİß²デ🚀\u00a0\u0301\u200b\x1c\x85"),
        min_size=30,
        max_size=60,
    )
)
def test_normalization_and_tokenization_follow_unicode_rules(spark, texts):
    normalized = evaluate_column_function(spark, text.normalize_text, texts)
    assert normalized == [re.sub(r"\W+", " ", t).lower() for t in texts]
    tokens = evaluate_column_function(
        spark, lambda column: F.array_remove(text.words(column), ""), texts
    )
    assert tokens == [re.sub(r"[^\w\s]", "", t).lower().split() for t in texts]


def test_posted_date_is_parsed_relative_to_scrape_time(spark):
    cases = {
        **dict.fromkeys(["30h ago", "5m ago"], date(2023, 3, 10)),
        **dict.fromkeys(["12d ago", "Posted 12 D AGO"], date(2023, 2, 26)),
        **dict.fromkeys(["1 Feb 2023", "01 FEB 2023"], date(2023, 2, 1)),
        **dict.fromkeys(
            ["2 days ago", "30d+ ago", "30+d ago", "Unknown", "1 Xyz 2023", None]
        ),
        "738588d ago": date(1, 1, 1),
        "738589d ago": None,
    }
    seen_at = F.expr("TIMESTAMP_NTZ '2023-03-10 01:00:00'")
    assert evaluate_column_function(
        spark, lambda c: dates.parse_posted_date(c, seen_at), cases
    ) == list(cases.values())


def test_coerce_dates_uses_per_column_format(spark):
    df = create_df(
        spark, "a string, b timestamp_ntz", [("03/04/2024", datetime(2024, 1, 2, 23))]
    )
    coerced_df = coerce_dates(df, {"a": "dd/MM/yyyy", "b": None})
    assert tuple(coerced_df.first()) == (date(2024, 4, 3), date(2024, 1, 2))


def test_tag_columns_convert_between_strings_and_arrays(spark):
    arrays_df = tags_to_arrays(
        create_df(spark, "tags string", [("b| a||b",)]), "tags", separator="|"
    )
    assert arrays_df.first().tags == ["b", "a", "b"]
    assert tags_to_strings(arrays_df, "tags").first().tags == "b:a:b"


def test_surrogate_keys_do_not_collide_for_similar_composite_keys(spark):
    keys = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ('a","y":"b', None),
        (None, None),
    ]
    df = create_df(spark, "x string, y string", keys + keys)
    assert df.select(text.surrogate_key("x", "y")).distinct().count() == len(keys)


def test_is_valid_json_accepts_only_well_formed_objects_and_arrays(spark):
    valid = ['{"a":1}', ' [1, {"a": null}]\n', '{"a":1,"a":2}']
    # Synthetic malformed payloads.
    invalid = [
        "",
        "7",
        '{"a":1',
        '{"a":1} x',
        "{},{}",
        "{},1] x",
        "{'a':1}",
        '{"a":NaN}',
        "[1,]",
    ]
    df = create_df(spark, "body string", [(body,) for body in [*valid, *invalid, None]])
    result_df = df.select("body", documents.is_valid_json("body"))
    assert dict(result_df.collect()) == {
        body: body in valid for body in [*valid, *invalid, None]
    }


def test_type_mismatch_does_not_affect_other_fields(spark):
    schema = "a struct<b: string>, n bigint, list array<string>, z string"
    cases = {
        '{"a": "text", "n": "7", "list": {"x": [1]}, "z": "é"}': (
            None,
            None,
            None,
            "é",
        ),
        '{"a": [{"b": 1}], "n": 7.0, "list": [{"x": 1}], "z": 1}': (
            None,
            None,
            ['{"x":1}'],
            "1",
        ),
        '{"a": {"b": true}, "n": 1, "n": 7, "list": ""}': (("true",), 7, None, None),
    }
    assert evaluate_column_function(
        spark, lambda c: documents.parse_json_at_path(c, schema), cases
    ) == list(cases.values())


def test_url_parameters_are_decoded_once(spark):
    cases = {
        "/?v=a+b%2520&v=second": "a+b%20",
        "/?av=1&v=%C3%A9#v=2": "é",
        "/?v=%EF%BF%BD": "\ufffd",
        "/?v=%C3": None,
        "/?v=%": None,
        "/?v&v=1": "",
        "/#?v=1": "",
    }
    decoded = evaluate_column_function(
        spark, lambda url: documents.extract_url_parameter(url, "v"), cases
    )
    assert decoded == list(cases.values())


def test_extracts_json_leaves_at_any_depth(spark):
    nested_json = '{"a":' * 200 + "1.0" + "}" * 200
    (values,) = evaluate_column_function(spark, leaf_values, [nested_json])
    assert [tuple(leaf) for leaf in values] == [(".".join("a" * 200), "1.0")]
    counts, invalid_json_counts = evaluate_column_function(
        spark, leaf_counts, ['[{"a":[null,"\\ud800",[2]]}]', "[NaN]"]
    )
    assert [tuple(field) for field in counts] == [("a", 3, 1)]
    assert invalid_json_counts is None
