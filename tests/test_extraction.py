"""Tests for JSON parsing edge cases, with hand-written expected rows."""

import pytest

from advertmill.functions.leaves import leaf_values
from advertmill.operators.api import flatten_related_searches, flatten_search_results
from advertmill.operators.pages import extract_job_records
from advertmill.operators.payloads import profile_payload_fields
from advertmill.plans.landing import load_saved_responses
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    make_response,
    create_responses_df,
    make_results_page,
)


def test_string_elements_are_not_parsed_as_json_objects(spark):
    items = ['{"id":9}', {"id": 8, "title": '{"a": "b"}, "c":'}, ' {"id":7}']
    suggestions = ["{oops", {"keywords": "{a", "totalJobs": 2}, '{"keywords":"b"}']
    responses_df = create_responses_df(
        spark,
        make_response(1, "search_api", {"data": items}),
        make_response(2, "search_api", r'{"data": ["\u007b\"id\":6}"]}'),
        make_response(3, "related_api", {"relatedSearches": suggestions}),
    )
    adverts_df = flatten_search_results(responses_df).select(
        "seq", "pos", "job_id", "job_title"
    )
    null_id_rows = [(1, 1, None, None), (1, 3, None, None), (2, 1, None, None)]
    assert_same_rows(adverts_df, [(1, 2, 8, '{"a": "b"}, "c":'), *null_id_rows])
    assert_same_rows(
        flatten_related_searches(responses_df).select("pos", "keywords"), [(2, "{a")]
    )


def test_preserves_numeric_literals_in_page_state(spark):
    numbers = [
        "120000.50",
        "12345678.5",
        "1e3",
        "-0",
        "-1.0E+2",
        "123456789012345678901234",
    ]
    pages = (
        '<script data-automation="server-state">\nwindow.SK_DL = '
        f'{{"jobTitle": "Grade \\"1.50\\"", "jobId": 7, "jobSalary":{number}}};\n</script>'
        for number in numbers
    )
    responses_df = create_responses_df(
        spark, *(make_response(seq, "job_page", page) for seq, page in enumerate(pages))
    )
    records_df = extract_job_records(responses_df).select(
        "job_id", "job_title", "job_salary"
    )
    assert_same_rows(records_df, [(7, 'Grade "1.50"', number) for number in numbers])


def test_parses_deeply_nested_json(spark):
    nested_json = (
        '{"a":' + "[" * 30_000 + '{"b]":null},1.50' + "]" * 30_000 + ',"c":true}'
    )
    fields_df = profile_payload_fields(
        create_responses_df(spark, make_response(1, "search_api", nested_json))
    )
    assert_same_rows(
        fields_df.select("field_path", "null_leaves"), [("a.b]", 1), ("a", 0), ("c", 0)]
    )
    malformed = [
        nested_json[:-1],
        nested_json + "]",
        nested_json.replace("null", "NaN"),
        nested_json.replace("}", "]", 1),
    ]
    assert evaluate_column_function(spark, leaf_values, malformed) == [None] * len(
        malformed
    )


def test_load_saved_responses_lists_every_response_file(spark, tmp_path):
    files = {
        "1.json": '{"data":\n[{"id": 5, "title": "Café"},\n{"id": "x"}]}',
        "june/a b+%.html": make_results_page(0, [7])["body"],
        "empty.json": "",
        "cut.json": '{"data": [{"id": 5}',
        "_hidden.json": "{}",
        "notes.txt": "not a response",
    }
    input_dir = tmp_path / "saved here"
    (input_dir / "june").mkdir(parents=True)
    for name, body in files.items():
        (input_dir / name).write_text(body, "utf-8")
    rows_without_size = [
        ("1.json", 1, 5, "Café"),
        ("1.json", 2, None, None),
        ("june/a b+%.html", 1, 7, "Title 7"),
        ("empty.json", 0, None, None),
        ("cut.json", 0, None, None),
    ]
    expected = [(*row, len(files[row[0]].encode())) for row in rows_without_size]
    expected.append(("_hidden.json", 0, None, None, None))
    assert_same_rows(load_saved_responses(spark, str(input_dir)), expected)
    with pytest.raises(FileNotFoundError):
        load_saved_responses(spark, str(tmp_path / "mistyped"))
