"""Test the salary parsing rules against worked examples."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from advertmill.operators.salary import (
    BASIC_RULES,
    CORRECTED_RULES,
    PAY_COLUMNS,
    RULE_SETS,
    STANDARD_RULES,
    compare_pay_rules,
    normalize_salaries,
)
from tests.support import create_df

# Salary text -> (min, max, annual, hourly, daily under STANDARD_RULES; annual under BASIC_RULES).
SALARY_TEST_CASES = {
    None: (0, 0, 0, 0, 0, 0),
    "": (0, 0, 0, 0, 0, 0),
    "Unknown": (0, 0, 0, 0, 0, 0),
    "Competitive package": (0, 0, 0, 0, 0, 0),
    "$120,000 - $140,000": (120000, 140000, 130000, 65, 500, 130000),
    "$100k to $120k + super": (100000, 120000, 110000, 55, 423, 110000),
    "$130 000": (130000, 130000, 130000, 65, 500, 130),
    "$80 - $100 per hour": (158080, 197600, 177840, 90, 684, 177840),
    "$45.50 per hour": (88920, 88920, 88920, 45, 342, 88920),
    "$900 p.d.": (234000, 234000, 234000, 118, 900, 234000),
    "$3,000 per fortnight": (78000, 78000, 78000, 39, 300, 78000),
    "$1,500 per week": (390000, 390000, 390000, 197, 1500, 1500),
    "$400": (400, 400, 400, 0, 1, 400),
    "$120 - $140k": (120000, 140000, 130000, 65, 500, 70060),
    "$130k - 150": (130000, 150000, 140000, 70, 538, 65075),
    "$120,000k": (120000, 120000, 120000, 60, 461, 120000),
    "$90k - $100k - $110k": (100000, 110000, 105000, 53, 403, 105000),
    "$120,000 – $140,000": (120000, 120000, 120000, 60, 461, 120000),
    "Up to $150k": (0, 150000, 75000, 37, 288, 150000),
    "120000 - 140000": (0, 140000, 70000, 35, 269, 140000),
    "$120k - 11% super": (120000, 0, 60000, 30, 230, 120000),
    "$140,000 - $120,000": (140000, 120000000, 60070000, 30399, 231038, 130000),
    "$92.5k": (181792, 181792, 181792, 92, 699, 92),
    "$120 p.a.": (120, 120, 120, 0, 0, 120),
}


def create_salary_df(spark, texts):
    return create_df(spark, "job_salary string", [(text,) for text in texts])


def collect_parsed_salaries(spark, texts, rules):
    rows = normalize_salaries(create_salary_df(spark, texts), rules).collect()
    return {row.job_salary: row for row in rows}


def test_standard_and_basic_rules(spark):
    standard = collect_parsed_salaries(spark, SALARY_TEST_CASES, STANDARD_RULES)
    basic = collect_parsed_salaries(spark, SALARY_TEST_CASES, BASIC_RULES)
    actual = {
        t: (*(standard[t][c] for c in PAY_COLUMNS), basic[t].per_annum)
        for t in SALARY_TEST_CASES
    }
    assert actual == SALARY_TEST_CASES


def test_text_replacements_ignore_word_boundaries(spark):
    cases = {
        "Up to $150k": "up - $150000",
        "$1,500 per week": "$1500 per w",
        "Competitive package": "competitive per yrc000age",
        "1 2 3 TO 4": "12 3 to 4",
        None: "Unknown",
    }
    assert {
        t: row.salary_formatted
        for t, row in collect_parsed_salaries(spark, cases, STANDARD_RULES).items()
    } == cases


def test_corrected_rules_change_only_misparsed_salaries(spark):
    cases = {
        "$92.5k": (92500, True),
        "$92.125k": (92125, True),
        "$1,500 per week": (78000, True),
        "Up to $150k": (150000, True),
        "$140,000 - $120,000": (130000, True),
        "$130k - 150": (140000, False),
        "Competitive": (0, False),
    }
    rows = compare_pay_rules(create_salary_df(spark, cases), CORRECTED_RULES).collect()
    assert {row.job_salary: (row.per_annum, row.changed) for row in rows} == cases


SALARY_FRAGMENTS = [
    "$",
    "-",
    " to ",
    "k",
    ".",
    ",",
    " ",
    "0",
    "7",
    "150",
    "9" * 20,
    "9" * 400,
    "ph",
    "é\n",
]


@pytest.mark.parametrize("rules", RULE_SETS)
@settings(max_examples=3, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(SALARY_FRAGMENTS), max_size=12).map("".join),
        min_size=80,
    )
)
def test_arbitrary_text_parses_without_errors_or_nulls(spark, rules, texts):
    rows_by_text = collect_parsed_salaries(spark, texts, RULE_SETS[rules])
    assert rows_by_text.keys() == set(texts)
    assert all(
        row[column] >= 0 for row in rows_by_text.values() for column in PAY_COLUMNS
    )
