"""Test report thresholds, tie-breaking and options on handwritten adverts."""

from fractions import Fraction

import pytest

from advertmill.operators.tagging import Dictionaries
from advertmill.reports import combinations, dashboards, demand, pay
from advertmill.reports.selection import PayBand, Selection, filter_adverts
from tests.support import assert_same_rows, create_df

SCHEMA = """search_keywords string, job_location string, job_classification string,
    job_work_type string, job_title string, job_salary string, skill string, programming string,
    qualification string, per_annum double, per_hour double, per_day double"""


def create_adverts_df(spark, *rows):
    return create_df(spark, SCHEMA, rows)


def test_share_denominator_includes_untagged_adverts(spark):
    df = create_adverts_df(
        spark, {"skill": "A:B"}, {"skill": " A :A"}, {"skill": ""}, {}
    )
    assert_same_rows(demand.skill_demand(df), [("A", 2, 50.0, 1), ("B", 1, 25.0, 2)])


def test_ties_sort_by_label_and_shares_round_half_to_even(spark):
    df = create_adverts_df(spark, {"skill": "b:Z:É"}, *[{"skill": ""}] * 799)
    assert_same_rows(
        demand.skill_demand(df, limit=2), [("Z", 1, 0.12, 1), ("b", 1, 0.12, 2)]
    )


@pytest.mark.parametrize("inline_limit", [1_000, 0], ids=["embedded", "joined"])
def test_labels_match_as_substrings_unless_whole_labels_is_set(
    spark, dictionaries, inline_limit
):
    dictionaries = Dictionaries(dictionaries.entries, inline_limit)
    rows = [{"programming": "MokaScript", "per_annum": 1e5}] * 11
    substring_match_df = pay.salary_by_language(
        create_adverts_df(spark, *rows), dictionaries
    )
    assert_same_rows(
        substring_match_df, [("MokaScript", 11, 1e5, 1), ("Moka", 11, 1e5, 2)]
    )
    exact_match_df = pay.salary_by_language(
        create_adverts_df(spark, *rows), dictionaries, whole_labels=True
    )
    assert_same_rows(exact_match_df, [("MokaScript", 11, 1e5, 1)])
    assert pay.salary_by_language(
        create_adverts_df(spark, *rows[1:]), dictionaries
    ).isEmpty()


def test_histogram_bin_edges(spark):
    df = create_adverts_df(
        spark, *({"per_annum": amount} for amount in (9.9, 10.0, 19.9, 40.0, 40.1))
    )
    histogram = pay.salary_histogram(df, bins=3, band=PayBand(10, 40))
    assert_same_rows(histogram, [(1, 10, 20, 2), (2, 20, 30, 0), (3, 30, 40, 1)])
    with pytest.raises(ValueError):
        pay.salary_histogram(df, bins=7)


def test_excluded_phrases_count_towards_limit(spark):
    texts = ["Base 55k", "Base 55k", "Fair", "Good", "$$$", "Unknown"]
    df = create_adverts_df(
        spark, *({"job_salary": text, "per_annum": 0.0} for text in texts)
    )
    assert_same_rows(pay.undisclosed_salary_phrases(df, limit=2), [("Fair", 1)])


def test_title_pattern_is_case_insensitive_for_unicode(spark):
    titles = ("INGÉNIEUR", "Chef", None)
    df = create_adverts_df(
        spark, *({"job_title": title, "per_annum": 5e4} for title in titles)
    )
    assert filter_adverts(df, Selection(), title_pattern="ingé|dev").count() == 1
    assert filter_adverts(df, Selection()).count() == 3


def test_dashboard_is_empty_when_selection_matches_no_adverts(spark):
    df = create_adverts_df(spark, {"skill": "A", "job_title": "T", "per_annum": 1e5})
    assert dashboards.skills_dashboard(df, Selection(job_location="Nowhere")).isEmpty()


def test_frequent_itemsets_support_threshold_is_inclusive(spark):
    df = create_adverts_df(
        spark, *[{"skill": "A:B"}] * 7, *[{"skill": "C"}] * 6, *[{}] * 87
    )
    itemsets_df = combinations.frequent_skill_sets(df, min_share=Fraction(7, 100))
    expected = [
        ("Skill/A", 1, 7, 7.0),
        ("Skill/B", 1, 7, 7.0),
        ("Skill/A:Skill/B", 2, 7, 7.0),
    ]
    assert_same_rows(itemsets_df, expected)
