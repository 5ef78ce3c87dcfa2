"""Test reports aggregated over all facet selections: edge-case results and shuffle volume."""

from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import pytest
from pyspark.sql import functions as F

from advertmill.reports.dashboards import (
    DEFAULT_TITLE_LIMIT,
    skills_dashboard_by_selection,
)
from advertmill.reports.demand import demand_by_all_facets
from advertmill.reports.selection import (
    FACETS,
    MARKET,
    split_markets_by_size,
    cube_by_facets,
)
from advertmill.session import temporary_settings
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("as_on_large_data")

SCHEMA = """search_keywords string, job_location string, job_classification string,
    job_work_type string, job_title string, per_annum double, skill string, programming string,
    qualification string"""

# These adverts are synthetic test data.
EDGE_CASE_ADVERTS = [
    *[("Analyst", "North", "Banks", "full", "Clerk", 7e4, "A:B", "P", "Certificate")]
    * 3,
    (
        "Analyst",
        "North",
        "Banks",
        "part",
        "Aide",
        7e4,
        " A :A",
        "",
        "Certificate:Higher Degree",
    ),
    ("Analyst", "North", None, "full", "Chief", 2e5, "", "P:Q", ""),
    ("Analyst", None, "Banks", None, None, 9e4, None, None, None),
    (None, "North", "Shops", "full", "x" * 35 + "y", 5e4, "B", "Q", "Higher Degree"),
    (None, "South", "Shops", "full", "x" * 35 + "z", 6e4, "b:Z", "", ""),
    ("Cook", "South", "Shops", "part", "Unpaid", 0.0, "A", "", ""),
    ("Cook", "West", "Shops", "part", "Misread", 6e5, "", "", ""),
    ("Cook", "East", "Shops", "part", None, 8e4, "", "", ""),
    ("All", "", "", "", "", 1e5, "A", "A", ""),
    (None,) * 9,
]


@pytest.fixture(params=[1, 4, 16], ids=["small markets", "both kinds", "large markets"])
def odd_adverts(spark, request):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(request.param)}
    ):
        yield create_df(spark, SCHEMA, EDGE_CASE_ADVERTS)


@pytest.fixture
def many_adverts(spark):
    """Return adverts across many markets, skewed so that 20% share one role and location."""
    return spark.range(5_000).selectExpr(
        "if(id % 5 = 0, 'hot', string(id % 23)) AS search_keywords",
        "if(id % 5 = 0, 'hot', string(id % 31)) AS job_location",
        "string(id % 3) AS job_classification",
        "string(id % 2) AS job_work_type",
        "string(id % 107) AS job_title",
        "5e4 + id AS per_annum",
        "concat('a', id % 7, ':b', id % 11) AS skill",
        "string(id % 13) AS programming",
        "'' AS qualification",
    )


def group_by_selection(adverts) -> dict[tuple, list]:
    groups = defaultdict(list)
    for advert in adverts.collect():
        for selection in product(*({advert[facet], None} for facet in FACETS)):
            groups[selection].append(advert)
    return groups


def count_labels(adverts: list, tag_column: str) -> Counter:
    label_sets = (
        {label.strip() for label in (advert[tag_column] or "").split(":")}
        for advert in adverts
    )
    return Counter(label for labels in label_sets for label in labels if label)


def highest_class(advert) -> str:
    qualifications = (advert.qualification or "").split(":")
    return next(
        (name for name in ("Higher Degree", "Certificate") if name in qualifications),
        "No Degree",
    )


def rank_top_labels(scores: dict, limit: int | None):
    return enumerate(
        sorted(scores, key=lambda label: (-scores[label], label))[:limit], 1
    )


def compute_expected_panels(adverts, limit: int | None):
    for selection, group in group_by_selection(adverts).items():
        tag_panels = {
            "skill": count_labels(group, "skill"),
            "language": count_labels(group, "programming"),
            "qualification": Counter(map(highest_class, group)),
        }
        for panel, counts in tag_panels.items():
            for rank, label in rank_top_labels(counts, limit):
                share = round(100 * counts[label] / len(group), 2)
                yield *selection, panel, rank, label, counts[label], share, len(group)
        adverts_with_salary = [
            advert for advert in group if 0 < (advert.per_annum or 0) < 600_000
        ]
        salaries_by_title = defaultdict(list)
        for advert in adverts_with_salary:
            if advert.job_title is not None:
                salaries_by_title[advert.job_title[:35]].append(advert.per_annum)
        means = {title: mean(salaries) for title, salaries in salaries_by_title.items()}
        counts = {title: len(salaries) for title, salaries in salaries_by_title.items()}
        for panel, scores in (("salary", means), ("title_count", counts)):
            for rank, title in rank_top_labels(scores, limit or DEFAULT_TITLE_LIMIT):
                yield *selection, panel, rank, title, counts[title], means[title], len(
                    adverts_with_salary
                )


def compute_expected_demand(adverts, tag_column: str):
    for selection, group in group_by_selection(adverts).items():
        for label, count in count_labels(group, tag_column).items():
            yield *selection, label, count, len(group), 100 * count / len(group)


def count_shuffled_rows(collected_df) -> int:
    """Return the total shuffle records written by a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(
        collected_df._jdf.queryExecution().executedPlan().executedPlan()
    )


@pytest.mark.parametrize("limit", [None, 1])
def test_panels_match_reference_on_edge_cases(odd_adverts, limit):
    panels_df = skills_dashboard_by_selection(odd_adverts, limit)
    assert_same_rows(panels_df, compute_expected_panels(odd_adverts, limit))


def test_panels_are_empty_for_empty_input(spark):
    assert skills_dashboard_by_selection(create_df(spark, SCHEMA, [])).collect() == []


def test_panels_shuffle_fewer_rows_than_they_output(many_adverts):
    panels_df = skills_dashboard_by_selection(many_adverts)
    rows = panels_df.collect()
    assert_same_rows(rows, compute_expected_panels(many_adverts, None))
    assert 0 < count_shuffled_rows(panels_df) < len(rows) / 2


@pytest.mark.parametrize("tags", ["skill", "programming"])
def test_demand_matches_reference_on_edge_cases(odd_adverts, tags):
    assert_same_rows(
        demand_by_all_facets(odd_adverts, tags),
        compute_expected_demand(odd_adverts, tags),
    )


def test_demand_is_empty_for_empty_input(spark):
    assert demand_by_all_facets(create_df(spark, SCHEMA, [])).collect() == []


def test_demand_shuffles_fewer_rows_than_it_outputs(many_adverts):
    demand_df = demand_by_all_facets(many_adverts)
    rows = demand_df.collect()
    assert_same_rows(rows, compute_expected_demand(many_adverts, "skill"))
    assert 0 < count_shuffled_rows(demand_df) < len(rows) / 2


def test_skewed_market_is_not_sent_to_a_single_partition(many_adverts):
    small_markets_df, large_markets_df = split_markets_by_size(many_adverts)
    skewed_markets = [
        ("hot", "hot", 1_000),
        ("hot", None, 1_000),
        (None, "hot", 1_000),
        (None, None, 5_000),
    ]
    assert_same_rows(large_markets_df.groupBy(*MARKET).count(), skewed_markets)
    partition_sizes = [
        size
        for _, size in small_markets_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 3 * 4_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_null_facet_is_counted_once_and_only_in_rollup_total(spark):
    adverts = create_df(spark, SCHEMA, EDGE_CASE_ADVERTS)
    expected = [
        (*selection, len(group))
        for selection, group in group_by_selection(adverts).items()
    ]
    assert_same_rows(
        cube_by_facets(adverts.withColumn("n", F.lit(1)), [], ["n"]), expected
    )
