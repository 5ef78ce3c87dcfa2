"""Tests that operators return exact results when a hot key is distributed across many tasks."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from advertmill.operators import sizing, skew
from advertmill.operators.crawl import (
    build_capped_fetch_queue,
    rank_missing_descriptions,
    sample_backlog,
    build_search_requests,
)
from advertmill.operators.graph import connected_components
from advertmill.operators.skew import explode_range, salted_lookup_join, running_total
from advertmill.operators.tagging import SKILL, Dictionaries, explode_labels
from advertmill.reports.advertisers import advertiser_profiles
from advertmill.reports.history import advert_pay_history, approx_distinct_adverts
from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    make_response,
    create_responses_df,
    make_results_page,
)

pytestmark = pytest.mark.usefixtures("as_on_large_data")


def test_salted_lookup_join_distributes_hot_key(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_lookup_join(skewed_df, lookup_df, "key", spread_by=["id"])
    expected_df = skewed_df.join(lookup_df, "key", "left").select("id", "key", "value")
    assert (
        joined_df.exceptAll(expected_df).isEmpty()
        and joined_df.count() == expected_df.count()
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.sum("value")
    )
    assert max(row.n for row in partition_stats_df.collect()) < skewed_df.count() / 6


def count_rows_per_partition(df) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_dictionary_join_distributes_frequent_token(spark, dictionaries, monkeypatch):
    adverts_df = spark.range(8_000).withColumn("job_description", F.lit("Gridwise"))
    joined_dictionaries = Dictionaries(dictionaries.entries, inline_limit=0)
    expected = explode_labels(adverts_df, dictionaries, SKILL).collect()
    assert_same_rows(explode_labels(adverts_df, joined_dictionaries, SKILL), expected)
    monkeypatch.setattr(sizing, "BROADCAST_BYTE_LIMIT", 0)
    assert_same_rows(
        salted_df := explode_labels(adverts_df, joined_dictionaries, SKILL), expected
    )
    assert max(count_rows_per_partition(salted_df)) < 8_000 / 3


def test_explode_range_is_complete_at_every_fan_out_depth(spark, monkeypatch):
    monkeypatch.setattr(skew, "FAN_OUT", 3)
    bounds = [(0, 0), (5, 4), (None, 3), (-40, 41), (1, 27), (2**63 - 11, 2**63 - 1)]
    exploded_df = explode_range(
        create_df(spark, "a long, b long", bounds), F.col("a"), F.col("b"), "n"
    )
    assert_same_rows(
        exploded_df,
        [(a, b, n) for a, b in bounds if a is not None for n in range(a, b + 1)],
    )


def test_pages_of_one_search_are_distributed_across_partitions(spark):
    def build_requests(total_pages: int):
        search_params = {"search_keywords": "t", "search_location": "p"}
        responses_df = create_responses_df(
            spark,
            make_response(
                1, "search_api", {"totalPages": total_pages}, **search_params
            ),
        )
        titles_df = create_df(spark, "family string, title string", [("f", "t")])
        return build_search_requests(
            titles_df, create_df(spark, "place string", [("p",)] * 2), responses_df, ""
        )

    partition_sizes = count_rows_per_partition(build_requests(200_000))
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 200_000 / 4
    assert len(build_requests(3_000_000_000).take(3)) == 3


@pytest.mark.parametrize("slice_bits", [2, skew.SLICE_BITS])
def test_running_total_continues_across_slices(spark, monkeypatch, slice_bits):
    monkeypatch.setattr(skew, "SLICE_BITS", slice_bits)
    groups = {"a": list(range(5)), "hot": list(range(900)), "z": [7]}
    df = create_df(
        spark, "g string, n long", [(g, n) for g in groups for n in groups[g]]
    )
    expected = [
        (group, n, cumulative_sum, sum(values))
        for group, values in groups.items()
        for n, cumulative_sum in zip(values, accumulate(values))
    ]
    assert_same_rows(running_total(df, F.col("n"), order=["n"], within=["g"]), expected)


def test_backlog_is_ranked_without_gaps(spark):
    jobs_df, descriptions_df = (
        spark.range(size).toDF("job_id") for size in (2000, 500)
    )
    backlog_df = rank_missing_descriptions(jobs_df, descriptions_df)
    assert_same_rows(
        backlog_df, [(job_id, 2000 - job_id) for job_id in range(500, 2000)]
    )


def test_sample_depends_only_on_ids_and_seed(spark):
    backlog_df = spark.range(1000).toDF("job_id")
    sampled_rows = sample_backlog(backlog_df).collect()
    assert_same_rows(sample_backlog(backlog_df.repartition(5)), sampled_rows)
    assert 70 <= sum(row.job_id < 500 for row in sampled_rows) <= 130
    assert set(sample_backlog(backlog_df, seed=1).collect()) != set(sampled_rows)


def test_fetch_queue_budget_includes_already_seen_results(spark):
    pages_df = create_responses_df(
        spark,
        make_results_page(1, [9, 1, 9, 8, 7], total=50, search_keywords="few"),
        make_results_page(2, [1], total=2, search_keywords="few"),
        make_results_page(3, list(range(500, 0, -1)), total=500),
        make_results_page(4, [5], total=0, search_keywords="none"),
    )
    fetch_queue_df = build_capped_fetch_queue(
        pages_df, spark.range(1, 2).toDF("job_id"), budget=3
    )
    expected = [
        ("few", 9, 1),
        ("few", 8, 2),
        (None, 500, 1),
        (None, 499, 2),
        (None, 498, 3),
    ]
    assert_same_rows(
        fetch_queue_df.select("search_keywords", "job_id", "fetch_no"), expected
    )


def test_pay_history_is_exact_for_frequently_listed_adverts(spark):
    rng = random.Random(3)
    pages, observations_by_job = [], defaultdict(list)
    for seq in range(200):
        fetched_at = NOON + timedelta(days=seq % 3)
        salary_by_job = {1: rng.choice(["a"] * 12 + ["", None]), 2: None, seq + 3: "b"}
        items = [
            {"id": job_id, "salary": salary} for job_id, salary in salary_by_job.items()
        ]
        pages.append(
            make_response(seq, "search_api", {"data": items}, fetched_at=fetched_at)
        )
        for job_id, salary in salary_by_job.items():
            observations_by_job[job_id].append((fetched_at.date(), seq, salary))
    expected = []
    for job_id, observations in observations_by_job.items():
        salary_groups = groupby(
            sorted(observations), key=lambda observation: observation[-1]
        )
        periods = [
            (salary, [day for day, _, _ in group]) for salary, group in salary_groups
        ]
        expected += [
            (
                job_id,
                version,
                salary,
                days[0],
                days[-1],
                len(days),
                version == len(periods),
            )
            for version, (salary, days) in enumerate(periods, start=1)
        ]
    assert_same_rows(
        advert_pay_history(create_responses_df(spark, *pages, *pages[:50])), expected
    )


def test_median_pay_is_exact_for_large_advertiser(spark):
    rng = random.Random(5)
    advert_counts = {"agency": 1000, None: 7, "pair": 2, "single": 1}
    pay_by_advertiser = {
        name: [1e3 * rng.randint(50, 500) for _ in range(n)]
        for name, n in advert_counts.items()
    }
    rows = [
        (name, "Title", "", amount)
        for name, amounts in pay_by_advertiser.items()
        for amount in amounts
    ]
    schema = "advertiser_name string, job_title string, skill string, per_annum double"
    profiles_df = advertiser_profiles(
        create_df(spark, schema, [*rows, ("shy", None, "B:A", 0.0)])
    )
    expected = [
        (name, len(p), 1, len(p), median(p), None)
        for name, p in pay_by_advertiser.items()
    ]
    assert_same_rows(profiles_df, [*expected, ("shy", 1, 0, 0, None, "A")])


def test_approx_distinct_count_ignores_duplicates(spark):
    def estimate_distinct_count(start_ids):
        pages = (
            make_response(
                seq,
                "search_api",
                {"data": [{"id": n} for n in range(start, start + 1000)]},
            )
            for seq, start in enumerate(start_ids)
        )
        totals_df = approx_distinct_adverts(create_responses_df(spark, *pages))
        return (
            totals_df.where("term IS NULL AND week_start IS NULL")
            .first()
            .distinct_adverts
        )

    baseline_estimate = estimate_distinct_count(range(0, 80_000, 1000))
    assert baseline_estimate == pytest.approx(80_000, rel=0.05)
    assert estimate_distinct_count(range(79_000, -1, -500)) == baseline_estimate


def test_connected_components_handles_chains_hubs_and_self_loops(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_df(spark, "source long, target long", [*edges, (7, 7)])
    )
    expected = [
        *((n, 0) for n in chain),
        *((n, 1000) for n in range(1000, 2000)),
        (5000, 5000),
    ]
    assert_same_rows(components_df, expected)
