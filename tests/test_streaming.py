"""Tests that streaming jobs match their batch equivalents across restarts, failures and replays."""

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from advertmill import schemas
from advertmill.queries import crawl, loads
from advertmill.sources.files import read_input
from advertmill.sources.store import Store
from advertmill.streaming import jobs
from advertmill.streaming.feeds import Feed
from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    make_response,
    create_responses_df,
    fail_first_table_writes,
)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path / "landing"), str(tmp_path / "progress"))


@pytest.fixture
def store(spark, tmp_path, odd_folder):
    return Store(spark, tmp_path / "store", base_dir=odd_folder)


@pytest.fixture
def landed(spark, odd_folder):
    return read_input(spark, odd_folder, "responses")


def append_to_source(source, df):
    df.coalesce(1).write.mode("append").parquet(source.path)


def run_with_failures_and_replay(source, start_query, first_batch_df, second_batch_df):
    """Run two micro-batches, failing the first before each table write and replaying the second."""
    append_to_source(source, first_batch_df)
    with fail_first_table_writes():
        with pytest.raises(StreamingQueryException, match="stopped before"):
            start_query().awaitTermination()
        for _ in range(2):
            with suppress(StreamingQueryException):
                start_query().awaitTermination()
    start_query().awaitTermination()
    append_to_source(source, second_batch_df)
    start_query().awaitTermination()
    for commit_file in ("1", ".1.crc"):
        Path(source.progress_path, "commits", commit_file).unlink()
    start_query().awaitTermination()


def test_new_ids_are_emitted_exactly_once(spark, odd_folder, feed, store, landed):
    run_with_failures_and_replay(
        feed,
        lambda: jobs.stream_new_ids(feed, store.seen_index, store.new_ids),
        landed.where("seq > 100"),
        landed,
    )
    emitted_df = store.new_ids.read()
    assert_same_rows(
        emitted_df.select("job_id"),
        crawl.unseen_ids(spark, odd_folder).select("job_id"),
    )
    assert emitted_df.where("job_id = 1003").first().seq == 101


def test_api_jobs_stream_matches_batch_load(spark, odd_folder, feed, store, landed):
    run_with_failures_and_replay(
        feed,
        lambda: jobs.stream_api_jobs(feed, store.jobs, store.rejects),
        landed.where("seq <= 6"),
        landed.where("seq >= 6"),
    )
    assert_same_rows(store.jobs.read(), loads.ingest_api_jobs(spark, odd_folder))
    assert_same_rows(store.rejects.read(), store.rejects.read().distinct())


def test_processing_stream_matches_batch_load(
    spark, odd_folder, feed, store, dictionaries
):
    raw_adverts_df = store.raw_adverts.read()
    run_with_failures_and_replay(
        feed,
        lambda: jobs.stream_process_jobs(
            feed, dictionaries, store.page_processed, store.rejects
        ),
        raw_adverts_df.where("seq < 60"),
        raw_adverts_df,
    )
    assert_same_rows(
        store.page_processed.read(), loads.process_page_adverts(spark, odd_folder)
    )


def test_api_jobs_are_independent_of_batch_boundaries_and_order(
    spark, odd_folder, feed, store, landed
):
    feed = replace(feed, batch_bytes=1)
    for batch_filter in ("seq >= 7", "seq = 6", "seq < 6", "seq = 1"):
        append_to_source(feed, landed.where(batch_filter))
    jobs.stream_api_jobs(feed, store.jobs, store.rejects).awaitTermination()
    assert_same_rows(store.jobs.read(), loads.ingest_api_jobs(spark, odd_folder))


def test_processing_is_independent_of_batch_boundaries(
    spark, odd_folder, feed, store, dictionaries
):
    feed = replace(feed, batch_bytes=1)
    raw_adverts_df = store.raw_adverts.read()
    newer_values = {"seq": F.expr("seq + 1000"), "job_title": F.lit("Saved later")}
    for batch_df in (
        raw_adverts_df.withColumns(newer_values),
        raw_adverts_df,
        raw_adverts_df.withColumns(newer_values),
    ):
        append_to_source(feed, batch_df)
    processed_table = store.page_processed
    jobs.stream_process_jobs(
        feed, dictionaries, processed_table, store.rejects
    ).awaitTermination()
    assert_same_rows(
        processed_table.read(), loads.process_page_adverts(spark, odd_folder)
    )


def create_related_response_df(spark, seq, total_jobs, days_later=0):
    body = {"relatedSearches": [{"keywords": "new", "totalJobs": total_jobs}]}
    fetched_at = NOON + timedelta(days_later)
    return create_responses_df(
        spark, make_response(seq, "related_api", body, fetched_at=fetched_at)
    )


def test_late_arriving_count_does_not_overwrite_newer_count(
    spark, odd_folder, feed, store, landed
):
    run_with_failures_and_replay(
        feed,
        lambda: jobs.stream_trend_snapshots(feed, store.trends),
        create_related_response_df(spark, 901, None),
        create_related_response_df(spark, 900, 5).union(landed),
    )
    batch_load_rows = loads.ingest_api_trends(spark, odd_folder).collect()
    assert_same_rows(
        store.trends.read(), [*batch_load_rows, ("new", None, NOON.date(), None)]
    )


def test_only_records_beyond_allowed_lateness_are_dropped(spark, feed, store):
    for seq, day in enumerate([30, 25, 0]):
        append_to_source(
            feed, create_related_response_df(spark, seq, day, days_later=day)
        )
        jobs.stream_trend_snapshots(feed, store.trends, "7 days").awaitTermination()
    totals_df = store.trends.read().where("keywords = 'new'").select("total_jobs")
    assert_same_rows(totals_df, [(30,), (25,)])


@pytest.fixture
def adverts(spark):
    """Return a factory that builds raw adverts from (seq, job_id, days after NOON, description)."""
    columns = ("seq", "job_id", "search_date", "job_description")

    def create_adverts_df(*rows):
        dated_rows = (
            (seq, job_id, NOON + timedelta(days), text)
            for seq, job_id, days, text in rows
        )
        return create_df(
            spark, schemas.RAW_ADVERTS, (dict(zip(columns, row)) for row in dated_rows)
        )

    return create_adverts_df


def test_late_adverts_are_accepted_only_for_open_weeks(
    feed, store, dictionaries, adverts
):
    for seq, days in enumerate([14, 7, 0]):
        append_to_source(feed, adverts((seq, seq, days, "gridwise")))
        query = jobs.stream_skill_demand(
            feed, dictionaries, store.weekly_demand, open_weeks=2
        )
        query.awaitTermination()
    weeks_df = store.weekly_demand.read().select("week_start")
    assert_same_rows(weeks_df, [(NOON.date() + timedelta(days),) for days in (7, 14)])


def test_weekly_demand_counts_each_advert_once_per_week(
    feed, store, dictionaries, adverts
):
    run_with_failures_and_replay(
        feed,
        lambda: jobs.stream_skill_demand(feed, dictionaries, store.weekly_demand),
        adverts(
            (5, 1, 6, "gridwise gridsheet"),
            (6, 1, 7, "gridwise"),
            (7, None, 0, "indexa"),
        ),
        adverts((1, 1, 0, "Gridwise, cinder"), (2, 2, 0, "gridwise"), (3, 3, 0, None)),
    )
    monday = NOON.date()
    next_monday = NOON.date() + timedelta(7)
    expected = [
        (monday, "Gridwise", 2),
        (monday, "Cinder", 1),
        (next_monday, "Gridwise", 1),
    ]
    assert_same_rows(store.weekly_demand.read(), expected)


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    source = Feed(
        spark, str(tmp_path / "landing"), str(tmp_path / "progress"), batch_bytes=1
    )
    for seq in range(3):
        append_to_source(source, create_related_response_df(spark, seq, 1))
    batch_sizes = []
    query = source.follow(
        source.read(schemas.RESPONSES),
        lambda batch_df: batch_sizes.append(batch_df.count()),
    )
    query.awaitTermination()
    assert batch_sizes == [1, 1, 1]
