"""Tests for the jobs that load CSV exports and snapshots and overwrite a target table."""

from datetime import date, datetime

import pytest

from advertmill import schemas
from advertmill.plans import export_route, snapshot_route
from advertmill.sources.dictionaries import write_dictionary_folder
from advertmill.sources.files import CSV
from advertmill.sources.tables import Table
from tests.support import NOON, assert_same_rows, create_df

RAW_HEADER = (
    "searchKeywords,searchLocation,searchDate,country,advertiserName,jobId,jobTitle,jobStatus,"
    "jobListingType,jobPostedTime,jobArea,jobLocation,jobClassification,jobSubClassification,"
    "jobWorkType,jobSalary,jobDescription\n"
)


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, tmp_path / "target")


def test_raw_exports_are_enriched_and_backfilled_idempotently(
    spark, tmp_path, exports, store, dictionaries
):
    record_template = 'data-engineer,X,2024-06-03 12:00:00,,"",{}," A\n""b""\\",,,3d ago,,,,,,{},Gridwise\n'
    records = [
        record_template.format(7, "$90k"),
        record_template.format(7, ""),
        record_template.format("", ""),
        "too,few\n",
    ]
    (exports / "a.csv").write_text(RAW_HEADER + "".join(records))
    output_table = Table(spark, tmp_path / "processed", file_format=CSV)
    processed_df = export_route.process_advert_files(
        str(exports), dictionaries, output_table, store.rejects
    )
    columns = (
        "job_title",
        "job_posted_time",
        "skill",
        "programming",
        "advertiser_name",
    )
    columns += ("job_id", "job_salary", "per_annum")
    common_values = (' A\n"b"\\', date(2024, 5, 31), "Gridwise", "", None)
    salary_rows = [(7, "$90k", 90_000.0), (7, "Unknown", 0.0), (None, "Unknown", 0.0)]
    assert_same_rows(
        processed_df.select(*columns), [common_values + row for row in salary_rows]
    )

    backfill_table = store.page_processed
    backfill_table.replace(create_df(spark, schemas.PROCESSED_PAGE_ADVERTS, [(99,)]))
    for _ in range(2):
        export_route.backfill_processed_adverts(
            output_table.path, backfill_table, store.rejects
        )
        assert_same_rows(
            backfill_table.read().select(*columns), [common_values + salary_rows[1]]
        )
    assert_same_rows(
        store.rejects.read().select("reason"), [("wrong_field_count",), ("no_id",)]
    )


def test_advert_history_takes_details_from_latest_record(spark, exports, target, store):
    latest_date = date(2024, 6, 3)
    earlier_date = date(2024, 6, 1)
    jobs_df = create_df(
        spark,
        schemas.JOBS,
        [{"job_id": 1, "job_title": "API", "search_date": latest_date}],
    )
    pages = [(1, 1, NOON), (2, 2, NOON), (3, 2, datetime(2024, 6, 3)), (4, None, NOON)]
    raw_adverts = [
        {
            "seq": seq,
            "job_id": job_id,
            "job_title": f"Page {seq}",
            "search_date": seen_at,
        }
        for seq, job_id, seen_at in pages
    ]
    cards = [
        (2, "Card", "01"),
        (3, "", "03"),
        (3, "Z", "03"),
        (3, "A", "99"),
        ("x", "A", "03"),
    ]
    lines = (
        f",{job_id},{title},,,,,,{day}/06/2024 10:00:00\n"
        for job_id, title, day in cards
    )
    (exports / "cards.csv").write_text("header\n" + "".join(lines))
    history_df = export_route.consolidate_advert_history(
        jobs_df,
        create_df(spark, schemas.RAW_ADVERTS, raw_adverts),
        str(exports),
        target,
        store.rejects,
    )
    expected = [
        (1, "API", "api", "api:page", 2, latest_date, latest_date),
        (2, "Page 3", "page", "card:page", 3, earlier_date, latest_date),
        (3, "Z", "card", "card", 3, latest_date, latest_date),
    ]
    assert_same_rows(
        history_df.drop("advertiser_name", "job_classification", "job_salary"), expected
    )
    assert_same_rows(store.rejects.read().select("reason"), [("no_id",)] * 2)


def test_missing_input_path_leaves_target_unchanged(
    spark, tmp_path, exports, target, store
):
    (exports / "a.csv").write_text("header\nk,p,2024-06-03,7\n")
    original_rows = export_route.backfill_from_csv(
        str(exports), target, store.rejects
    ).collect()
    for root, prefix in (tmp_path / "mistyped", ""), (exports, "mistyped/"):
        with pytest.raises(FileNotFoundError):
            export_route.backfill_from_csv(str(root), target, store.rejects, prefix)
    assert len(original_rows) == 1
    assert_same_rows(target.read(), original_rows)


def test_process_snapshots_reads_csv_and_raises_on_missing_path(
    spark, tmp_path, target, dictionaries
):
    snapshot_dir = str(tmp_path / "snapshots")
    dictionary_dir = str(tmp_path / "keywords")
    write_dictionary_folder(dictionaries.entries, dictionary_dir)
    adverts_df = create_df(spark, schemas.RAW_ADVERTS, [(1, 10, "term", "place", NOON)])
    snapshot_route.write_daily_snapshots(adverts_df, snapshot_dir, "csv")
    snapshot_route.process_snapshots(spark, snapshot_dir, dictionary_dir, target.path)
    with pytest.raises(FileNotFoundError):
        snapshot_route.process_snapshots(
            spark, f"{snapshot_dir}-mistyped", dictionary_dir, target.path
        )
    assert_same_rows(target.read().select("job_id"), [(10,)])
