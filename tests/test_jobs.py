"""End-to-end job tests: table outputs, rejected records, and recovery after an interruption."""

from pathlib import Path

import pytest

from advertmill import schemas
from advertmill.operators.enrich import prepare_api_jobs, replace_description_with_tags
from advertmill.operators.tagging import Dictionaries
from advertmill.plans import (
    api_route,
    card_route,
    export_route,
    landing,
    page_route,
    processing,
)
from advertmill.plans.publishing import publish_salary_phrases
from advertmill.plans.snapshot_route import write_daily_snapshots
from advertmill.sources.files import CSV, read_input
from advertmill.sources.store import Store
from advertmill.sources.tables import Table
from tests.brute_force import ReferenceQueries
from tests.support import (
    assert_same_rows,
    list_files,
    create_df,
    fail_first_table_writes,
    read_input_rows,
)


@pytest.fixture
def landed(spark, odd_folder):
    return read_input(spark, odd_folder, "responses")


@pytest.fixture
def store(spark, tmp_path, odd_folder):
    return Store(spark, tmp_path / "store", base_dir=odd_folder)


def collect_store_contents(store: Store) -> dict[str, list]:
    tables = {name: getattr(store, name) for name in Store.table_names()}
    return {
        name: sorted(map(repr, table.read().collect()))
        for name, table in tables.items()
    }


def collect_rejects(store: Store) -> set[tuple]:
    return {(row.seq, row.pos, row.reason) for row in store.rejects.read().collect()}


@pytest.mark.parametrize(
    "job",
    [
        api_route.refresh_from_api,
        page_route.refresh_from_pages,
        lambda landed, store, _: card_route.ingest_job_cards(landed, store),
    ],
    ids=["api", "pages", "cards"],
)
def test_job_recovers_from_interrupted_writes_and_is_idempotent(
    spark, tmp_path, landed, store, dictionaries, job
):
    job(landed, store, dictionaries)
    expected = collect_store_contents(store)

    interrupted_store = Store(spark, tmp_path / "interrupted", store.base_dir)
    interruption_count = 0
    with fail_first_table_writes():
        while True:
            try:
                job(landed, interrupted_store, dictionaries)
                break
            except InterruptedError:
                interruption_count += 1
    assert interruption_count >= 3
    assert collect_store_contents(interrupted_store) == expected

    job(landed, store, dictionaries)
    assert collect_store_contents(store) == expected


def test_api_ingest_stores_rejects(landed, store):
    api_route.ingest_api_jobs(landed, store.jobs, store.rejects)
    assert collect_rejects(store) == {
        *((1, pos, "no_id") for pos in range(4, 19)),
        (3, None, "bad_status"),
        *((seq, None, "other_shape") for seq in (4, 5)),
        *((seq, None, "empty_body") for seq in (20, 21)),
        *((seq, None, "bad_json") for seq in range(22, 27)),
    }


def test_page_ingest_writes_the_same_new_ids_to_both_tables(landed, store):
    ingested_df = page_route.ingest_html_jobs(landed, store)
    assert_same_rows(
        ingested_df.select("job_id", "added"),
        [(2, True), (1001, False), (1002, True), (1005, True)],
    )
    for table in (store.page_adverts, store.page_descriptions):
        assert_same_rows(table.read().select("job_id"), [(2,), (1002,), (1005,)])
    expected_rejects = {
        (103, None, "bad_status"),
        (119, None, "no_id"),
        (121, None, "no_state"),
    }
    assert expected_rejects < collect_rejects(store)
    assert page_route.ingest_html_jobs(landed, store).isEmpty()


def test_cards_table_is_readable_as_csv_export(
    spark, tmp_path, landed, store, dictionaries
):
    added_df = card_route.ingest_job_cards(landed, store)
    assert {(104, 2, "no_id"), (104, 3, "no_id")} < collect_rejects(store)
    export_dir = store.cards.path
    assert "03/06/2024 12:00:00" in next(Path(export_dir).rglob("*.csv")).read_text(
        "utf-8"
    )
    target = Table(spark, tmp_path / "processed", file_format=CSV)
    processed_df = export_route.process_card_files(
        export_dir, dictionaries, target, store.rejects
    )
    assert_same_rows(
        processed_df.select("job_id", "scrape_date"),
        added_df.selectExpr("job_id", "date(scraped_at)"),
    )


def test_catch_up_respects_batch_size_and_reprocesses_adverts(
    landed, store, dictionaries
):
    assert api_route.catch_up_descriptions(landed, store, 0, dictionaries).isEmpty()
    assert list_files(store.root) == []
    added_df = api_route.catch_up_descriptions(landed, store, 10, dictionaries)
    assert_same_rows(added_df, [(2, "Last: Gridwise,\r\nlicence.")])
    assert store.processed.read().where("job_id = 2").first().skill == "Gridwise"


def test_incremental_processing_matches_full_processing(store, dictionaries):
    jobs = store.jobs.read()
    descriptions = store.descriptions.read()
    batches = [
        (jobs.where("job_id < 150"), descriptions),
        (jobs, descriptions.where("job_id < 300")),
    ]
    added_counts = [
        processing.process_incremental(*inputs, dictionaries, store.processed).count()
        for inputs in (*batches, (jobs, descriptions), (jobs, descriptions))
    ]
    assert added_counts == [140, 150, 100, 0]
    assert_same_rows(
        store.processed.read(), prepare_api_jobs(jobs, descriptions, dictionaries)
    )


def test_page_adverts_can_be_processed_into_csv(spark, tmp_path, store, dictionaries):
    schema = schemas.PROCESSED_PAGE_ADVERTS
    csv_table = Table(spark, tmp_path / "csv", ["job_id"], schema, file_format=CSV)
    for target in (csv_table, csv_table, store.page_processed):
        raw_adverts = store.raw_adverts.read()
        processing.process_page_adverts(
            raw_adverts, dictionaries, target, store.rejects
        )
    assert_same_rows(
        csv_table.read().fillna(""), store.page_processed.read().fillna("")
    )


def test_only_changed_tags_are_rewritten(store, dictionaries):
    descriptions = store.descriptions.read()
    reduced_dictionaries = Dictionaries(
        dictionaries.entries.where("token NOT IN ('tql', 'gridsheet')")
    )
    processing.update_tags(descriptions, reduced_dictionaries, store.tags)
    changes_df = processing.update_tags(descriptions, dictionaries, store.tags)
    assert_same_rows(
        changes_df.drop("job_id").distinct(),
        [("Programming", "Adder", "Adder:TQL"), ("Skill", "Indexa", "Gridwise:Indexa")],
    )
    assert_same_rows(
        store.tags.read(), replace_description_with_tags(descriptions, dictionaries)
    )
    assert processing.update_tags(descriptions, dictionaries, store.tags).isEmpty()


def test_archiving_and_validation_are_idempotent(landed, store):
    for _ in range(2):
        landing.archive_responses(landed, store.archive)
        validation_df = landing.validate_and_store_rejects(landed, store.rejects)
    assert_same_rows(store.archive.read(), landed.distinct())
    assert_same_rows(
        store.rejects.read().select("seq", "source", "reason"),
        validation_df.where("verdict != 'ok'").select("seq", "url", "verdict"),
    )


def test_backfill_overwrites_target_and_stores_malformed_records_as_rejects(
    spark, tmp_path, store
):
    for file in read_input_rows(store.base_dir, "csv_files"):
        path = tmp_path / "exports" / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    target = Table(spark, tmp_path / "target")
    for _ in range(2):
        export_route.backfill_from_csv(
            str(tmp_path / "exports"), target, store.rejects, "trends/"
        )
    hidden_paths = ("trends/_old.csv", "trends/_2023/x.csv", "trends/.a.csv")
    records = ReferenceQueries(store.base_dir).backfill_from_csv()
    assert_same_rows(
        target.read(),
        (r.values() for r in records if r["file_path"] not in hidden_paths),
    )
    expected = [
        ("trends/2024-01/a b.csv", record) for record in ("short,row", "a,b,c,d,e", " ")
    ]
    expected += [(path, None) for path in hidden_paths]
    assert_same_rows(store.rejects.read().select("source", "record"), expected)


def test_snapshots_store_rows_with_null_id_as_rejects(spark, tmp_path, store):
    raw_adverts = store.raw_adverts.read()
    write_daily_snapshots(raw_adverts, str(tmp_path / "snapshots"))
    rejects_df = Store(spark, tmp_path / "snapshots").rejects.read()
    assert_same_rows(
        rejects_df.select("seq"), raw_adverts.where("job_id IS NULL").select("seq")
    )
    assert '"search_keywords"' in rejects_df.first().record


def test_publish_salary_phrases_writes_csv_files(spark, tmp_path):
    adverts = create_df(
        spark, "job_salary string, per_annum double", [("Good; fair", 0.0)] * 2
    )
    publish_salary_phrases(adverts, str(tmp_path), "q=")
    file_contents = {
        name: "".join(part.read_text() for part in (tmp_path / name).glob("*.csv"))
        for name in ("phrases.csv", "word_cloud.csv")
    }
    assert file_contents == {
        "phrases.csv": "phrase,adverts\nGood; fair,2\n",
        "word_cloud.csv": 'weight;word;color;url\n2;"Good; fair";#ff7f0e;"q=Good; fair"\n',
    }
