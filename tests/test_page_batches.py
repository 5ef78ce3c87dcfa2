"""Test how much HTML the page operators send to Python workers in Arrow batches."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from advertmill import schemas
from advertmill.functions import markup
from advertmill.operators import pages, sizing
from advertmill.plans.api_route import catch_up_descriptions
from advertmill.queries import extraction
from advertmill.sources.files import input_path, read_input
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_detail_page,
    create_df,
    create_responses_df,
    make_results_page,
)

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark):
    """Return a new Spark session, free of config changes made by earlier operators."""
    return spark.newSession()


@pytest.fixture
def received(tmp_path, monkeypatch):
    """Return a function that lists the (page count, bytes) of each batch sent to Python."""
    log_path = tmp_path / "batches"
    original_decoded_slices = markup._decoded_slices

    def log_and_decode_slices(batch):
        with log_path.open("a") as file:
            file.write(f"{len(batch)} {pc.sum(pc.binary_length(batch)).as_py()}\n")
        return original_decoded_slices(batch)

    monkeypatch.setattr(markup, "_decoded_slices", log_and_decode_slices)
    return lambda: [
        tuple(map(int, line.split())) for line in log_path.read_text().splitlines()
    ]


def write_input(data_dir, name: str, table: pa.Table) -> str:
    pq.write_table(table, input_path(data_dir, name), compression="zstd")
    return str(data_dir)


def test_articles_are_sent_to_python_intact_in_small_batches(
    session, tmp_path, received
):
    articles = {page_id: f"café {page_id} " * 6_000 for page_id in range(200)}
    articles[100] = "long " * 500_000
    rows = [
        {"page_id": n, "html": f"<article>{text}</article>"}
        for n, text in articles.items()
    ]
    table = create_arrow_table(schemas.INPUT_TABLES["pages"], [*rows, {"page_id": 200}])
    extracted_df = extraction.extract_elements(
        session, write_input(tmp_path, "pages", table)
    )
    assert_same_rows(
        extracted_df.select("page_id", "article_text"),
        [*articles.items(), (200, "Unknown")],
    )
    assert max(size for _, size in received()) < 5 * 2**20


@pytest.mark.parametrize(
    "extract",
    [
        pages.extract_job_cards,
        partial(pages.extract_job_links, site_url="https://jobs.example"),
        pages.extract_result_counts,
        pages.extract_job_details,
        pages.extract_raw_descriptions,
    ],
)
def test_job_board_pages_are_sent_to_python_in_small_batches(
    session, tmp_path, received, extract
):
    rows = [
        row
        for n in range(60)
        for row in (make_results_page(n, [n]), make_detail_page(100 + n, n))
    ]
    padded_rows = [{**row, "body": row["body"] + " " * 100_000} for row in rows]
    data_dir = write_input(
        tmp_path, "responses", create_arrow_table(schemas.RESPONSES, padded_rows)
    )
    assert len(extract(read_input(session, data_dir, "responses")).collect()) == 60
    assert max(size for _, size in received()) < 3 * 2**20


def test_user_configured_batch_size_is_not_overridden(session):
    session.conf.set(ARROW_BATCH_BYTES_CONF, "32m")
    page_df = session.sql("SELECT '<p>a</p>' AS html")
    assert pages.extract_elements(page_df, {"p": markup.Selector("p")}).first().p == "a"
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "32m"


@pytest.mark.parametrize(("broadcast_limit", "most_pages"), [(2**20, 101), (640, 200)])
def test_only_pages_for_missing_descriptions_are_sent_to_python(
    spark, store, received, monkeypatch, broadcast_limit, most_pages
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTE_LIMIT", broadcast_limit)
    store.jobs.append(
        create_df(spark, schemas.JOBS, ({"job_id": n} for n in range(500)))
    )
    existing_descriptions = [(n, "Stored.") for n in range(500) if n % 5]
    store.descriptions.append(
        create_df(spark, store.descriptions.schema, existing_descriptions)
    )
    responses = [
        *(make_detail_page(n, n, f"Work {n}.") for n in range(600)),
        make_detail_page(600, 0, "Last."),
    ]
    added_df = catch_up_descriptions(create_responses_df(spark, *responses), store)
    assert_same_rows(
        added_df, [(0, "Last."), *((n, f"Work {n}.") for n in range(5, 500, 5))]
    )
    assert sum(count for count, _ in received()) <= most_pages
