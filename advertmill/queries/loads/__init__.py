"""Queries that run a load job against a new store and return its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmill import schemas
from advertmill.plans import (
    api_route,
    card_route,
    landing,
    page_route,
    processing,
    snapshot_route,
)
from advertmill.queries.inputs import create_store, read_dictionaries, read_responses
from advertmill.scratch import new_scratch_path
from advertmill.sources import snapshots
from advertmill.sources.dictionaries import (
    read_dictionary_folder,
    write_dictionary_folder,
)
from advertmill.sources.files import CSV, read_file, read_input, write_file
from advertmill.sources.tables import Table

# (format name, file extension, separator) for each export.
EXPORT_FORMATS = (
    ("parquet", "parquet", ","),
    ("csv", "csv", ","),
    ("csv_semicolon", "csv", ";"),
)


def _union_with_added_flag(before: DataFrame, added: DataFrame) -> DataFrame:
    """Union existing and appended rows, with an `added` column flagging the appended ones."""
    return before.selectExpr("*", "false AS added").union(added.selectExpr("*", "true"))


def ingest_api_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert search responses into the advert table and return the table."""
    store = create_store(spark, data_dir)
    api_route.ingest_api_jobs(
        read_responses(spark, data_dir), store.jobs, store.rejects
    )
    return store.jobs.read()


def ingest_api_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert related-search responses into the trend table and return the table."""
    store = create_store(spark, data_dir)
    api_route.ingest_api_trends(
        read_responses(spark, data_dir), store.trends, store.rejects
    )
    return store.trends.read()


def catch_up_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing descriptions from fetched detail pages and return the description table."""
    store = create_store(spark, data_dir)
    before = store.descriptions.read()
    added = api_route.catch_up_descriptions(read_responses(spark, data_dir), store)
    return _union_with_added_flag(before, added)


def process_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table: adverts with a description, plus tags, pay and clean labels."""
    store = create_store(spark, data_dir)
    return api_route.process_store(store, read_dictionaries(spark, data_dir))


def refresh_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full API pipeline and return the processed table."""
    store = create_store(spark, data_dir)
    dictionaries = read_dictionaries(spark, data_dir)
    return api_route.refresh_from_api(
        read_responses(spark, data_dir), store, dictionaries
    )


def ingest_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hit counts from results pages to the count table and return the inserted rows."""
    store = create_store(spark, data_dir)
    responses = read_responses(spark, data_dir)
    added = page_route.ingest_result_counts(
        responses, store.trend_counts, store.rejects
    )
    return added.select(
        *store.trend_counts.keys, "jobs_count", F.col("pk_hash").alias("trend_key")
    )


def ingest_html_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the unseen adverts from results and detail pages."""
    return page_route.ingest_html_jobs(
        read_responses(spark, data_dir), create_store(spark, data_dir)
    )


def update_seen_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new raw advert IDs into the seen index and return the index."""
    store = create_store(spark, data_dir)
    before = store.seen_index.read()
    added = page_route.update_seen_index(store.raw_adverts.read(), store.seen_index)
    return _union_with_added_flag(before, added)


def process_page_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw adverts and enrich them with tags, annual pay and resolved posted dates."""
    store = create_store(spark, data_dir)
    dictionaries = read_dictionaries(spark, data_dir)
    return processing.process_page_adverts(
        store.raw_adverts.read(), dictionaries, store.page_processed, store.rejects
    )


def refresh_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page pipeline and return the processed table; `added` flags extracted adverts."""
    store = create_store(spark, data_dir)
    dictionaries = read_dictionaries(spark, data_dir)
    processed = page_route.refresh_from_pages(
        read_responses(spark, data_dir), store, dictionaries
    )
    extracted = store.page_adverts.read().selectExpr("job_id", "true AS added")
    return processed.join(extracted, "job_id", "left").fillna(False, ["added"])


def ingest_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen job cards and their details to the CSV card store and return the new rows."""
    return card_route.ingest_job_cards(
        read_responses(spark, data_dir), create_store(spark, data_dir)
    )


def tag_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag job cards with keywords from their detail pages, export them as CSV and return them."""
    target = Table(spark, new_scratch_path(spark), file_format=CSV)
    responses = read_responses(spark, data_dir)
    dictionaries = read_dictionaries(spark, data_dir)
    return card_route.export_tagged_cards(responses, dictionaries, target)


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw adverts as daily snapshots, then compact them to one row per advert."""
    root = new_scratch_path(spark)
    snapshot_route.write_daily_snapshots(
        read_input(spark, data_dir, "raw_adverts"), root
    )
    return snapshots.compact_snapshots(snapshots.read_snapshots(spark, root))


def process_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshots and dictionary files, then build the processed dataset from them."""
    scratch_dir = new_scratch_path(spark)
    snapshot_dir = f"{scratch_dir}/snapshots"
    dictionary_dir = f"{scratch_dir}/keywords"
    snapshot_route.write_daily_snapshots(
        read_input(spark, data_dir, "raw_adverts"), snapshot_dir
    )
    write_dictionary_folder(read_dictionaries(spark, data_dir).entries, dictionary_dir)
    return snapshot_route.process_snapshots(
        spark, snapshot_dir, dictionary_dir, f"{scratch_dir}/processed"
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each response and store the invalid ones as rejects."""
    rejects = create_store(spark, data_dir).rejects
    return landing.validate_and_store_rejects(
        read_responses(spark, data_dir), rejects
    ).drop("url")


def response_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses and read them back with each body's size and SHA-256 digest."""
    archive = create_store(spark, data_dir).archive
    landing.archive_responses(read_responses(spark, data_dir), archive)
    return archive.read().selectExpr(
        "seq",
        "kind",
        "url",
        "status",
        "fetched_at",
        "bigint(octet_length(body)) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )


def dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the dictionaries through a directory of JSON keyword files."""
    dictionary_dir = new_scratch_path(spark)
    write_dictionary_folder(read_input(spark, data_dir, "dictionaries"), dictionary_dir)
    return read_dictionary_folder(spark, dictionary_dir)


def export_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw adverts through Parquet and comma- and semicolon-delimited CSV."""
    adverts = read_input(spark, data_dir, "raw_adverts")
    export_dir = new_scratch_path(spark)

    def round_trip(format_name: str, extension: str, separator: str) -> DataFrame:
        path = f"{export_dir}/{format_name}/adverts.{extension}"
        write_file(adverts, path, separator)
        reloaded = read_file(spark, path, schemas.RAW_ADVERTS, separator)
        return reloaded.select(F.lit(format_name).alias("file_format"), "*")

    return reduce(
        DataFrame.union,
        (round_trip(*export_format) for export_format in EXPORT_FORMATS),
    )
