"""Jobs that load legacy collectors' CSV exports: the '.csv' files under a root path and prefix.

Each job overwrites its target, but fails instead if the target exists and no export is found.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from advertmill import schemas
from advertmill.functions.dates import day_first_date, leading_iso_date
from advertmill.functions.text import digits_as_long, label_search_term
from advertmill.operators.enrich import (
    prepare_page_adverts,
    replace_description_with_tags,
)
from advertmill.operators.merge import keep_last
from advertmill.operators.responses import error_if_null
from advertmill.operators.sightings import build_advert_history
from advertmill.operators.tagging import STANDARD_COLUMNS, Dictionaries
from advertmill.scratch import checkpoint
from advertmill.sources.exports import read_exports
from advertmill.sources.rejects import RejectStore
from advertmill.sources.tables import Table

RAW_EXPORT_SCHEMA = schemas.drop_fields(schemas.RAW_ADVERTS, "seq")

# Legacy names of three pay columns in older exports of processed adverts.
_LEGACY_COLUMN_NAMES = {
    "pay_min": "min",
    "pay_max": "max",
    "salary_formatted": "jobSal_formatted",
}
_METADATA_COLUMNS = ("file_path", "pos", "record", "problem")


def backfill_from_csv(
    root: str, target: Table, rejects: RejectStore, prefix: str = ""
) -> DataFrame:
    """Overwrite `target` with typed vacancy counts from trend exports, and return the result.

    Duplicates are kept. An invalid date or number becomes null; a record with the wrong number of
    fields is rejected.
    """
    records_df = _read_export_records(target, root, schemas.TRENDS, prefix)
    rejects.record("backfill_from_csv", records_df)
    counts_df = records_df.where("problem IS NULL").select(
        "keywords",
        "search_location",
        leading_iso_date("search_date").alias("search_date"),
        digits_as_long("total_jobs").alias("total_jobs"),
        "file_path",
    )
    return target.replace(counts_df)


def process_card_files(
    root: str,
    dictionaries: Dictionaries,
    target: Table,
    rejects: RejectStore,
    prefix: str = "",
) -> DataFrame:
    """Overwrite `target` with tagged cards from card exports, id column first, and return them."""
    records_df = _read_export_records(target, root, schemas.CARDS, prefix)
    rejects.record("process_card_files", records_df)
    cards_df = (
        _cast_card_columns(records_df).where("problem IS NULL").drop(*_METADATA_COLUMNS)
    )
    processed_df = target.replace(replace_description_with_tags(cards_df, dictionaries))
    return processed_df.fillna("", list(dictionaries.columns.values()))


def process_advert_files(
    root: str,
    dictionaries: Dictionaries,
    target: Table,
    rejects: RejectStore,
    prefix: str = "",
) -> DataFrame:
    """Overwrite `target` with enriched raw advert exports, id column first, and return the rows.

    Columns are matched by header name, such as 'jobId'. Each record is enriched independently, so
    duplicates and records without an id are kept. Empty fields are read as null.
    """
    records_df = _read_export_records(
        target, root, RAW_EXPORT_SCHEMA, prefix, by_header=True
    )
    rejects.record("process_advert_files", records_df)
    adverts_df = (
        _cast_to_schema(records_df, RAW_EXPORT_SCHEMA)
        .where("problem IS NULL")
        .drop(*_METADATA_COLUMNS)
    )
    # Return these rows instead of reading the target back, as CSV cannot distinguish '' from null.
    processed_df = checkpoint(prepare_page_adverts(adverts_df, dictionaries))
    target.replace(processed_df)
    return processed_df


def backfill_processed_adverts(
    root: str, target: Table, rejects: RejectStore, prefix: str = ""
) -> DataFrame:
    """Overwrite `target` with exported processed adverts, cast to the schema, and return them.

    Tags and salaries are not recomputed. An empty field becomes '' in tag columns and null
    elsewhere. Records without an id are rejected; the rest are deduplicated by id, keeping the last.
    """
    schema = schemas.PROCESSED_PAGE_ADVERTS
    records_df = _flag_missing_id(
        _cast_to_schema(
            _read_export_records(target, root, schema, prefix, by_header=True), schema
        )
    )
    rejects.record("backfill_processed_adverts", records_df)
    adverts_df = keep_last(
        records_df.where("problem IS NULL"), ["job_id"], ["file_path", "pos"]
    )
    return target.replace(
        adverts_df.drop(*_METADATA_COLUMNS).fillna("", list(STANDARD_COLUMNS.values()))
    )


def consolidate_advert_history(
    jobs: DataFrame,
    raw_adverts: DataFrame,
    root: str,
    target: Table,
    rejects: RejectStore,
    prefix: str = "",
) -> DataFrame:
    """Overwrite `target` with one row per advert seen in the API, scraped pages or card exports."""
    cards_df = _flag_missing_id(
        _cast_card_columns(_read_export_records(target, root, schemas.CARDS, prefix))
    )
    rejects.record("consolidate_advert_history", cards_df)
    rejects.record_adverts_without_id("consolidate_advert_history", raw_adverts)
    return target.replace(
        build_advert_history(jobs, raw_adverts, cards_df.where("problem IS NULL"))
    )


def _read_export_records(
    target: Table, root: str, schema: StructType, prefix: str, by_header: bool = False
) -> DataFrame:
    header_names = {
        name: (name, _LEGACY_COLUMN_NAMES.get(name, name))
        for name in schema.names
        if by_header
    }
    options = {"header_names": header_names, "required": target.exists()}
    return read_exports(target.spark, root, schema.names, prefix, **options)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.withColumns(
        {field.name: F.col(field.name).try_cast(field.dataType) for field in schema}
    )


def _cast_card_columns(df: DataFrame) -> DataFrame:
    return df.select(
        digits_as_long("job_id").alias("job_id"),
        label_search_term("search_term").alias("search_term"),
        "job_title",
        "company",
        "job_location",
        "job_classification",
        "work_type",
        day_first_date("scraped_at").alias("scrape_date"),
        "job_description",
        *_METADATA_COLUMNS,
    )


def _flag_missing_id(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "problem", F.coalesce("problem", error_if_null("job_id", "no_id"))
    )
