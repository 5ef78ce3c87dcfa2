"""Schemas of the landed and stored tables. Timestamps have no time zone (TIMESTAMP_NTZ)."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of `schema` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


RESPONSES = _build_schema(
    seq=_LONG,
    kind=_STRING,
    url=_STRING,
    status=_INT,
    fetched_at=_TIMESTAMP,
    search_keywords=_STRING,
    search_location=_STRING,
    body=_STRING,
)

JOBS = _build_schema(
    job_id=_LONG,
    advertiser_name=_STRING,
    job_classification=_STRING,
    job_sub_classification=_STRING,
    job_posted_time=_DATE,
    search_location=_STRING,
    country=_STRING,
    search_keywords=_STRING,
    job_title=_STRING,
    job_salary=_STRING,
    short_description=_STRING,
    job_work_type=_STRING,
    job_location=_STRING,
    job_area=_STRING,
    search_date=_DATE,
)

RAW_ADVERTS = _build_schema(
    seq=_LONG,
    job_id=_LONG,
    search_keywords=_STRING,
    search_location=_STRING,
    search_date=_TIMESTAMP,
    country=_STRING,
    advertiser_name=_STRING,
    job_title=_STRING,
    job_status=_STRING,
    job_listing_type=_STRING,
    job_posted_time=_STRING,
    job_area=_STRING,
    job_location=_STRING,
    job_classification=_STRING,
    job_sub_classification=_STRING,
    job_work_type=_STRING,
    job_salary=_STRING,
    job_description=_STRING,
)

CARDS = _build_schema(
    search_term=_STRING,
    job_id=_LONG,
    job_title=_STRING,
    company=_STRING,
    job_location=_STRING,
    job_classification=_STRING,
    job_description=_STRING,
    work_type=_STRING,
    scraped_at=_TIMESTAMP,
)

TREND_COUNTS = _build_schema(
    pk_hash=_STRING,
    search_keywords=_STRING,
    search_location=_STRING,
    jobs_count=_LONG,
    scrape_date=_DATE,
)

_ENRICHMENT = _build_schema(
    skill=_STRING,
    programming=_STRING,
    qualification=_STRING,
    pay_min=_DOUBLE,
    pay_max=_DOUBLE,
    per_annum=_DOUBLE,
    per_hour=_DOUBLE,
    per_day=_DOUBLE,
    salary_formatted=_STRING,
)


def _build_processed_schema(advert_schema: StructType) -> StructType:
    types = {field.name: field.dataType for field in (*advert_schema, *_ENRICHMENT)}
    return _build_schema(**types | {"search_date": _DATE, "job_posted_time": _DATE})


PAGE_ADVERTS = drop_fields(RAW_ADVERTS, "seq", "job_description")
PROCESSED_JOBS = _build_processed_schema(JOBS)
PROCESSED_PAGE_ADVERTS = _build_processed_schema(PAGE_ADVERTS)
DESCRIPTIONS = _build_schema(job_id=_LONG, job_description=_STRING)
SEEN_INDEX = _build_schema(job_id=_LONG, scrape_date=_TIMESTAMP)
TAGS = _build_schema(
    job_id=_LONG, skill=_STRING, programming=_STRING, qualification=_STRING
)
NEW_IDS = _build_schema(job_id=_LONG, seq=_LONG)
ORIGINS = _build_schema(job_id=_LONG, seq=_LONG, pos=_INT)
TRENDS = _build_schema(
    keywords=_STRING, search_location=_STRING, search_date=_DATE, total_jobs=_LONG
)
WEEKLY_DEMAND = _build_schema(week_start=_DATE, label=_STRING, adverts=_LONG)
REJECTS = _build_schema(
    job=_STRING, source=_STRING, seq=_LONG, pos=_INT, reason=_STRING, record=_STRING
)
DICTIONARIES = _build_schema(dictionary=_STRING, token=_STRING, label=_STRING)
TEXT_FILES = _build_schema(file_path=_STRING, file_text=_STRING)

# Input tables that a data directory may contain, each stored as `<name>.parquet`.
INPUT_TABLES = {
    "responses": RESPONSES,
    "jobs": JOBS,
    "jobs_descriptions": DESCRIPTIONS,
    "jobs_indexes": SEEN_INDEX,
    "jobs_trends": TRENDS,
    "raw_adverts": RAW_ADVERTS,
    "trend_counts": TREND_COUNTS,
    "csv_files": TEXT_FILES,
    "dictionaries": DICTIONARIES,
    "search_titles": _build_schema(family=_STRING, title=_STRING),
    "search_places": _build_schema(place=_STRING),
    "pages": _build_schema(page_id=_LONG, url=_STRING, html=_STRING),
}
