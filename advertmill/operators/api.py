"""Parse JSON responses from the search, related-search, review and campaign APIs into rows.

The `parse_*` functions are stateless, so they also work on streaming DataFrames. They keep
duplicates, and they keep invalid rows with a reason in `problem` for jobs that record rejects. The
`flatten_*` functions return only valid, deduplicated rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from advertmill import schemas
from advertmill.functions.dates import leading_iso_date
from advertmill.functions.documents import (
    parse_json_at_path,
    extract_json_array_items,
    extract_json_scalar,
)
from advertmill.functions.text import digits_as_long
from advertmill.operators.columns import (
    with_columns_evaluated_once,
    flatten_struct,
    stringify_leaf_types,
)
from advertmill.operators.responses import (
    CAMPAIGNS_API,
    IS_OK,
    RELATED_API,
    REVIEWS_API,
    SEARCH_API,
    fetch_error_reason,
    filter_by_kind,
    filter_ok_responses,
    error_if_null,
    with_valid_json,
)

SEARCH_ITEM_SCHEMA = """struct<
    id: string, title: string, teaser: string, salary: string, workType: string,
    listingDate: string, roleId: string, location: string, suburb: string, area: string,
    advertiser: struct<description: string>, classification: struct<description: string>,
    subClassification: struct<description: string>, jobLocation: struct<countryCode: string>>"""
SEARCH_METADATA_SCHEMA = """struct<
    totalCount: bigint, totalPages: bigint, data: array<string>,
    solMetadata: struct<pageNumber: bigint, totalJobCount: bigint>>"""
RELATED_ITEM_SCHEMA = "struct<keywords: string, totalJobs: bigint>"
REVIEW_SCHEMA = "struct<node: struct<text: struct<full: string>, rating: int>>"
CAMPAIGN_SCHEMA = """struct<
    id: bigint, title: string, employer: struct<name: string, office: struct<city: string>>,
    dates: struct<opens: string, closes: string>, disciplines: array<string>, remote: boolean>"""

# Maps advert columns to the search item fields they are copied from.
SEARCH_ITEM_PATHS = {
    "advertiser_name": "advertiser.description",
    "job_classification": "classification.description",
    "job_sub_classification": "subClassification.description",
    "search_location": "location",
    "country": "jobLocation.countryCode",
    "search_keywords": "roleId",
    "job_title": "title",
    "job_salary": "salary",
    "short_description": "teaser",
    "job_work_type": "workType",
    "job_location": "suburb",
    "job_area": "area",
}


def _explode_items(responses: DataFrame, path: str, item_schema: str) -> DataFrame:
    """Explode the array at `path` into one row per `item`, with `item_json`, `pos` and `item_count`.

    A response without such an array yields a single row with `problem` set and a null `pos`.
    """
    parsed_df = with_valid_json(responses, _document="body")
    parsed_df = with_columns_evaluated_once(
        parsed_df, _items=extract_json_array_items("_document", path)
    )
    error_reason = F.coalesce(
        fetch_error_reason(),
        error_if_null("_document", "bad_json"),
        error_if_null("_items", "other_shape"),
    )
    valid_items = F.when(F.isnull("problem"), F.col("_items"))
    items = (
        parsed_df.withColumns(
            {"problem": error_reason, "item_count": F.array_size("_items")}
        )
        .select("*", F.posexplode_outer(valid_items).alias("_index", "item_json"))
        .where("_index IS NOT NULL OR problem IS NOT NULL")
    )
    return with_columns_evaluated_once(
        items,
        item=parse_json_at_path("item_json", item_schema),
        pos=F.expr("_index + 1"),
    )


def parse_search_items(responses: DataFrame) -> DataFrame:
    """Parse the adverts in search responses, including `seq`, `pos`, `url` and `problem`."""
    items = _explode_items(
        filter_by_kind(responses, SEARCH_API), "data", SEARCH_ITEM_SCHEMA
    )
    adverts = items.withColumns(
        {
            **{
                name: F.expr(f"item.{path}") for name, path in SEARCH_ITEM_PATHS.items()
            },
            "job_id": digits_as_long("item.id"),
            "job_posted_time": leading_iso_date("item.listingDate"),
            "search_date": F.to_date("fetched_at"),
        }
    )
    error_reason = F.coalesce("problem", error_if_null("job_id", "no_id")).alias(
        "problem"
    )
    return adverts.select("seq", "pos", *schemas.JOBS.names, "url", error_reason)


def flatten_search_results(responses: DataFrame) -> DataFrame:
    """Return one row per search result, keyed by `seq` and `pos`. Malformed ids become null."""
    return (
        parse_search_items(responses)
        .where("pos IS NOT NULL")
        .drop("url", "problem")
        .distinct()
    )


def extract_advert_observations(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the `flatten_search_results` rows with an id, pruned to `columns` before the shuffle."""
    items = parse_search_items(responses).where("problem IS NULL")
    return items.select("seq", "pos", "job_id", *columns).distinct()


def parse_related_items(responses: DataFrame) -> DataFrame:
    """Parse the vacancy counts in related-search responses, with the query term as `searched`."""
    items = _explode_items(
        filter_by_kind(responses, RELATED_API), "relatedSearches", RELATED_ITEM_SCHEMA
    )
    return items.where("startswith(item_json, '{') OR problem IS NOT NULL").select(
        "seq",
        "pos",
        F.col("search_keywords").alias("searched"),
        extract_json_scalar("item_json", "keywords").alias("keywords"),
        "search_location",
        F.to_date("fetched_at").alias("search_date"),
        F.col("item.totalJobs").alias("total_jobs"),
        "url",
        "problem",
    )


def flatten_related_searches(responses: DataFrame) -> DataFrame:
    """Return one row per related-search suggestion, keyed by `seq` and `pos`."""
    return (
        parse_related_items(responses)
        .where("problem IS NULL")
        .drop("url", "problem")
        .distinct()
    )


def parse_page_metadata(responses: DataFrame) -> DataFrame:
    """Parse the pagination metadata of each search response; it is null if `readable` is false."""
    search_responses = filter_by_kind(responses, SEARCH_API).withColumn(
        "body", F.expr(f"if({IS_OK}, body, NULL)")
    )
    parsed_df = with_valid_json(search_responses, "{", _document="body")
    return with_columns_evaluated_once(
        parsed_df, _page=parse_json_at_path("_document", SEARCH_METADATA_SCHEMA)
    ).select(
        "seq",
        "search_keywords",
        "search_location",
        F.to_date("fetched_at").alias("search_date"),
        F.col("_page.solMetadata.pageNumber").alias("page_number"),
        F.col("_page.totalPages").alias("total_pages"),
        F.col("_page.totalCount").alias("total_count"),
        F.col("_page.solMetadata.totalJobCount").alias("total_job_count"),
        F.array_size("_page.data").alias("listed"),
        F.isnotnull("_document").alias("readable"),
    )


def flatten_page_metadata(responses: DataFrame) -> DataFrame:
    """Return the page number, page count and hit counts of each parseable search response."""
    return parse_page_metadata(responses).where("readable").drop("readable").distinct()


def flatten_reviews(responses: DataFrame) -> DataFrame:
    """Return one row per business review, with the number of reviews in its response."""
    path = "0.data.business.reviews.edges"
    reviews = _explode_items(
        filter_ok_responses(responses, REVIEWS_API), path, REVIEW_SCHEMA
    )
    return (
        reviews.where("problem IS NULL")
        .select(
            "seq",
            "pos",
            extract_json_scalar("item_json", "node.text.full").alias("review_text"),
            "item.node.rating",
            F.col("item_count").alias("review_count"),
        )
        .distinct()
    )


def flatten_records(
    responses: DataFrame, kind: str, path: str, record_schema: str
) -> DataFrame:
    """Flatten the JSON array at `path` into one row per record and one column per leaf field.

    `path` is dot-separated, e.g. '0.campaigns', and `record_schema` is a DDL string. Nested field
    names are joined with underscores, and string arrays with ':'. Values that cannot be cast to
    their type become null.
    """
    schema = StructType.fromDDL(record_schema)
    string_schema = f"struct<{stringify_leaf_types(schema).toDDL()}>"
    records = _explode_items(filter_ok_responses(responses, kind), path, string_schema)
    leaf_cols = flatten_struct(F.col("item"), schema)
    return records.where("problem IS NULL").select("seq", "pos", *leaf_cols).distinct()


def flatten_campaigns(responses: DataFrame) -> DataFrame:
    """Return one row per graduate campaign."""
    return flatten_records(responses, CAMPAIGNS_API, "0.campaigns", CAMPAIGN_SCHEMA)
