"""Parse the HTML of search results pages and advert detail pages into rows.

The `parse_*` functions work row by row, so they also run on streams. They keep duplicate responses,
and they keep invalid rows with a `problem` code for jobs that record rejects. The `extract_*`
functions return only valid, deduplicated rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill import schemas
from advertmill.functions.documents import quote_json_decimals, parse_json_at_path
from advertmill.functions.markup import Field, Selector, extract_records, extract_texts
from advertmill.functions.text import (
    UNKNOWN,
    digits_as_long,
    displayed_count,
    job_id_in_link,
    normalize_text,
    coalesce_unknown,
)
from advertmill.operators.columns import with_columns_evaluated_once
from advertmill.operators.responses import (
    IS_OK,
    IS_PAGE,
    JOB_PAGE,
    SELECTOR_ATTRIBUTE,
    PAGE_STATE_MARKER,
    RESULTS_STATE_MARKER,
    SEARCH_PAGE,
    fetch_error_reason,
    filter_by_kind,
    filter_ok_responses,
    error_if_null,
    state_json,
    extract_state_lines,
    with_valid_json,
)
from advertmill.operators.sizing import limit_arrow_batch_size, repartition_if_small


def _selector_by_name(name: str, tag: str | None = None) -> Selector:
    return Selector(tag, SELECTOR_ATTRIBUTE, name)


# Selectors for the job board's HTML elements.
RESULTS_SELECTOR = _selector_by_name("searchResults")
CARD_SELECTOR = _selector_by_name("normalJob")
CARD_FIELDS = {
    "job_title": Field(_selector_by_name("jobTitle")),
    "job_link": Field(_selector_by_name("jobTitle"), read="href"),
    "company": Field(_selector_by_name("jobCompany")),
    "job_location": Field(_selector_by_name("jobLocation")),
    "job_classification": Field(_selector_by_name("jobClassification")),
}
TITLE_LINK_SELECTOR = _selector_by_name("jobTitle", "a")
HIT_COUNT_SELECTOR = _selector_by_name("totalJobsCount", "span")
DESCRIPTION_SELECTOR = _selector_by_name("jobAdDetails", "div")
DETAIL_SELECTORS = {
    "job_description": _selector_by_name("jobAdDetails"),
    "work_type": _selector_by_name("job-detail-work-type"),
}

# Maps advert columns to their source keys in a detail page's embedded state.
STATE_ATTRIBUTES = {
    "country": "country",
    "advertiser_name": "advertiserName",
    "job_title": "jobTitle",
    "job_status": "jobStatus",
    "job_listing_type": "jobListingType",
    "job_posted_time": "jobPostedTime",
    "job_area": "jobArea",
    "job_location": "jobLocation",
    "job_classification": "jobClassification",
    "job_sub_classification": "jobSubClassification",
    "job_salary": "jobSalary",
}
HIT_COUNT_KEYS = ("jobsCount", "searchTotalCount")

_SEARCH_COLUMNS = ("search_keywords", "search_location", "fetched_at")


def _distinct_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("problem IS NULL").drop("url", "problem").distinct()


def extract_elements(
    pages: DataFrame, selectors: Mapping[str, Selector], html: str = "html"
) -> DataFrame:
    """Replace the `html` column with the text of each selector's first match, or 'Unknown'."""
    limit_arrow_batch_size(pages.sparkSession)
    extracted = with_columns_evaluated_once(
        pages, _found=extract_texts(html, selectors)
    )
    text_cols = {name: coalesce_unknown(f"_found.{name}") for name in selectors}
    return extracted.drop(html).withColumns(text_cols).drop("_found")


def extract_embedded_state(responses: DataFrame) -> DataFrame:
    """Extract the JSON object assigned to each state variable of each page, as a string."""
    markers = F.explode(F.lit([PAGE_STATE_MARKER, RESULTS_STATE_MARKER])).alias(
        "marker"
    )
    states = (
        repartition_if_small(responses.where(f"{IS_PAGE} AND {IS_OK}"))
        .withColumn("_lines", extract_state_lines())
        .select("seq", markers, "kind", "_lines")
        .withColumn("state_json", state_json("_lines", F.col("marker")))
    )
    validated = with_valid_json(states, "{", state_json="state_json")
    return validated.where("state_json IS NOT NULL").drop("_lines").distinct()


def _with_embedded_state(pages: DataFrame, **markers: str) -> DataFrame:
    """Add a column with each marker's state JSON, or null if it is missing or malformed."""
    state_cols = {
        name: state_json("_lines", marker) for name, marker in markers.items()
    }
    pages = pages.withColumn("_lines", extract_state_lines()).withColumns(state_cols)
    return with_valid_json(pages, "{", **{name: name for name in markers})


def parse_job_cards(responses: DataFrame) -> DataFrame:
    """Parse the non-promoted cards on results pages. A failed page yields one row with null `pos`."""
    limit_arrow_batch_size(responses.sparkSession)
    cards = extract_records(
        F.expr(f"if({IS_OK}, body, NULL)"),
        CARD_FIELDS,
        CARD_SELECTOR,
        within=RESULTS_SELECTOR,
    )
    exploded = (
        filter_by_kind(responses, SEARCH_PAGE)
        .withColumn("problem", fetch_error_reason())
        .select("*", F.posexplode_outer(cards).alias("_index", "card"))
        .where("_index IS NOT NULL OR problem IS NOT NULL")
        .selectExpr("*", "_index + 1 AS pos", "card.*")
        .withColumns(
            {name: coalesce_unknown(name) for name in CARD_FIELDS if name != "job_link"}
        )
        .withColumn("job_id", job_id_in_link("job_link"))
    )
    error_reason = F.coalesce("problem", error_if_null("job_id", "no_id")).alias(
        "problem"
    )
    return exploded.select(
        "seq", "pos", "job_id", *CARD_FIELDS, *_SEARCH_COLUMNS, "url", error_reason
    )


def extract_job_cards(responses: DataFrame) -> DataFrame:
    """Return one row per result card, keyed by `seq` and `pos`. Promoted cards are excluded."""
    cards = parse_job_cards(responses).where("pos IS NOT NULL")
    return cards.select("seq", "pos", "job_id", *CARD_FIELDS).distinct()


def extract_job_links(responses: DataFrame, site_url: str) -> DataFrame:
    """Extract all advert links from results pages, promoted included, resolved against `site_url`."""
    limit_arrow_batch_size(responses.sparkSession)
    fields = {
        "text": Field(TITLE_LINK_SELECTOR),
        "href": Field(TITLE_LINK_SELECTOR, read="href"),
    }
    anchors = extract_records("body", fields, TITLE_LINK_SELECTOR)
    links = F.filter(anchors, lambda anchor: anchor["href"].isNotNull())
    href = F.col("link.href")
    absolute_url = F.when(
        href.startswith("/"), F.concat(F.lit(site_url), href)
    ).otherwise(href)
    return (
        filter_ok_responses(responses, SEARCH_PAGE)
        .select("seq", F.posexplode(links).alias("_index", "link"))
        .select(
            "seq",
            F.expr("_index + 1 AS pos"),
            F.expr("link.text AS link_text"),
            absolute_url.alias("job_url"),
            job_id_in_link(href).alias("job_id"),
        )
        .distinct()
    )


def parse_search_hits(responses: DataFrame) -> DataFrame:
    """Parse job IDs from each results page's state. A failed page yields one row with a null ID."""
    pages = _with_embedded_state(
        filter_by_kind(responses, SEARCH_PAGE),
        _page=PAGE_STATE_MARKER,
        _results=RESULTS_STATE_MARKER,
    )
    total_hits = F.coalesce(
        *(parse_json_at_path("_page", "string", key) for key in HIT_COUNT_KEYS)
    )
    error_reason = F.coalesce(
        fetch_error_reason(), error_if_null("_results", "no_state")
    )
    job_ids = F.when(
        F.isnull("problem"),
        parse_json_at_path("_results", "array<string>", "results.jobIds"),
    )
    return (
        pages.withColumns(
            {"total_hits": digits_as_long(total_hits), "problem": error_reason}
        )
        .select("*", F.posexplode_outer(job_ids).alias("_index", "_id"))
        .withColumns({"pos": F.expr("_index + 1"), "job_id": digits_as_long("_id")})
        .where("job_id IS NOT NULL OR problem IS NOT NULL")
        .select(
            "seq", "pos", "job_id", "total_hits", *_SEARCH_COLUMNS, "url", "problem"
        )
    )


def extract_search_ids(responses: DataFrame) -> DataFrame:
    """Return the job IDs on each results page with their position and the search's total hits."""
    return _distinct_valid_rows(parse_search_hits(responses))


def parse_result_counts(responses: DataFrame) -> DataFrame:
    """Parse the hit count displayed on each results page."""
    limit_arrow_batch_size(responses.sparkSession)
    count_text = extract_texts("body", {"text": HIT_COUNT_SELECTOR})["text"]
    return with_columns_evaluated_once(
        filter_by_kind(responses, SEARCH_PAGE), jobs_count=displayed_count(count_text)
    ).select(
        "seq",
        "search_keywords",
        "search_location",
        F.to_date("fetched_at").alias("scrape_date"),
        "jobs_count",
        "url",
        F.coalesce(fetch_error_reason(), error_if_null("jobs_count", "no_count")).alias(
            "problem"
        ),
    )


def extract_result_counts(responses: DataFrame) -> DataFrame:
    """Return the hit count, search and scrape date of each results page that displays a count."""
    return _distinct_valid_rows(parse_result_counts(responses))


def _with_job_details(pages: DataFrame) -> DataFrame:
    details = extract_elements(pages, DETAIL_SELECTORS, html="body")
    return details.withColumn("job_description", normalize_text("job_description"))


def parse_job_details(responses: DataFrame) -> DataFrame:
    """Parse the normalised description and the work type from each HTTP 200 detail page."""
    pages = _with_job_details(filter_ok_responses(responses, JOB_PAGE))
    job_id = job_id_in_link("url").alias("job_id")
    return pages.select("seq", job_id, "job_description", "work_type")


def extract_job_details(responses: DataFrame) -> DataFrame:
    """Return one row per HTTP 200 detail page. A missing description defaults to 'unknown'."""
    return parse_job_details(responses).distinct()


def parse_raw_descriptions(responses: DataFrame) -> DataFrame:
    """Parse raw descriptions from detail pages with a job ID and a description, at any HTTP status."""
    limit_arrow_batch_size(responses.sparkSession)
    pages = filter_by_kind(responses, JOB_PAGE).withColumn(
        "job_id", job_id_in_link("url")
    )
    description = extract_texts("body", {"text": DESCRIPTION_SELECTOR})["text"]
    extracted = with_columns_evaluated_once(
        pages.where("job_id IS NOT NULL"), job_description=description
    )
    return extracted.where("job_description IS NOT NULL").select(
        "seq", "job_id", "job_description"
    )


def extract_raw_descriptions(responses: DataFrame) -> DataFrame:
    """Return one row per detail page with a description, preserving case, punctuation and spacing."""
    return parse_raw_descriptions(responses).distinct()


def parse_job_records(responses: DataFrame) -> DataFrame:
    """Parse the full advert on each detail page into the raw advert schema."""
    schema = ", ".join(f"{key} string" for key in ("jobId", *STATE_ATTRIBUTES.values()))
    pages = with_columns_evaluated_once(
        _with_embedded_state(
            filter_by_kind(responses, JOB_PAGE), _page=PAGE_STATE_MARKER
        ),
        _state=parse_json_at_path(quote_json_decimals("_page"), schema),
        _keys=F.json_object_keys("_page"),
        problem=fetch_error_reason(),
    )
    attributes = {
        name: F.expr(f"if(array_contains(_keys, '{key}'), _state.{key}, '{UNKNOWN}')")
        for name, key in STATE_ATTRIBUTES.items()
    }
    records = (
        _with_job_details(pages)
        .withColumns({**attributes, "job_id": digits_as_long("_state.jobId")})
        .withColumnsRenamed({"fetched_at": "search_date", "work_type": "job_work_type"})
    )
    error_reason = F.coalesce(
        "problem", error_if_null("_state", "no_state"), error_if_null("job_id", "no_id")
    )
    return records.select(
        *schemas.RAW_ADVERTS.names, "url", error_reason.alias("problem")
    )


def extract_job_records(responses: DataFrame) -> DataFrame:
    """Return one advert per detail page whose state has a job ID. Missing keys become 'Unknown'."""
    return _distinct_valid_rows(parse_job_records(responses))
