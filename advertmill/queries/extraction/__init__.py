"""Queries that parse raw HTML, JSON and URLs into rows."""

from pyspark.sql import DataFrame, SparkSession

from advertmill.functions.markup import Selector
from advertmill.operators import api, cards, pages, payloads
from advertmill.operators.sizing import repartition_if_small
from advertmill.queries.inputs import SITE_URL, read_responses
from advertmill.sources.files import read_input

PAGE_SELECTORS = {
    "page_title": Selector("title"),
    "heading": Selector("h1"),
    "article_text": Selector("article"),
    "ad_text": Selector("div", "class", "ad"),
    "footer_text": Selector("footer"),
}


def extract_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, heading, article, advertisement and footer from each web page."""
    web_pages = repartition_if_small(read_input(spark, data_dir, "pages")).drop("url")
    return pages.extract_elements(web_pages, PAGE_SELECTORS)


def extract_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per standard job card from the results pages."""
    return pages.extract_job_cards(read_responses(spark, data_dir))


def extract_job_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each advert link from the results pages, with its absolute URL and ID."""
    return pages.extract_job_links(read_responses(spark, data_dir), SITE_URL)


def extract_job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the normalized description and work type from each detail page."""
    return pages.extract_job_details(read_responses(spark, data_dir))


def extract_raw_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw description from each detail page that has one."""
    return pages.extract_raw_descriptions(read_responses(spark, data_dir))


def extract_embedded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON state embedded in the scripts of results and detail pages."""
    return pages.extract_embedded_state(read_responses(spark, data_dir))


def extract_search_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the advert IDs and total hit count from each results page's embedded state."""
    return pages.extract_search_ids(read_responses(spark, data_dir))


def extract_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a full advert record from each detail page."""
    return pages.extract_job_records(read_responses(spark, data_dir))


def extract_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hit count displayed on each results page."""
    return pages.extract_result_counts(read_responses(spark, data_dir))


def attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each job card to the description and work type from its advert's first detail page."""
    responses = read_responses(spark, data_dir)
    parsed_details = pages.parse_job_details(responses)
    details = cards.get_first_details(parsed_details, "job_description", "work_type")
    return cards.attach_details(pages.extract_job_cards(responses), details)


def flatten_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten search responses to one row per listed advert."""
    return api.flatten_search_results(read_responses(spark, data_dir))


def flatten_related_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten related-search responses to one row per suggestion, with its vacancy count."""
    return api.flatten_related_searches(read_responses(spark, data_dir))


def flatten_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the page number, page count and hit counts from each search response."""
    return api.flatten_page_metadata(read_responses(spark, data_dir))


def flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten review responses to one row per business review."""
    return api.flatten_reviews(read_responses(spark, data_dir))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten graduate campaigns to one row each, with one column per nested field."""
    return api.flatten_campaigns(read_responses(spark, data_dir))


def profile_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which fields occur in the API responses, and how often."""
    return payloads.profile_payload_fields(read_responses(spark, data_dir))


def decode_url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON in the `variables` and `extensions` URL parameters into leaf values."""
    return payloads.decode_url_parameters(read_responses(spark, data_dir))
