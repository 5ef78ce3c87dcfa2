"""Enrich search result cards with data from their detail pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill import schemas
from advertmill.functions.text import label_search_term, coalesce_unknown
from advertmill.operators.crawl import filter_unseen_ids
from advertmill.operators.merge import keep_first
from advertmill.operators.pages import extract_job_cards, parse_job_details
from advertmill.operators.skew import salted_lookup_join
from advertmill.operators.tagging import (
    PROGRAMMING,
    QUALIFICATION,
    SKILL,
    Dictionaries,
    match_keyword_tokens,
)
from advertmill.scratch import checkpoint

TOKEN_COLUMNS = {
    SKILL: "skills",
    PROGRAMMING: "programming_languages",
    QUALIFICATION: "qualifications",
}


def get_first_details(details: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the earliest ingested detail page of each advert."""
    valid_details = details.where("job_id IS NOT NULL").select(
        "job_id", "seq", *columns
    )
    return keep_first(valid_details, ["job_id"], ["seq"]).drop("seq")


def attach_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Left join the text columns of `details` to `cards`, filling missing values with 'Unknown'.

    The join is salted because a promoted advert can appear on many cards and skew the join key.
    """
    joined_df = salted_lookup_join(
        checkpoint(cards), details, "job_id", spread_by=["seq", "pos"]
    )
    return joined_df.withColumns(
        {name: coalesce_unknown(name) for name in details.drop("job_id").columns}
    )


def tag_job_cards(responses: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Tag each result card with the skill, language and qualification keywords on its detail page."""
    details = match_keyword_tokens(
        parse_job_details(responses), dictionaries, TOKEN_COLUMNS
    )
    advert_tags = get_first_details(details, *TOKEN_COLUMNS.values())
    return attach_details(extract_job_cards(responses), advert_tags).select(
        "seq",
        "pos",
        "job_title",
        "company",
        "job_location",
        "job_classification",
        "job_link",
        *TOKEN_COLUMNS.values(),
    )


def collect_unseen_cards(
    cards: DataFrame, details: DataFrame, seen_ids: DataFrame
) -> DataFrame:
    """Return the first card of each unseen advert, joined to its details, in the `CARDS` schema."""
    first_cards = keep_first(
        cards.where("job_id IS NOT NULL"), ["job_id"], ["seq", "pos"]
    )
    fetched_at_seconds = F.expr(
        "cast(substring_index(string(fetched_at), '.', 1) AS timestamp_ntz)"
    )
    return (
        filter_unseen_ids(first_cards, seen_ids)
        .join(
            get_first_details(details, "job_description", "work_type"), "job_id", "left"
        )
        .withColumns(
            {
                "search_term": label_search_term("search_keywords"),
                "job_description": coalesce_unknown("job_description"),
                "work_type": coalesce_unknown("work_type"),
                "scraped_at": fetched_at_seconds,
            }
        )
        .select(*schemas.CARDS.names)
    )
