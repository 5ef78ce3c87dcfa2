"""Enrich raw adverts with clean labels, tags, annualised salaries and absolute dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.functions.dates import month_key, parse_posted_date
from advertmill.functions.text import (
    label_search_term,
    normalize_work_type,
    coalesce_unknown,
)
from advertmill.operators.columns import coerce_dates, move_key_first
from advertmill.operators.merge import keep_first, union_batches
from advertmill.operators.salary import (
    BASIC_RULES,
    PAY_COLUMNS,
    STANDARD_RULES,
    PayRules,
    normalize_salaries,
)
from advertmill.operators.sizing import (
    can_broadcast,
    prefilter_if_large,
    repartition_if_small,
)
from advertmill.operators.tagging import Dictionaries, tag_all_dictionaries


def join_descriptions(jobs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Inner join adverts to their descriptions on `job_id`."""
    return jobs.join(descriptions, "job_id")


def deduplicate_adverts(raw_adverts: DataFrame) -> DataFrame:
    """Keep the earliest record for each advert, dropping rows with a null job ID."""
    return keep_first(
        raw_adverts.where("job_id IS NOT NULL"), ["job_id"], ["seq"]
    ).drop("seq")


def clean_labels(adverts: DataFrame) -> DataFrame:
    """Format search term, work type and salary for display and truncate `search_date` to a date."""
    return coerce_dates(adverts, {"search_date": None}).withColumns(
        {
            "search_keywords": label_search_term("search_keywords"),
            "job_work_type": normalize_work_type("job_work_type"),
            "job_salary": coalesce_unknown("job_salary"),
        }
    )


def replace_description_with_tags(
    df: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Add one tag column per dictionary and drop the description."""
    return tag_all_dictionaries(repartition_if_small(df), dictionaries).drop(
        "job_description"
    )


def extract_advert_tags(
    adverts: DataFrame, descriptions: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Return the tags for the given adverts, filtering out other descriptions before tokenising."""
    job_ids = adverts.select("job_id")
    if can_broadcast(job_ids):
        matched_descriptions = descriptions.join(
            F.broadcast(job_ids), "job_id", "left_semi"
        )
        return replace_description_with_tags(matched_descriptions, dictionaries)
    tags = replace_description_with_tags(
        prefilter_if_large(descriptions, job_ids, ["job_id"]), dictionaries
    )
    return tags.join(job_ids, "job_id", "left_semi")


def resolve_posted_dates(
    adverts: DataFrame, reference_col: str = "search_date"
) -> DataFrame:
    """Add `posted_date` by resolving relative times such as '3d ago' against `reference_col`."""
    return adverts.withColumn(
        "posted_date", parse_posted_date("job_posted_time", reference_col)
    )


def add_date_keys(adverts: DataFrame) -> DataFrame:
    """Add string keys from `posted_date`: `posted_day` (yyyy-MM-dd) and `posted_month` (yyyy-MM)."""
    posted_date = F.col("posted_date")
    return adverts.withColumns(
        {
            "posted_day": posted_date.cast("string"),
            "posted_month": month_key(posted_date),
        }
    )


def prepare_jobs(
    adverts: DataFrame, dictionaries: Dictionaries, rules: PayRules = STANDARD_RULES
) -> DataFrame:
    """Enrich adverts that include their description, without a shuffle. `job_id` is moved first."""
    tagged = replace_description_with_tags(clean_labels(adverts), dictionaries)
    return move_key_first(normalize_salaries(tagged, rules))


def prepare_api_jobs(
    jobs: DataFrame,
    descriptions: DataFrame,
    dictionaries: Dictionaries,
    rules: PayRules = STANDARD_RULES,
) -> DataFrame:
    """Enrich the API adverts that have a description row.

    Descriptions are tagged before the join, so that it shuffles tags rather than the full text.
    """
    tags = replace_description_with_tags(descriptions, dictionaries)
    return normalize_salaries(clean_labels(join_descriptions(jobs, tags)), rules)


def prepare_page_adverts(
    adverts: DataFrame, dictionaries: Dictionaries, rules: PayRules = STANDARD_RULES
) -> DataFrame:
    """Enrich adverts scraped from HTML pages, replacing `job_posted_time` with the parsed date."""
    with_dates = adverts.withColumn(
        "job_posted_time", parse_posted_date("job_posted_time", "search_date")
    )
    return prepare_jobs(with_dates, dictionaries, rules)


def prepare_snapshot_adverts(
    adverts: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Enrich adverts using the basic pay rules, keeping `job_posted_time` and adding date keys."""
    with_dates = add_date_keys(resolve_posted_dates(adverts)).drop("posted_date")
    passthrough_cols = [
        name for name in with_dates.columns if name != "job_description"
    ]
    tag_cols = dict.fromkeys(dictionaries.columns.values())
    return prepare_jobs(with_dates, dictionaries, BASIC_RULES).select(
        *passthrough_cols, *PAY_COLUMNS, *tag_cols
    )


def find_changed_tags(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the new or changed rows of `current`, with the stored tags in a `previous` struct."""
    tags = F.struct(*current.drop("job_id").columns)
    previous = union_batches(stored, current.limit(0)).select(
        "job_id", tags.alias("previous")
    )
    return current.join(previous, "job_id", "left").where(
        ~tags.eqNullSafe(F.col("previous"))
    )


def list_tag_changes(changed_tags: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Unpivot `find_changed_tags` output to (old_tags, new_tags) per advert and changed dictionary."""
    changes = (
        F.struct(
            F.lit(dictionary).alias("dictionary"),
            F.coalesce(f"previous.{column}", F.lit("")).alias("old_tags"),
            F.col(column).alias("new_tags"),
        )
        for dictionary, column in dictionaries.columns.items()
    )
    return changed_tags.select("job_id", F.inline(F.array(*changes))).where(
        "old_tags != new_tags"
    )
