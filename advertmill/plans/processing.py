"""Jobs that enrich stored adverts and write them to processed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.operators import enrich
from advertmill.operators.salary import STANDARD_RULES, PayRules
from advertmill.operators.sizing import prefilter_if_large, repartition_if_small
from advertmill.operators.tagging import Dictionaries
from advertmill.scratch import checkpoint
from advertmill.sources.rejects import RejectStore
from advertmill.sources.tables import Table


def process_full(
    jobs: DataFrame,
    descriptions: DataFrame,
    dictionaries: Dictionaries,
    processed: Table,
    rules: PayRules = STANDARD_RULES,
) -> DataFrame:
    """Enrich and upsert every advert that has a description, and return the stored rows.

    Use this to reprocess after adverts, dictionaries or pay rules have changed.
    """
    upsert_keys = enrich.join_descriptions(
        jobs.select("job_id"), descriptions.select("job_id")
    )
    enriched = enrich.prepare_api_jobs(jobs, descriptions, dictionaries, rules)
    return processed.upsert_most(enriched, upsert_keys)


def find_unprocessed_jobs(
    jobs: DataFrame, descriptions: DataFrame, processed: Table
) -> DataFrame:
    """Return adverts missing from the processed table, inner-joined to their descriptions."""
    pending = processed.lacking(jobs)
    candidate_descriptions = prefilter_if_large(descriptions, pending, ["job_id"])
    return enrich.join_descriptions(
        pending, repartition_if_small(candidate_descriptions)
    )


def process_incremental(
    jobs: DataFrame,
    descriptions: DataFrame,
    dictionaries: Dictionaries,
    processed: Table,
    load_run: int | None = None,
    rules: PayRules = STANDARD_RULES,
) -> DataFrame:
    """Enrich, append and return the unprocessed adverts that have a description.

    If `load_run` is given, that run number is recorded on each appended row.
    """
    pending = find_unprocessed_jobs(jobs, descriptions, processed)
    enriched = enrich.prepare_jobs(pending, dictionaries, rules)
    if load_run is not None:
        enriched = enriched.withColumn("load_run", F.lit(load_run))
    return processed.append(enriched)


def find_unprocessed_raw_adverts(raw_adverts: DataFrame, processed: Table) -> DataFrame:
    """Return the first raw record of each advert missing from the processed table."""
    pending_ids = processed.lacking(raw_adverts.select("job_id").dropna().distinct())
    candidates = prefilter_if_large(raw_adverts, pending_ids, ["job_id"])
    return processed.lacking(enrich.deduplicate_adverts(candidates))


def process_page_adverts(
    raw_adverts: DataFrame,
    dictionaries: Dictionaries,
    processed: Table,
    rejects: RejectStore,
    rules: PayRules = STANDARD_RULES,
) -> DataFrame:
    """Enrich and append the first raw record of each unprocessed advert."""
    rejects.record_adverts_without_id("process_page_adverts", raw_adverts)
    pending = find_unprocessed_raw_adverts(raw_adverts, processed)
    return processed.append(enrich.prepare_page_adverts(pending, dictionaries, rules))


def update_tags(
    descriptions: DataFrame, dictionaries: Dictionaries, tags: Table
) -> DataFrame:
    """Recompute tags from the dictionaries and upsert only the adverts whose tags changed.

    Returns one row per advert and dictionary whose tags changed, with `old_tags` and `new_tags`.
    Adverts or dictionaries missing from the table are treated as having had no tags.
    """
    current_tags = enrich.replace_description_with_tags(descriptions, dictionaries)
    changed_tags = checkpoint(enrich.find_changed_tags(tags.read(), current_tags))
    tags.upsert(changed_tags.select(*current_tags.columns))
    return enrich.list_tag_changes(changed_tags, dictionaries)
