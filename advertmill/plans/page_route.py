"""HTML page pipeline: ingest result counts and unseen adverts, then process them incrementally.

Tables are append-only and keep the first record per key. The seen index is always written last, so
a rerun after a failure picks up any unindexed advert and inserts it where it is still missing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill import schemas
from advertmill.functions.text import surrogate_key
from advertmill.operators import enrich
from advertmill.operators.crawl import first_seen
from advertmill.operators.merge import keep_first
from advertmill.operators.pages import (
    parse_job_records,
    parse_result_counts,
    parse_search_hits,
)
from advertmill.operators.sizing import prefilter_if_large
from advertmill.operators.tagging import Dictionaries
from advertmill.plans.processing import (
    find_unprocessed_jobs,
    find_unprocessed_raw_adverts,
)
from advertmill.scratch import cached, checkpoint
from advertmill.sources.rejects import RejectStore
from advertmill.sources.store import COUNT_KEY, Store
from advertmill.sources.tables import Table

_SEARCH_COLUMNS = ("search_keywords", "search_location")


def update_seen_index(
    adverts: DataFrame, seen_index: Table, at: str = "search_date"
) -> DataFrame:
    """Insert and return first-seen entries for new IDs. Existing entries are never updated."""
    return seen_index.insert_new(first_seen(adverts, at))


def append_trend_snapshots(counts: DataFrame, trend_counts: Table) -> DataFrame:
    """Append and return the first count for each new search and day, with its `pk_hash`."""
    first_counts = keep_first(counts, COUNT_KEY, ["seq"])
    return trend_counts.insert_new(
        first_counts.withColumn("pk_hash", surrogate_key(*COUNT_KEY))
    )


def ingest_result_counts(
    responses: DataFrame, trend_counts: Table, rejects: RejectStore
) -> DataFrame:
    """Append one hit count per search and day from results pages and return the inserted rows."""
    with cached(parse_result_counts(responses)) as counts:
        inserted = append_trend_snapshots(counts.where("problem IS NULL"), trend_counts)
        rejects.record("ingest_result_counts", counts)
    return inserted


def split_job_tables(adverts: DataFrame, jobs: Table, descriptions: Table) -> None:
    """Insert new adverts and their descriptions separately, so reports never scan the long text."""
    descriptions.insert_new(adverts.select("job_id", "job_description"))
    jobs.insert_new(adverts.drop("job_description"))


def find_unseen_adverts(
    hits: DataFrame, pages: DataFrame, seen_index: Table
) -> DataFrame:
    """Join the first search hit for each unseen ID to its first valid detail page."""
    valid_hits = hits.where("problem IS NULL").select("job_id", "seq", *_SEARCH_COLUMNS)
    candidates = seen_index.lacking(keep_first(valid_hits, ["job_id"], ["seq"])).drop(
        "seq"
    )
    valid_pages = pages.where("problem IS NULL").drop(*_SEARCH_COLUMNS)
    records = keep_first(
        prefilter_if_large(valid_pages, candidates, ["job_id"]), ["job_id"], ["seq"]
    )
    return candidates.join(records, "job_id").select(
        *schemas.PAGE_ADVERTS.names, "job_description"
    )


def ingest_html_jobs(responses: DataFrame, store: Store) -> DataFrame:
    """Ingest unseen adverts that appear on a results page and have a fetched detail page.

    Returns one row per ID added to the seen index. `added` is false for adverts the page collector
    had already saved. IDs without a valid detail page stay unseen and are retried on the next run.
    """
    hits = parse_search_hits(responses)
    pages = parse_job_records(responses)
    with cached(hits), cached(pages):
        adverts = find_unseen_adverts(hits, pages, store.seen_index)
        existing_ids = prefilter_if_large(
            store.raw_adverts.read().select("job_id"), adverts, ["job_id"]
        )
        flagged = adverts.join(
            existing_ids.distinct().withColumn("added", F.lit(False)), "job_id", "left"
        )
        unseen_adverts = checkpoint(flagged.fillna(True, ["added"]))
        store.rejects.record("ingest_html_jobs", hits, pages)
    split_job_tables(
        unseen_adverts.where("added"), store.page_adverts, store.page_descriptions
    )
    update_seen_index(unseen_adverts, store.seen_index)
    return unseen_adverts


def process_stored_pages(store: Store, dictionaries: Dictionaries) -> DataFrame:
    """Enrich and append unprocessed adverts from the raw and extracted advert tables."""
    raw_adverts = store.raw_adverts.read()
    processed = store.page_processed
    store.rejects.record_adverts_without_id("process_page_adverts", raw_adverts)
    descriptions = store.page_descriptions.read()
    pending_extracted = find_unprocessed_jobs(
        store.page_adverts.read(), descriptions, processed
    )
    pending_raw = store.page_adverts.lacking(
        find_unprocessed_raw_adverts(raw_adverts, processed)
    )
    return processed.append(
        enrich.prepare_page_adverts(
            pending_raw.unionByName(pending_extracted), dictionaries
        )
    )


def refresh_from_pages(
    responses: DataFrame, store: Store, dictionaries: Dictionaries
) -> DataFrame:
    """Run every stage of the page pipeline in order and return the newly processed adverts."""
    ingest_result_counts(responses, store.trend_counts, store.rejects)
    ingest_html_jobs(responses, store)
    return process_stored_pages(store, dictionaries)
