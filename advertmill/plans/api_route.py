"""The API pipeline: ingest vacancy counts, adverts and descriptions, then process them.

The latest response takes precedence. Every stage is idempotent and makes one atomic write per
table, so a failed run is recovered by rerunning the pipeline.
"""

from pyspark.sql import DataFrame

from advertmill.functions.text import job_id_in_link
from advertmill.operators.api import parse_related_items, parse_search_items
from advertmill.operators.crawl import get_description_backlog, sample_backlog
from advertmill.operators.merge import keep_last
from advertmill.operators.pages import parse_raw_descriptions
from advertmill.operators.sizing import prefilter_by_keys
from advertmill.operators.tagging import Dictionaries
from advertmill.plans.processing import process_full
from advertmill.scratch import cached
from advertmill.sources.rejects import RejectStore
from advertmill.sources.store import Store
from advertmill.sources.tables import Table


def _upsert_latest(
    job_name: str, parsed_df: DataFrame, target: Table, rejects: RejectStore
) -> DataFrame:
    with cached(parsed_df) as items_df:
        valid_df = items_df.where("problem IS NULL")
        upserted_df = target.upsert(keep_last(valid_df, target.keys, ["seq", "pos"]))
        rejects.record(job_name, items_df)
    return upserted_df


def ingest_api_jobs(
    responses: DataFrame, jobs: Table, rejects: RejectStore
) -> DataFrame:
    """Upsert and return the latest landed version of each advert in the search responses."""
    return _upsert_latest(
        "ingest_api_jobs", parse_search_items(responses), jobs, rejects
    )


def ingest_api_trends(
    responses: DataFrame, trends: Table, rejects: RejectStore
) -> DataFrame:
    """Upsert and return the latest landed vacancy count per keyword, location and date."""
    return _upsert_latest(
        "ingest_api_trends", parse_related_items(responses), trends, rejects
    )


def catch_up_descriptions(
    responses: DataFrame,
    store: Store,
    batch_size: int | None = None,
    reprocess_with: Dictionaries | None = None,
    seed: int = 42,
) -> DataFrame:
    """Backfill missing descriptions from each advert's latest landed page; return the added rows.

    `batch_size` limits the run to a sample of the backlog. Vary `seed` between runs, or the same
    ids without a page are sampled every time. With `reprocess_with`, the processed table is
    refreshed if any rows were added; if the run fails during that step, complete it with
    `process_store`.
    """
    backlog_df = get_description_backlog(store.jobs.read(), store.descriptions.read())
    if batch_size is not None:
        backlog_df = sample_backlog(backlog_df, batch_size, seed).select("job_id")
    # The URL contains the job id, so pages can be filtered to the backlog before parsing.
    keyed_df = responses.withColumn("job_id", job_id_in_link("url"))
    pages_df = prefilter_by_keys(keyed_df, backlog_df, ["job_id"])
    latest_df = keep_last(parse_raw_descriptions(pages_df), ["job_id"], ["seq"])
    added_df = store.descriptions.append(
        latest_df.join(backlog_df, "job_id", "left_semi")
    )
    if reprocess_with is not None and not added_df.isEmpty():
        process_store(store, reprocess_with)
    return added_df


def process_store(store: Store, dictionaries: Dictionaries) -> DataFrame:
    """Run `process_full` over the store's adverts and descriptions; return the enriched rows."""
    return process_full(
        store.jobs.read(), store.descriptions.read(), dictionaries, store.processed
    )


def refresh_from_api(
    responses: DataFrame, store: Store, dictionaries: Dictionaries
) -> DataFrame:
    """Run all stages of the API pipeline in order and return the enriched rows."""
    ingest_api_trends(responses, store.trends, store.rejects)
    ingest_api_jobs(responses, store.jobs, store.rejects)
    catch_up_descriptions(responses, store)
    return process_store(store, dictionaries)
