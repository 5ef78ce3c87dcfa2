"""Streaming versions of the batch jobs. Each produces the same final table as its batch version.

All writes merge by key, so replaying a micro-batch is idempotent. Responses can arrive days late,
so no watermark is applied unless the caller requests one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from advertmill import schemas
from advertmill.functions.dates import week_start
from advertmill.operators.api import parse_related_items, parse_search_items
from advertmill.operators.crawl import get_first_hits
from advertmill.operators.enrich import prepare_page_adverts
from advertmill.operators.merge import keep_first, keep_last
from advertmill.operators.sizing import prefilter_if_large
from advertmill.operators.tagging import SKILL, Dictionaries, explode_labels
from advertmill.scratch import cached, checkpoint
from advertmill.sources.rejects import RejectStore
from advertmill.sources.tables import Table
from advertmill.streaming.feeds import Feed

_NUM_SALT_BUCKETS = 64


def stream_new_ids(
    source: Feed, seen_index: Table, new_ids_table: Table
) -> StreamingQuery:
    """Append each job ID from incoming results pages that is not in the seen index, exactly once.

    IDs are deduplicated against the output table rather than a state store. This allows map-side
    aggregation of a promoted advert's hits before the shuffle, and survives losing the checkpoint.
    """

    def process_batch(responses_df: DataFrame) -> None:
        new_ids_table.insert_new(
            seen_index.lacking(checkpoint(get_first_hits(responses_df)))
        )

    return source.follow(source.read(schemas.RESPONSES), process_batch)


def stream_api_jobs(
    source: Feed, jobs_table: Table, rejects: RejectStore
) -> StreamingQuery:
    """Upsert each advert from its latest search API response, regardless of arrival order."""
    lineage_table = _get_lineage_table(jobs_table)

    def process_batch(responses_df: DataFrame) -> None:
        with cached(parse_search_items(responses_df)) as items_df:
            latest_df = keep_last(
                items_df.where("problem IS NULL"), ["job_id"], ["seq", "pos"]
            )
            is_current = "origin IS NULL OR struct(seq, pos) >= origin"
            updates_df = checkpoint(
                _join_lineage(latest_df, lineage_table).where(is_current)
            )
            rejects.record("ingest_api_jobs", items_df)
        lineage_table.upsert(updates_df)
        jobs_table.upsert(updates_df)

    return source.follow(source.read(schemas.RESPONSES), process_batch)


def stream_process_jobs(
    source: Feed,
    dictionaries: Dictionaries,
    processed_table: Table,
    rejects: RejectStore,
) -> StreamingQuery:
    """Enrich and store the earliest saved record of each advert, regardless of arrival order.

    An advert is written as soon as it arrives and is updated only if an earlier record arrives out
    of order, as when a large backlog is split into micro-batches. Rows written by other jobs are
    left unchanged.
    """
    lineage_table = _get_lineage_table(processed_table)

    def process_batch(raw_adverts_df: DataFrame) -> None:
        rejects.record_adverts_without_id("process_page_adverts", raw_adverts_df)
        earliest_df = keep_first(
            raw_adverts_df.where("job_id IS NOT NULL"), ["job_id"], ["seq"]
        )
        incoming_df = _join_lineage(
            earliest_df.withColumn("pos", F.lit(0)), lineage_table
        )
        new_df = processed_table.lacking(incoming_df.where("origin IS NULL"))
        updates_df = checkpoint(new_df.union(incoming_df.where("seq <= origin.seq")))
        lineage_table.upsert(updates_df)
        for write, condition in (processed_table.append, "IS NULL"), (
            processed_table.upsert,
            "IS NOT NULL",
        ):
            adverts_df = updates_df.where(f"origin {condition}").drop(
                "seq", "pos", "origin"
            )
            if not adverts_df.isEmpty():
                write(prepare_page_adverts(adverts_df, dictionaries))

    return source.follow(source.read(schemas.RAW_ADVERTS), process_batch)


def stream_trend_snapshots(
    source: Feed, trends_table: Table, allowed_lateness: str | None = None
) -> StreamingQuery:
    """Upsert the latest vacancy count per keyword, location and day, regardless of arrival order.

    The state store tracks which response each count came from. `allowed_lateness`, such as
    '14 days', sets a watermark that bounds the state but drops responses arriving later than that.
    """
    items_df = parse_related_items(source.read(schemas.RESPONSES)).where(
        "problem IS NULL"
    )
    items_df = _add_event_day(items_df, "search_date", allowed_lateness)
    latest_df = items_df.groupBy(F.window("day", "1 day"), *trends_table.keys).agg(
        F.max_by("total_jobs", F.struct("seq", "pos")).alias("total_jobs")
    )
    return source.follow(latest_df, trends_table.upsert, output_mode="update")


def stream_skill_demand(
    source: Feed,
    dictionaries: Dictionaries,
    weekly_table: Table,
    open_weeks: int | None = None,
) -> StreamingQuery:
    """Maintain exact distinct advert counts per week and skill, regardless of arrival order.

    The state store holds every counted advert. `open_weeks` sets a watermark that bounds the state
    to that many recent weeks but drops late rows for older weeks.
    """
    adverts_df = source.read(schemas.RAW_ADVERTS).where("job_id IS NOT NULL")
    mentions_df = explode_labels(adverts_df, dictionaries, SKILL).select(
        week_start("search_date").alias("week_start"),
        "label",
        "job_id",
        F.pmod(F.xxhash64("seq"), F.lit(_NUM_SALT_BUCKETS)).alias("salt"),
    )
    allowed_lateness = f"{7 * open_weeks - 1} days" if open_weeks else None
    group_cols = ["day", "week_start", "label"]
    # Streaming deduplication has no map-side step, so deduplicate on a salted key first to reduce
    # skew from heavily duplicated adverts.
    counts_df = (
        _add_event_day(mentions_df, "week_start", allowed_lateness)
        .dropDuplicates([*group_cols, "job_id", "salt"])
        .dropDuplicates([*group_cols, "job_id"])
        .groupBy(*group_cols)
        .agg(F.count("*").alias("adverts"))
    )
    return source.follow(counts_df, weekly_table.upsert, output_mode="update")


def _get_lineage_table(adverts_table: Table) -> Table:
    """Return the companion table that records the source (seq, pos) of each streamed advert.

    Lineage is written first, and a row whose position equals its recorded origin is still applied,
    so a micro-batch interrupted between the two writes is completed on replay.
    """
    path = f"{adverts_table.path.rstrip('/')}_origins"
    return Table(
        adverts_table.spark, path, ["job_id"], schemas.ORIGINS, nullable_keys=False
    )


def _join_lineage(batch_df: DataFrame, lineage_table: Table) -> DataFrame:
    lineage_df = prefilter_if_large(lineage_table.read(), batch_df, ["job_id"])
    return batch_df.join(
        lineage_df.selectExpr("job_id", "struct(seq, pos) AS origin"), "job_id", "left"
    )


def _add_event_day(
    df: DataFrame, date_col: str, allowed_lateness: str | None
) -> DataFrame:
    """Add `day`, the date at midnight UTC in any session time zone, with an optional watermark."""
    df = df.withColumn(
        "day", F.expr(f"timestamp_seconds(86400L * unix_date({date_col}))")
    )
    return df.withWatermark("day", allowed_lateness) if allowed_lateness else df
