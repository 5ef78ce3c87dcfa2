"""Crawl planning and coverage: fetch queues, description backlogs and missing pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertmill.functions.text import slug
from advertmill.operators.api import parse_page_metadata
from advertmill.operators.merge import keep_last
from advertmill.operators.pages import parse_search_hits
from advertmill.operators.skew import explode_range, salted_lookup_join, running_total
from advertmill.scratch import checkpoint

SEARCH_KEY_COLUMNS = ("search_keywords", "search_location", "search_date")

_TITLE_BUCKETS = 256


def get_first_hits(responses: DataFrame) -> DataFrame:
    """Return each job ID in the search results with the `seq` of the first page that lists it."""
    hits = parse_search_hits(responses).where("problem IS NULL")
    return hits.groupBy("job_id").agg(F.min("seq").alias("seq"))


def filter_unseen_ids(df: DataFrame, seen_index: DataFrame) -> DataFrame:
    """Return the rows whose job ID is not in the seen index. Deduplicate the IDs beforehand."""
    return df.join(seen_index, "job_id", "left_anti")


def first_seen(df: DataFrame, timestamp_col: str = "search_date") -> DataFrame:
    """Build one seen index entry per job ID, with the earliest time it was seen."""
    valid_df = df.where("job_id IS NOT NULL")
    return valid_df.groupBy("job_id").agg(F.min(timestamp_col).alias("scrape_date"))


def get_description_backlog(jobs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return the job IDs with no description row. A row with null or blank text counts as present."""
    return jobs.select("job_id").join(descriptions, "job_id", "left_anti")


def rank_missing_descriptions(jobs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return the description backlog, numbered as `backlog_no` in descending job ID order."""
    backlog = get_description_backlog(jobs, descriptions)
    ranked = running_total(backlog, F.lit(1), order=[F.desc("job_id")])
    return ranked.selectExpr("job_id", "running_total AS backlog_no")


def sample_backlog(backlog: DataFrame, size: int = 200, seed: int = 42) -> DataFrame:
    """Uniformly sample exactly `size` job IDs, or all if there are fewer, and add `backlog_size`.

    The sample depends only on the IDs and the seed, so it is deterministic across task retries.
    """
    sampled = backlog.orderBy(F.xxhash64(F.lit(seed), "job_id"), "job_id").limit(size)
    return sampled.select(
        "job_id", backlog.agg(F.count("*")).scalar().alias("backlog_size")
    )


def build_capped_fetch_queue(
    responses: DataFrame, seen_index: DataFrame, budget: int = 100
) -> DataFrame:
    """Return the unseen adverts to fetch per search, numbered in discovery order as `fetch_no`.

    Each search is capped at `budget` adverts and at the lowest hit count its pages reported.
    """
    hits = parse_search_hits(responses).where("problem IS NULL")
    # Wrap the join key in a struct so that null keywords or locations still match.
    search_key = F.struct(*SEARCH_KEY_COLUMNS).alias("search")
    discovered = checkpoint(
        hits.withColumn("search_date", F.to_date("fetched_at"))
        .groupBy(search_key, "job_id")
        .agg(
            F.min(F.struct("seq", "pos")).alias("found_at"),
            F.min("total_hits").alias("hits"),
        )
    )
    min_hits = discovered.groupBy("search").agg(F.min("hits").alias("fewest_hits"))
    unseen_ids = filter_unseen_ids(
        discovered.select("job_id").distinct(), seen_index
    ).withColumn("unseen", F.lit(True))
    discovery_window = Window.partitionBy("search").orderBy("found_at")
    return (
        salted_lookup_join(discovered, unseen_ids, "job_id", spread_by=["search"])
        .where("unseen")
        .withColumn("fetch_no", F.row_number().over(discovery_window))
        .where(f"fetch_no <= {budget:d}")
        .join(min_hits, "search")
        .where("fewest_hits IS NULL OR fetch_no <= fewest_hits")
        .select("search.*", "job_id", "fetch_no")
    )


def build_search_requests(
    titles: DataFrame, locations: DataFrame, responses: DataFrame, site_url: str
) -> DataFrame:
    """Build one request URL per planned title, location and results page.

    The page count comes from the search's latest API response and is at least one. Duplicate
    titles and locations in the plan are ignored, but a title is listed under each of its families.
    """
    # Cross join titles and locations through hash buckets. This distributes the work across the
    # cluster without assuming that either side is small enough to broadcast.
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(_TITLE_BUCKETS - 1)))
    title_bucket = F.pmod(F.hash("family", "title"), F.lit(_TITLE_BUCKETS))
    bucketed_titles = (
        titles.select("family", "title").distinct().withColumn("block", title_bucket)
    )
    searches = bucketed_titles.join(
        locations.distinct().withColumn("block", all_buckets), "block"
    )
    page_counts = (
        parse_page_metadata(responses)
        .where("total_pages IS NOT NULL")
        .selectExpr(
            "search_keywords AS title", "search_location AS place", "seq", "total_pages"
        )
    )
    latest_page_counts = keep_last(page_counts, ["title", "place"], ["seq"])
    searches_with_counts = searches.join(latest_page_counts, ["title", "place"], "left")
    query = F.expr("if(page_number > 1, concat('?page=', page_number), '')")
    path = F.format_string("/%s-jobs/in-%s", slug("title"), slug("place"))
    return (
        explode_range(
            searches_with_counts,
            F.lit(1),
            F.expr("greatest(total_pages, 1)"),
            "page_number",
        )
        .select("family", "title", "place", "page_number")
        .withColumn("request_url", F.concat(F.lit(site_url), path, query))
    )


def compute_crawl_coverage(responses: DataFrame) -> DataFrame:
    """Count requests, failures, and expected, landed and missing pages per API search and day."""
    page_stats = (
        parse_page_metadata(responses)
        .select("seq", *SEARCH_KEY_COLUMNS, "page_number", "total_pages", "readable")
        .distinct()
        .groupBy(*SEARCH_KEY_COLUMNS, "page_number")
        .agg(
            F.count("*").alias("requests"),
            F.expr("count_if(NOT readable)").alias("failed"),
            F.max("total_pages").alias("announced"),
        )
    )
    # Each window partition has only one row per page number, however often the search was fetched.
    expected_pages = F.max("announced").over(Window.partitionBy(*SEARCH_KEY_COLUMNS))
    return (
        page_stats.withColumn("expected", expected_pages)
        .groupBy(*SEARCH_KEY_COLUMNS)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("failed").alias("failed"),
            F.max("expected").alias("expected_pages"),
            F.expr("count_if(page_number BETWEEN 1 AND expected)").alias(
                "landed_pages"
            ),
        )
        .withColumn("missing_pages", F.expr("expected_pages - landed_pages"))
    )
