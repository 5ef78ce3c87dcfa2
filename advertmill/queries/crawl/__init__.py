"""Queries that determine what the collectors should fetch next."""

from pyspark.sql import DataFrame, SparkSession

from advertmill.operators import crawl, graph
from advertmill.queries.inputs import SITE_URL, read_responses
from advertmill.sources.files import read_input


def missing_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adverts with no description, ranked by descending ID."""
    descriptions = read_input(spark, data_dir, "jobs_descriptions")
    return crawl.rank_missing_descriptions(
        read_input(spark, data_dir, "jobs"), descriptions
    )


def sample_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample the next batch of 200 adverts that need a description."""
    descriptions = read_input(spark, data_dir, "jobs_descriptions")
    backlog = crawl.get_description_backlog(
        read_input(spark, data_dir, "jobs"), descriptions
    )
    return crawl.sample_backlog(backlog, size=200, seed=42)


def unseen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs missing from the seen index, each with the first results page that lists it."""
    hits = crawl.get_first_hits(read_responses(spark, data_dir))
    return crawl.filter_unseen_ids(hits, read_input(spark, data_dir, "jobs_indexes"))


def cap_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fetch queue of up to 100 unseen adverts per search, in discovery order."""
    seen_index = read_input(spark, data_dir, "jobs_indexes")
    return crawl.build_capped_fetch_queue(
        read_responses(spark, data_dir), seen_index, budget=100
    )


def search_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search request URL per title, location and page."""
    titles = read_input(spark, data_dir, "search_titles")
    locations = read_input(spark, data_dir, "search_places")
    return crawl.build_search_requests(
        titles, locations, read_responses(spark, data_dir), SITE_URL
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected and missing results pages per API search and day."""
    return crawl.compute_crawl_coverage(read_responses(spark, data_dir))


def related_search_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group search terms connected by the job board's related-search suggestions."""
    return graph.group_related_searches(read_responses(spark, data_dir))
