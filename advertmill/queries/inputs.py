"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from advertmill.operators import enrich
from advertmill.operators.salary import normalize_salaries
from advertmill.operators.sizing import repartition_if_small
from advertmill.operators.tagging import STANDARD_COLUMNS, Dictionaries
from advertmill.scratch import new_scratch_path
from advertmill.sources.files import read_input
from advertmill.sources.store import Store

SITE_URL = "https://jobs.example"


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw HTTP responses."""
    return read_input(spark, data_dir, "responses")


def read_dictionaries(spark: SparkSession, data_dir: str) -> Dictionaries:
    """Read only the three standard dictionaries, so queries have a fixed set of tag columns."""
    entries = read_input(spark, data_dir, "dictionaries")
    return Dictionaries(entries.where(entries.dictionary.isin(*STANDARD_COLUMNS)))


def create_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded from `data_dir` that writes its changes to a new scratch directory."""
    return Store(spark, new_scratch_path(spark), base_dir=data_dir)


def build_described_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed advert rows without the tag and pay columns."""
    description_ids = read_input(spark, data_dir, "jobs_descriptions").select("job_id")
    jobs = repartition_if_small(read_input(spark, data_dir, "jobs"))
    return enrich.clean_labels(enrich.join_descriptions(jobs, description_ids))


def build_tagged_adverts(
    spark: SparkSession, data_dir: str, dictionaries: Dictionaries | None = None
) -> DataFrame:
    """Build the processed advert rows without the pay columns."""
    tags = enrich.replace_description_with_tags(
        read_input(spark, data_dir, "jobs_descriptions"),
        dictionaries or read_dictionaries(spark, data_dir),
    )
    return enrich.clean_labels(
        enrich.join_descriptions(read_input(spark, data_dir, "jobs"), tags)
    )


def build_adverts_with_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed advert rows without tags, which avoids reading the description text."""
    return normalize_salaries(build_described_adverts(spark, data_dir))


def build_processed_adverts(
    spark: SparkSession, data_dir: str, dictionaries: Dictionaries | None = None
) -> DataFrame:
    """Build the full processed advert rows without writing them to a table."""
    return normalize_salaries(build_tagged_adverts(spark, data_dir, dictionaries))
