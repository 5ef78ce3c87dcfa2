"""Queries that train a model on the adverts and generate predictions for all of them."""

from pyspark.sql import DataFrame, SparkSession

from advertmill.models import pay, roles
from advertmill.operators.enrich import join_descriptions
from advertmill.operators.sizing import repartition_if_small
from advertmill.queries.inputs import build_processed_adverts
from advertmill.sources.files import read_input


def estimate_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual pay for every advert with a model trained on those that disclose it."""
    return pay.estimate_missing_salaries(build_processed_adverts(spark, data_dir))


def predict_search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a role for each advert that has a description, using its title and description."""
    descriptions = repartition_if_small(
        read_input(spark, data_dir, "jobs_descriptions")
    )
    adverts = join_descriptions(read_input(spark, data_dir, "jobs"), descriptions)
    return roles.predict_search_term(adverts)
