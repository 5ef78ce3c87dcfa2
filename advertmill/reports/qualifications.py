"""Reports on the education level that adverts require."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmill.functions.text import TAG_SEPARATOR
from advertmill.operators.cards import get_first_details
from advertmill.operators.pages import parse_job_cards, parse_job_details
from advertmill.operators.ranking import with_share_of_total
from advertmill.operators.tagging import QUALIFICATION, Dictionaries, tag_keywords

HIGHER_DEGREE = "Higher Degree"
CERTIFICATE = "Certificate"
NO_DEGREE_REQUIRED = "No Degree Required"


def _highest_qualification(default: str) -> Column:
    labels = F.split("qualification", TAG_SEPARATOR)
    return (
        F.when(F.array_contains(labels, HIGHER_DEGREE), HIGHER_DEGREE)
        .when(F.array_contains(labels, CERTIFICATE), CERTIFICATE)
        .otherwise(default)
    )


def classify_qualification(adverts: DataFrame) -> DataFrame:
    """Add `qualification_class`: 'Higher Degree', else 'Certificate', else 'No Degree'."""
    return adverts.withColumn(
        "qualification_class", _highest_qualification("No Degree")
    )


def qualification_mix(adverts: DataFrame) -> DataFrame:
    """Return the count and share of adverts in each qualification class."""
    grouped_by_class = classify_qualification(adverts).groupBy("qualification_class")
    return with_share_of_total(
        grouped_by_class.agg(F.count("*").alias("adverts")), "adverts", digits=2
    )


def classify_degree_requirement(cards: DataFrame) -> DataFrame:
    """Add `requires_degree` and `degree_class` based on each card's `qualification` tags.

    Only descriptions with no qualification keyword are classified as 'No'. Cards with a missing
    description have null tags and are classified as 'Yes' and 'Other'.
    """
    has_no_qualification = F.col("qualification") == ""
    return cards.withColumns(
        {
            "degree_class": F.when(has_no_qualification, NO_DEGREE_REQUIRED).otherwise(
                _highest_qualification("Other")
            ),
            "requires_degree": F.when(has_no_qualification, "No").otherwise("Yes"),
        }
    )


def degree_class_counts(responses: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Count result cards per degree class, with a subtotal for each `requires_degree` value."""
    # Aggregate cards per advert before the join to avoid skew from promoted adverts.
    card_counts_df = (
        parse_job_cards(responses)
        .where("pos IS NOT NULL")
        .select("seq", "pos", "job_id")
        .distinct()
        .groupBy("job_id")
        .count()
    )
    details_df = parse_job_details(responses)
    details_df = tag_keywords(details_df, dictionaries, QUALIFICATION, normalized=True)
    qualifications_df = get_first_details(details_df, "qualification")
    requirement_window = Window.partitionBy("requires_degree")
    return (
        classify_degree_requirement(
            card_counts_df.join(qualifications_df, "job_id", "left")
        )
        .groupBy("degree_class", "requires_degree")
        .agg(F.sum("count").alias("cards"))
        .withColumn("requirement_cards", F.sum("cards").over(requirement_window))
    )


def degree_requirement_counts(
    responses: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Count the result cards that do and do not require a qualification."""
    class_counts_df = degree_class_counts(responses, dictionaries)
    return class_counts_df.groupBy("requires_degree").agg(F.sum("cards").alias("cards"))
