"""Predict a role for adverts that the job board left unlabelled.

The model is a DataFrame that maps each term to weighted roles, so it scales with the data like any
other table. Neither roles nor terms are collected to a single node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.models.features import (
    data_split,
    add_feature_prefix,
    tokenize_words,
    bigrams,
)
from advertmill.operators.ranking import top_n_per_group
from advertmill.operators.skew import salted_lookup_join
from advertmill.scratch import checkpoint

# Each term votes only for the roles it co-occurs with most. A term spread over more roles carries
# little signal, and keeping them all would make scoring O(adverts * roles).
MAX_ROLES_PER_TERM = 3
TITLE_WEIGHT = 10

# Weights are scaled to integers so that sums do not depend on aggregation order.
_WEIGHT_SCALE = 1_000_000


def predict_search_term(described_adverts: DataFrame) -> DataFrame:
    """Return the `known_term`, if any, and a `predicted_term` for each advert with a description.

    The features are the full title, the title's unigrams and bigrams, and the description's words.
    The model is trained on the 'train' rows; the 'test' rows are held out for evaluation. The
    highest-scoring role is predicted, with ties broken by descending name. Adverts with no known
    features fall back to the most frequent role. Predictions are null if there are no 'train' rows.
    """
    full_title = F.array(F.concat(F.lit("="), F.array_join("title_words", " ")))
    title_terms = F.concat(full_title, "title_words", bigrams("title_words"))
    terms = F.concat(
        add_feature_prefix("title", title_terms), tokenize_words("job_description")
    )
    adverts = checkpoint(
        described_adverts.withColumn("title_words", tokenize_words("job_title"))
        .withColumn("known_term", F.lower("search_keywords"))
        .select(
            "job_id",
            data_split("known_term", "unlabelled").alias("data_split"),
            "known_term",
            F.array_distinct(terms).alias("terms"),
        )
    )
    train_df = adverts.where("data_split = 'train'").selectExpr(
        "known_term AS role", "terms"
    )
    advert_terms = adverts.select("job_id", F.explode("terms").alias("term"))
    best_roles = (
        salted_lookup_join(
            advert_terms, fit_term_weights(train_df), "term", spread_by=["job_id"]
        )
        .select("job_id", F.inline("votes"))
        .groupBy("job_id", "role")
        .agg(F.sum("weight").alias("score"))
        .groupBy("job_id")
        .agg(F.max_by("role", F.struct("score", "role")).alias("role"))
    )
    fallback_role = (
        train_df.groupBy("role")
        .count()
        .agg(F.max_by("role", F.struct("count", "role")))
    )
    prediction = F.coalesce("role", fallback_role.scalar()).alias("predicted_term")
    labels = adverts.drop("terms")
    return labels.join(best_roles, "job_id", "left").select(*labels.columns, prediction)


def fit_term_weights(train_df: DataFrame) -> DataFrame:
    """Compute the `votes` (role, weight) of each `term` from adverts with a `role` and `terms`.

    A weight is the squared fraction of the term's adverts that have the role, so one role-specific
    term outweighs many generic ones. Adding 1 to the denominator down-weights rare terms.
    """
    role_terms = train_df.select("role", F.explode("terms").alias("term"))
    counts = checkpoint(role_terms.groupBy("role", "term").count())
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"))
    scale = f"{_WEIGHT_SCALE} * if(startswith(term, 'title='), {TITLE_WEIGHT}, 1)"
    vote = F.expr(
        f"struct(role, ceil({scale} * pow(count / (total + 1), 2)) AS weight)"
    )
    top_roles = top_n_per_group(counts, ["term"], "count", "role", MAX_ROLES_PER_TERM)
    return (
        top_roles.join(totals, "term")
        .groupBy("term")
        .agg(F.collect_list(vote).alias("votes"))
    )
