"""Estimate annual pay for adverts that do not state it."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.functions.text import split_tags
from advertmill.models.features import (
    data_split,
    hash_features,
    add_feature_prefix,
    tokenize_words,
)
from advertmill.reports.selection import VALID_PAY_BAND, PayBand
from advertmill.scratch import checkpoint

CATEGORICAL_COLUMNS = (
    "search_keywords",
    "search_location",
    "job_classification",
    "job_work_type",
)

# Small enough for the normal equation solver, which fits the model in a single pass over the data.
FEATURE_BUCKETS = 1_024
# The ridge penalty acts as a prior worth this many adverts, so its effect shrinks as data grows.
PRIOR_ADVERT_COUNT = 10


def estimate_missing_salaries(
    adverts: DataFrame, band: PayBand = VALID_PAY_BAND
) -> DataFrame:
    """Return each advert's `stated_pay` (null outside `band`) and `estimated_pay` (clipped to it).

    Seniority, role and location affect pay multiplicatively, so a ridge regression is fitted to log
    pay. It is trained on the title words, categorical columns and tags of the 'train' rows; the
    'test' rows are held out for evaluation. Estimates are null if there are no 'train' rows.
    """
    terms = F.concat(
        add_feature_prefix("title", tokenize_words("job_title")),
        *(
            add_feature_prefix(name, split_tags(name))
            for name in ("skill", "programming", "qualification")
        ),
        F.array(*(F.concat_ws("=", F.lit(name), name) for name in CATEGORICAL_COLUMNS)),
    )
    examples = adverts.withColumn(
        "stated_pay", F.when(band.holds(), F.col("per_annum"))
    ).select(
        "job_id",
        data_split("stated_pay", "unpriced").alias("data_split"),
        "stated_pay",
        terms.alias("terms"),
    )
    examples = checkpoint(hash_features(examples, FEATURE_BUCKETS))
    output_cols = ("job_id", "data_split", "stated_pay")
    train_df = examples.where("data_split = 'train'").withColumn(
        "label", F.log("stated_pay")
    )
    n_train, label_stddev = train_df.agg(F.count("*"), F.stddev_pop("label")).first()
    if not n_train:
        return examples.selectExpr(*output_cols, "double(NULL) AS estimated_pay")
    regression = LinearRegression(
        solver="normal",
        standardization=False,
        regParam=PRIOR_ADVERT_COUNT * label_stddev / n_train,
    )
    estimate_expr = (
        f"least(greatest(round(exp(prediction)), {band.low}D), {band.high}D)"
    )
    predictions = regression.fit(train_df).transform(examples)
    return predictions.selectExpr(*output_cols, f"{estimate_expr} AS estimated_pay")
