"""Feature hashing and the train/test split shared by the models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmill.functions.text import normalize_text

HOLDOUT_MODULUS = 5


def data_split(target_col: str, unlabelled_split: str) -> Column:
    """Assign every fifth id to 'test', the rest to 'train', and null targets to `unlabelled_split`.

    Rows in every split get a prediction.
    """
    return (
        F.when(F.isnull(target_col), unlabelled_split)
        .when(F.expr(f"job_id % {HOLDOUT_MODULUS} = 0"), "test")
        .otherwise("train")
    )


def tokenize_words(text_col: str) -> Column:
    """Split a text column into normalized words. Null yields an empty array."""
    return F.array_remove(
        F.split(normalize_text(F.coalesce(text_col, F.lit(""))), " "), ""
    )


def bigrams(words_col: str) -> Column:
    """Return the space-joined bigrams of an array column of words."""
    next_words = F.slice(words_col, 2, F.array_size(words_col))
    return F.transform(
        next_words, lambda word, i: F.concat_ws(" ", F.get(words_col, i), word)
    )


def add_feature_prefix(prefix: str, values: Column) -> Column:
    """Format values as 'prefix=value', so the same word is a distinct feature in each field."""
    return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}="), value))


def hash_features(df: DataFrame, num_features: int) -> DataFrame:
    """Replace the `terms` array with a fixed-size hashed `features` vector."""
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(df).drop("terms")
