"""Keyword dictionary coverage of the words used in advert descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.functions.text import (
    has_non_word_character,
    join_tags,
    normalize_text,
    words,
)


def audit_dictionaries(descriptions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per distinct description word or token in the (dictionary, token, label) entries.

    `adverts` counts descriptions in which the tagger's tokenizer finds the word. `missed_adverts`
    counts those in which it is found only by splitting on punctuation, like 'adder' in 'Adder/TQL'.
    `verdict` is the first that applies of 'unlisted' (not a dictionary token), 'used',
    'unmatchable' (contains a non-word character) and 'unused'. Word counts are partially
    aggregated before the shuffle.
    """
    tokenized_df = descriptions.select(
        F.array_distinct(words("job_description")).alias("seen"),
        F.split(normalize_text("job_description"), " ").alias("parts"),
    )
    # array_union preserves order, so the words found by the tagger come first.
    exploded_words = F.posexplode(F.array_union("seen", "parts")).alias("place", "word")
    mentions_df = tokenized_df.select(
        F.size("seen").alias("n_seen"), exploded_words
    ).where("word != ''")
    word_counts_df = mentions_df.groupBy("word").agg(
        F.expr("count_if(place < n_seen) AS adverts"),
        F.expr("count_if(place >= n_seen) AS missed_adverts"),
    )
    labels = join_tags(F.collect_set(F.concat_ws("/", "dictionary", "label"))).alias(
        "labels"
    )
    token_labels_df = entries.groupBy(F.col("token").alias("word")).agg(labels)
    verdict = (
        F.when(F.isnull("labels"), "unlisted")
        .when(F.col("adverts") > 0, "used")
        .when(has_non_word_character("word"), "unmatchable")
        .otherwise("unused")
    )
    return (
        token_labels_df.join(word_counts_df, "word", "full")
        .withColumn("verdict", verdict)
        .fillna(0)
        .fillna("")
    )
