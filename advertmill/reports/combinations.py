"""Co-occurrence and frequent itemset reports for skills and programming languages."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmill.functions.text import join_tags, split_tags
from advertmill.operators.tagging import PROGRAMMING, SKILL, STANDARD_COLUMNS
from advertmill.scratch import checkpoint


def _prefixed_tags() -> Column:
    """Return an advert's skills and languages as a sorted array of 'Skill/...' and 'Programming/...'."""

    def prefix_labels(dictionary: str) -> Column:
        labels = split_tags(STANDARD_COLUMNS[dictionary])
        return F.transform(
            labels, lambda label: F.concat(F.lit(f"{dictionary}/"), label)
        )

    return F.sort_array(
        F.concat(prefix_labels(SKILL), prefix_labels(PROGRAMMING))
    ).alias("tags")


def skill_pairs(adverts: DataFrame) -> DataFrame:
    """Return co-occurring tag pairs with their `lift`, the ratio of observed to expected frequency.

    Pairs are generated within each advert, so their number is bounded by the dictionary size rather
    than the data volume.
    """
    # A tag's self-pair gives its total advert count, which is the maximum count among its pairs.
    pair_counts_df = (
        adverts.select(_prefixed_tags())
        .select("tags", F.posexplode_outer("tags").alias("place", "tag_a"))
        .selectExpr("tag_a", "explode(slice(tags, place + 1, size(tags))) AS tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.count("*").alias("adverts"))
    )
    return (
        pair_counts_df.withColumn(
            "adverts_a", F.max("adverts").over(Window.partitionBy("tag_a"))
        )
        .withColumn("adverts_b", F.max("adverts").over(Window.partitionBy("tag_b")))
        .where("tag_a != tag_b")
        .withColumn("total", adverts.agg(F.count("*")).scalar())
        .withColumn(
            "lift", F.expr("double(adverts) * total / (double(adverts_a) * adverts_b)")
        )
        .drop("total")
    )


def frequent_skill_sets(
    adverts: DataFrame, min_share: Fraction = Fraction("0.005"), min_adverts: int = 2
) -> DataFrame:
    """Return tag sets of any size that meet both the `min_adverts` and `min_share` thresholds."""
    baskets_df = checkpoint(adverts.select(_prefixed_tags()))
    total = baskets_df.count()
    min_count = max(min_adverts, math.ceil(min_share * total))
    # FPGrowth uses ceil(minSupport * total); subtracting 0.5 avoids floating-point rounding errors.
    min_support = min(1.0, (min_count - 0.5) / max(total, 1))
    model = FPGrowth(itemsCol="tags", minSupport=min_support).fit(baskets_df)
    return model.freqItemsets.where(F.col("freq") >= min_count).select(
        join_tags("items").alias("tags"),
        F.array_size("items").alias("set_size"),
        F.col("freq").alias("adverts"),
        F.expr(f"try_divide(100D * freq, {total})").alias("share_pct"),
    )
