"""Clique detection for very large groups of near-duplicates, avoiding all-pairs comparison.

For any template set, the intersection of two sets is at least the template minus the shingles
missing from either, and their union is at most the template plus the shingles added by either. Sets
that each differ from the template by less than half of what the threshold allows therefore form a
clique, which takes only one exact comparison per set to verify. Tiled verification then compares
the clique only with the other members of its buckets. The choice of template affects performance,
but never the resulting edges.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertmill.llm.joins import broadcast_or_salted_join, with_ids
from advertmill.operators.merge import keep_last
from advertmill.operators.skew import salted_lookup_join
from advertmill.scratch import checkpoint_to_parquet

# Up to this bucket size, all-pairs comparison is cheaper than detecting cliques first.
HUGE_BUCKET = 8_192

_TEMPLATE_SAMPLE_SIZE = 32


def find_cliques(
    buckets_df: DataFrame,
    read_shingles: Callable[[DataFrame], DataFrame],
    threshold: float,
) -> DataFrame:
    """Return `doc_id`, `clique`, `size` and `copies` for clique members in oversized buckets.

    `read_shingles` must add `shingles`, `size` and `copies` to a DataFrame with a `doc_id` column.
    """
    oversized_df = buckets_df.where(F.col("members") > HUGE_BUCKET)
    if oversized_df.isEmpty():
        return oversized_df.selectExpr(
            "doc_id", "0L AS clique", "0L AS size", "0L AS copies"
        ).limit(0)
    sets_df = checkpoint_to_parquet(
        read_shingles(_select_representatives(oversized_df.select("doc_id", "bucket")))
    )
    num_missing = F.size("template") - F.col("common")
    num_added = F.col("size") - F.col("common")
    return checkpoint_to_parquet(
        salted_lookup_join(
            sets_df,
            _build_consensus_templates(sets_df, threshold),
            "clique",
            spread_by=["doc_id"],
        )
        .withColumn("common", F.size(F.array_intersect("shingles", "template")))
        .where(
            num_missing + threshold * num_added
            < (1 - threshold) / 2 * F.size("template")
        )
        .select("doc_id", "clique", "size", "copies")
    )


def build_clique_edges(cliques_df: DataFrame) -> DataFrame:
    """Return the edges within each clique, using the output schema of `tiles.verify`."""
    totals_df = cliques_df.groupBy("clique").agg(
        F.min("doc_id").alias("centre"), F.sum("copies").alias("total")
    )
    edges_df = broadcast_or_salted_join(cliques_df, totals_df, "clique")
    return edges_df.selectExpr("doc_id", "centre", "total - copies AS linked")


def _select_representatives(oversized_df: DataFrame) -> DataFrame:
    """Assign each set the top-ranked set in its oversized buckets as its representative (`clique`).

    Sets are ranked by how many oversized buckets they appear in, so that a group of near-duplicates
    converges on one representative.
    """
    counts_df = oversized_df.join(oversized_df.groupBy("doc_id").count(), "doc_id")
    representatives_df = checkpoint_to_parquet(
        keep_last(counts_df, ["bucket"], ["count", "doc_id"])
    )
    candidates_df = broadcast_or_salted_join(
        oversized_df, representatives_df.withColumnRenamed("doc_id", "clique"), "bucket"
    )
    return checkpoint_to_parquet(
        keep_last(candidates_df, ["doc_id"], ["count", "clique"])
    )


def _build_consensus_templates(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Build a `template` per `clique` from the shingles found in a majority of sampled sets.

    This approximates the original text, which is half as far from each edited copy as the copies
    are from each other. The sample is the representative plus some sets whose similarity to it
    meets the threshold.
    """
    representatives_df = with_ids(
        sets_df, sets_df.selectExpr("clique AS doc_id").distinct()
    )
    representatives_df = representatives_df.selectExpr(
        "doc_id AS clique", "shingles AS leader"
    )
    sample_slot = F.pmod(F.xxhash64("doc_id"), _TEMPLATE_SAMPLE_SIZE)
    candidates_df = with_ids(
        sets_df,
        sets_df.groupBy("clique", sample_slot).agg(F.min("doc_id").alias("doc_id")),
    )
    num_common = F.size(F.array_intersect("shingles", "leader"))
    sample_df = (
        candidates_df.join(representatives_df, "clique")
        .where(
            num_common / (F.col("size") + F.size("leader") - num_common) >= threshold
        )
        .select("clique", "shingles")
        .union(representatives_df)
        .withColumn("voters", F.count("*").over(Window.partitionBy("clique")))
    )
    shingles_df = sample_df.select(
        "clique", "voters", F.explode("shingles").alias("shingle")
    )
    majority_df = (
        shingles_df.groupBy(*shingles_df.columns).count().where("2 * count > voters")
    )
    templates_df = majority_df.groupBy("clique").agg(
        F.collect_list("shingle").alias("template")
    )
    return checkpoint_to_parquet(templates_df)
