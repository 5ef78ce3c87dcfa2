"""Advert counts and shares by skill, language and qualification.

A share needs both the per-label count and the total advert count. To compute both in one pass,
every advert is also counted under a null label. Window functions then run over the aggregated
labels, whose cardinality is bounded by the dictionary, rather than over individual adverts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmill.functions.dates import month_key
from advertmill.functions.text import split_tags
from advertmill.operators.merge import union_batches
from advertmill.operators.ranking import percent, top_n_per_group, top_n
from advertmill.reports.selection import (
    FACETS,
    PLAUSIBLE_PAY_BAND,
    VALID_PAY_BAND,
    WITHIN_MARKET,
    split_markets_by_size,
    cube_by_facets,
)
from advertmill.scratch import checkpoint, checkpoint_to_parquet


def explode_labels_with_total(tag_col: str) -> Column:
    """Explode a tag column into one row per `label`, plus a null-label row used for totals."""
    return F.explode(F.array_append(split_tags(tag_col), F.lit(None))).alias("label")


def group_total(measure: str, group: Sequence[str]) -> Column:
    """Return the group's total for a measure, taken from its null-label row."""
    return F.expr(f"max(if(label IS NULL, {measure}, NULL))").over(
        Window.partitionBy(*group)
    )


def _count_by_label(
    adverts: DataFrame, tag_col: str, group: Sequence[str] = ()
) -> DataFrame:
    exploded_df = adverts.select(*group, explode_labels_with_total(tag_col))
    return exploded_df.groupBy(*group, "label").agg(F.count("*").alias("adverts"))


def _with_shares(
    counts: DataFrame, group: Sequence[str], digits: int | None = None
) -> DataFrame:
    return (
        counts.withColumn("based_on", group_total("adverts", group))
        .where("label IS NOT NULL")
        .withColumn("share_pct", percent("adverts", "based_on", digits))
    )


def tag_demand(adverts: DataFrame, tag_col: str, limit: int | None = None) -> DataFrame:
    """Rank the labels of a tag column by advert count and add their share of all adverts.

    Untagged adverts count towards the total, so shares need not add up to 100.
    """
    shares_df = _with_shares(_count_by_label(adverts, tag_col), group=(), digits=2)
    return top_n(shares_df.drop("based_on"), "adverts", "label", limit)


def skill_demand(adverts: DataFrame, limit: int | None = None) -> DataFrame:
    """Compute `tag_demand` for skills."""
    return tag_demand(adverts, "skill", limit)


def language_demand(adverts: DataFrame, limit: int | None = None) -> DataFrame:
    """Compute `tag_demand` for programming languages."""
    return tag_demand(adverts, "programming", limit)


def report_totals(adverts: DataFrame) -> DataFrame:
    """Return a single row with the advert and tag mention totals that the charts are based on."""

    def count_mentions(tag_col: str) -> Column:
        return F.coalesce(F.sum(F.array_size(split_tags(tag_col))), F.lit(0))

    return adverts.agg(
        F.count("*").alias("adverts"),
        F.count_if(PLAUSIBLE_PAY_BAND.holds()).alias("sane_pay_adverts"),
        F.count_if(VALID_PAY_BAND.holds()).alias("valid_pay_adverts"),
        count_mentions("skill").alias("skill_mentions"),
        count_mentions("programming").alias("language_mentions"),
    )


def demand_by_all_facets(adverts: DataFrame, tag_col: str = "skill") -> DataFrame:
    """Compute tag demand for every dashboard facet selection; a null facet means 'All'.

    Each small market is aggregated within a single partition. Large markets are pre-aggregated by
    facet combination, so only their counts are shuffled.
    """
    # Checkpoint first: the split scans these columns repeatedly and `adverts` may be expensive.
    small_markets_df, large_markets_df = split_markets_by_size(
        checkpoint_to_parquet(adverts.select(*FACETS, tag_col))
    )
    count_dfs = (
        small_markets_df.select(
            *FACETS, explode_labels_with_total(tag_col), F.lit(1).alias("adverts")
        ),
        _count_by_label(large_markets_df, tag_col, FACETS),
    )
    cube_dfs = (
        cube_by_facets(df, ["label"], ["adverts"], WITHIN_MARKET) for df in count_dfs
    )
    shares_df = union_batches(*(_with_shares(cube_df, FACETS) for cube_df in cube_dfs))
    return shares_df.withColumnRenamed("based_on", "selection_adverts")


def top_skills_by_market(adverts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most requested skills per role and city, with their share of that market."""
    market_cols = ("search_keywords", "search_location")
    shares_df = _with_shares(
        _count_by_label(adverts, "skill", market_cols), market_cols
    )
    top_skills_df = top_n_per_group(shares_df, market_cols, "adverts", "label", limit)
    return top_skills_df.select(
        *market_cols, "rank_no", "label", "adverts", "share_pct"
    )


def monthly_skill_trend(adverts: DataFrame, tag_col: str = "skill") -> DataFrame:
    """Return each label's share of adverts per posting month, with the previous month's share.

    Every label is listed in every month that has adverts, so a drop to zero is visible.
    """
    dated_df = adverts.where("job_posted_time IS NOT NULL")
    monthly_df = dated_df.withColumn("month", F.trunc("job_posted_time", "month"))
    counts_df = checkpoint(_count_by_label(monthly_df, tag_col, ["month"]))
    # The collected list stays small, with at most one element per calendar month.
    month_list = F.expr("collect_list(struct(month, adverts AS total))")
    months_df = counts_df.where("label IS NULL").agg(month_list)
    labels_df = counts_df.where("label IS NOT NULL").select("label").distinct()
    label_months_df = labels_df.withColumn("months", months_df.scalar()).select(
        "label", F.inline("months")
    )
    label_window = Window.partitionBy("label").orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(label_window), 1) == F.col(
        "month"
    )
    return (
        label_months_df.join(counts_df, ["label", "month"], "left")
        .fillna(0, ["adverts"])
        .withColumn("share_pct", percent("adverts", "total"))
        .select(
            month_key("month").alias("posted_month"),
            "label",
            "adverts",
            "share_pct",
            F.when(is_consecutive, F.lag("share_pct").over(label_window)).alias(
                "previous_share_pct"
            ),
        )
    )
