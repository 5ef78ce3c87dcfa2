"""Advertiser profiles. The data can be skewed, as one agency may post a large share of adverts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmill.functions.text import split_tags
from advertmill.operators.skew import running_total
from advertmill.reports.selection import VALID_PAY_BAND
from advertmill.scratch import checkpoint

_PROFILE_COLUMNS = ("title", "pay", "label")


def advertiser_profiles(adverts: DataFrame) -> DataFrame:
    """Return each advertiser's advert, distinct title and valid-pay counts, median pay and top skill."""
    value_counts_df = checkpoint(_count_profile_values(adverts))
    summary_df = value_counts_df.groupBy("advertiser").agg(
        F.expr("sum(if(label IS NULL AND pay IS NULL, n, 0))").alias("adverts"),
        F.count("title").alias("titles"),
        F.expr("sum(if(pay IS NULL, 0, n))").alias("valid_pay_adverts"),
        F.expr("min(struct(-n, label)) FILTER (WHERE label IS NOT NULL)").alias("top"),
    )
    medians_df = _median_pay(
        value_counts_df.where("pay IS NOT NULL").select("advertiser", "pay", "n")
    )
    return summary_df.join(medians_df, "advertiser", "left").selectExpr(
        "advertiser.advertiser_name",
        "adverts",
        "titles",
        "valid_pay_adverts",
        "median_pay",
        "top.label AS top_skill",
    )


def _count_profile_values(adverts: DataFrame) -> DataFrame:
    """Count each advertiser's adverts by title, by valid pay and by skill in a single pass.

    At most one of the three columns is non-null per row. The advertiser name is wrapped in a struct
    to make it a null-safe join key.
    """

    def build_struct(**values: Column) -> Column:
        return F.struct(
            *(values.get(name, F.lit(None)).alias(name) for name in _PROFILE_COLUMNS)
        )

    valid_pay = F.array_compact(
        F.array(F.when(VALID_PAY_BAND.holds(), build_struct(pay=F.col("per_annum"))))
    )
    skills = F.transform(split_tags("skill"), lambda label: build_struct(label=label))
    profile_values = F.concat(
        F.array(build_struct(title=F.col("job_title"))), valid_pay, skills
    )
    return (
        adverts.select(
            F.struct("advertiser_name").alias("advertiser"), F.inline(profile_values)
        )
        .groupBy("advertiser", *_PROFILE_COLUMNS)
        .agg(F.count("*").alias("n"))
    )


def _median_pay(pay_counts: DataFrame) -> DataFrame:
    """Compute exact medians by averaging the pay values whose cumulative count range spans the midpoint."""
    cumulative_df = running_total(
        pay_counts, F.col("n"), order=["pay"], within=["advertiser"]
    )
    midpoint_df = cumulative_df.where(
        "group_total BETWEEN 2 * (running_total - n) AND 2 * running_total"
    )
    return midpoint_df.groupBy("advertiser").agg(F.avg("pay").alias("median_pay"))
