"""Top-N rankings and percentages of totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percent(numerator: str, denominator: str, digits: int | None = None) -> Column:
    """Return the ratio of two columns as a percentage, rounded half to even to `digits` if given."""
    percentage = F.expr(f"100D * {numerator} / {denominator}")
    return percentage if digits is None else F.bround(percentage, digits)


def top_n(
    df: DataFrame, metric_col: str, label_col: str, limit: int | None
) -> DataFrame:
    """Return the top `limit` rows by metric, ranked as `rank_no`, breaking ties by ascending label.

    Each task computes a local top N, so only those rows are shuffled for ranking. Without a limit,
    all rows move to a single partition, which only suits bounded inputs such as one row per
    dictionary label.
    """
    sort_order = (F.desc(metric_col), F.asc(label_col))
    top_df = df if limit is None else df.orderBy(*sort_order).limit(limit)
    return top_df.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*sort_order))
    )


def top_n_ascending(
    df: DataFrame, metric_col: str, label_col: str, limit: int
) -> DataFrame:
    """Return the `top_n` rows, numbered in ascending order as `list_no` for plotting bar charts."""
    top_df = df.orderBy(F.desc(metric_col), F.asc(label_col)).limit(limit)
    ascending_window = Window.orderBy(F.asc(metric_col), F.desc(label_col))
    return top_df.withColumn("list_no", F.row_number().over(ascending_window))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    metric_col: str,
    label_col: str,
    limit: int | None,
) -> DataFrame:
    """Return the `top_n` rows for each group. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc(metric_col), F.asc(label_col)
    )
    ranked = df.withColumn("rank_no", F.row_number().over(window))
    return ranked if limit is None else ranked.where(f"rank_no <= {limit:d}")


def with_share_of_total(counts: DataFrame, metric_col: str, digits: int) -> DataFrame:
    """Add `share_pct`, each row's percentage of the metric total. Intended for small aggregates."""
    total = F.sum(metric_col).over(Window.partitionBy())
    return counts.withColumn("_total", total).select(
        *counts.columns, percent(metric_col, "_total", digits).alias("share_pct")
    )
