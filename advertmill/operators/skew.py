"""Skew-resistant joins, running totals and range expansion."""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmill.functions import ColumnOrName
from advertmill.scratch import checkpoint

ROWS_PER_SALT = 1_000
MAX_SALT_BUCKETS = 8_192
MAX_HOT_KEYS = 10_000

# A slice holds at most 2^12 rows.
SLICE_BITS = 12
# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
_ROW_BITS = 33

# Maximum number of rows that one row explodes into before a repartition.
FAN_OUT = 4_096


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join `df`, which may be heavily skewed, to `lookup_df`, which has few rows per key.

    Rows with hot keys are salted by hashing `spread_by`, columns that distinguish them, and the
    matching lookup rows are replicated once per salt. The hot key list is capped and broadcast; any
    key beyond the cap has a negligible share of the rows and joins unsalted. Adaptive query
    execution cannot handle this skew, as it does not split a join with an aggregated side. The keys
    of `df` are scanned twice.
    """
    num_salts = F.expr(
        f"int(least(ceil(count / {ROWS_PER_SALT}), {MAX_SALT_BUCKETS})) AS _salts"
    )
    key_counts_df = df.groupBy(key).count().where(f"count > {ROWS_PER_SALT}")
    hot_keys_df = F.broadcast(
        key_counts_df.orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, num_salts)
    )
    # Null keys never match, so they can be spread across all salt buckets.
    salt_buckets = F.expr(
        f"if(`{key}` IS NULL, {MAX_SALT_BUCKETS}, coalesce(_salts, 1))"
    )
    salted_df = df.join(hot_keys_df, key, "left").select(
        *df.columns, F.pmod(F.hash(*spread_by), salt_buckets).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").select(
        *lookup_df.columns,
        F.expr("explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"),
    )
    joined_df = salted_df.join(replicated_df, [key, "_salt"], "left")
    return joined_df.select(*df.columns, *lookup_df.drop(key).columns)


def with_range_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add `_slice`, an ascending id that splits the sorted rows into slices of bounded size.

    Range partitioning relies on sampling, so the result is checkpointed to give all consumers the
    same slice boundaries.
    """
    row_id = F.monotonically_increasing_id()
    return checkpoint(
        df.orderBy(*order).withColumn("_slice", F.shiftright(row_id, SLICE_BITS))
    )


def running_total(
    df: DataFrame,
    amount: Column,
    order: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `amount` within each group, and `group_total`.

    `order` must have no ties, and the group columns must not contain nulls. A plain window function
    would sort a whole group in one task. Instead, each slice is summed independently, then offset
    by the totals of the preceding slices in its sorted partition and of the preceding partitions.
    The only step that spans a whole group therefore reads one row per partition, regardless of the
    group's size.
    """
    sliced_df = with_range_slices(df, [*within, *order])
    partition_id = F.shiftright("_slice", _ROW_BITS - SLICE_BITS).alias("_partition")
    slice_totals_df = sliced_df.groupBy(*within, partition_id, "_slice").agg(
        F.sum(amount).alias("_sum")
    )
    partition_totals_df = slice_totals_df.groupBy(*within, "_partition").agg(
        F.sum("_sum").alias("_sum")
    )
    partition_offsets_df = partition_totals_df.select(
        *within,
        "_partition",
        _exclusive_running_sum(within, "_partition").alias("_start"),
        F.sum("_sum").over(Window.partitionBy(*within)).alias("group_total"),
    )
    offset = F.col("_start") + _exclusive_running_sum([*within, "_partition"], "_slice")
    slice_offsets_df = slice_totals_df.join(
        partition_offsets_df, [*within, "_partition"]
    ).withColumn("_offset", offset)
    slice_running_sum = F.sum(amount).over(
        Window.partitionBy(*within, "_slice").orderBy(*order)
    )
    return sliced_df.join(slice_offsets_df, [*within, "_slice"]).select(
        *df.columns,
        (F.col("_offset") + slice_running_sum).alias("running_total"),
        "group_total",
    )


def _exclusive_running_sum(group: Sequence[str], order: str) -> Column:
    return F.sum("_sum").over(Window.partitionBy(*group).orderBy(order)) - F.col("_sum")


def explode_range(df: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, in column `name`.

    Long ranges are split into progressively smaller blocks, with a repartition after each split, so
    no single task builds a large array or expands an entire long range. Short ranges need no
    shuffle.
    """
    bounds = {"_first": start.cast("long"), "_last": end.cast("long")}
    ranges_df = checkpoint(df.withColumns(bounds).where("_first <= _last"))
    max_span = ranges_df.agg(F.expr("max(_last - _first)")).first()[0] or 0
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = takewhile(
        lambda step: step <= max_span, (FAN_OUT**level for level in count(1))
    )
    for step in reversed(list(steps)):
        ranges_df = (
            ranges_df.withColumn(
                "_first", F.expr(f"explode(sequence(_first, _last, {step}L))")
            )
            .withColumn("_last", F.expr(f"_first + least(_last - _first, {step - 1}L)"))
            .repartition(num_partitions)
        )
    return ranges_df.select(
        *df.columns, F.explode(F.sequence("_first", "_last")).alias(name)
    )
