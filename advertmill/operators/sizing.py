"""Optimizations based on table size. They affect performance only, never results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmill.operators.merge import semi_join
from advertmill.scratch import checkpoint

BROADCAST_BYTE_LIMIT = 64 * 2**20
LARGE_TABLE_BYTES = 2**30

_BITMAP_ROW_BYTES = 32
_TARGET_FILE_BYTES = 256 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_SPLIT_BYTES = 4 * 2**20

# Minimum amount of compressed text whose parsing cost justifies a separate task.
_PARSING_TASK_BYTES = 2**18

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a scan, this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that would leave most cores idle during expensive per-row work.

    Tasks read whole row groups, so inputs with few row groups have low parallelism. An input large
    enough for one row group per core is returned unchanged. Non-empty partitions are counted only
    for plain scans, because doing so for any other plan would recompute its upstream stages.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(cores, size_bytes // _PARSING_TASK_BYTES)
    if target_partitions < 2 or size_bytes >= cores * _ROW_GROUP_BYTES:
        return df
    non_empty_partitions = 1 + size_bytes // _MIN_SPLIT_BYTES
    if non_empty_partitions > target_partitions / 2 and _is_plain_scan(df):
        non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(target_partitions)
        if non_empty_partitions <= target_partitions / 2
        else df
    )


def _is_plain_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 2 MB, unless the session already sets a limit.

    By default, a batch of long texts grows with its partition up to 64 MB, and a worker holds two
    batches at once. A row larger than the limit is still sent whole. Spark reads the setting at
    execution time, so it is left in place for the rest of the session.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def estimate_write_partitions(df: DataFrame) -> int:
    """Return the number of write partitions: one per core, or more to limit file size."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _TARGET_FILE_BYTES,
    )
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def can_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame of primitive columns and return whether it fits the broadcast limit."""
    row_bytes = F.octet_length(F.concat_ws("", *df.columns)) + 8 * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTE_LIMIT


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the limit; otherwise the join shuffles as usual."""
    return F.broadcast(df) if can_broadcast(df) else df


def prefilter_if_large(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table by the join keys of a small batch, ahead of the shuffle.

    The join's shuffle then scales with the batch rather than the whole table. The result may
    contain false positives, so the join is still required.
    """
    if estimate_size_bytes(table) < LARGE_TABLE_BYTES:
        return table
    return prefilter_by_keys(table, batch, keys)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `prefilter_if_large`, but for a table of any size. Useful before expensive per-row work.

    The batch's key ranges are pushed down to the scan, which skips old files because ids and dates
    increase over time. If the keys can be broadcast, a semi join removes the remaining unmatched
    rows; otherwise a bitmap of key hashes removes most of them.
    """
    keys_df = checkpoint(batch.select(*keys))
    key_ranges = keys_df.agg(*(F.array(F.min(key), F.max(key)) for key in keys)).first()
    for key, (min_value, max_value) in zip(keys, key_ranges):
        table = table.where(F.isnull(key) | F.col(key).between(min_value, max_value))
    if can_broadcast(keys_df):
        return semi_join(table, F.broadcast(keys_df), keys)
    candidates_df, _ = split_by_bitmap(
        table, keys_df.to(table.select(*keys).schema.toNullable()), keys
    )
    return candidates_df


def split_by_bitmap(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into rows whose keys may be in `keys_df` and rows whose keys definitely are not.

    A broadcast bitmap of key hashes acts as a Bloom filter, so `table` is not shuffled. Its size is
    bounded regardless of the number of keys. `keys` are SQL expressions and must have the same
    types on both sides.
    """
    num_words = BROADCAST_BYTE_LIMIT // _BITMAP_ROW_BYTES
    if num_words < 1:
        return table, table.limit(0)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {num_words})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == bitmap_df["_word"]) & (
        bit_mask.bitwiseAND(bitmap_df["_bits"]) != 0
    )
    return table.join(bitmap_df, is_set, "left_semi"), table.join(
        bitmap_df, is_set, "left_anti"
    )
