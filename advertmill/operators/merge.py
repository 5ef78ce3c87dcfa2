"""Deduplicate and merge rows by key. Key comparisons are null-safe by default."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` value per key, plus any per-key `aggregates`.

    Rows are partially aggregated before the shuffle, so this is safe for heavily skewed keys.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order_by` value per key; see `keep_first`."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row"), *aggregates
    )
    original_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated.select(*original_cols, *deduplicated.columns[len(keys) + 1 :])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def align_to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Conform `df` to the stored columns and types, followed by any extra columns it has.

    Incompatible types raise an error, because existing files could not be read as another type.
    """
    extra_fields = [
        field for field in df.schema if field.name not in stored_schema.names
    ]
    return df.to(StructType([*stored_schema, *extra_fields]).toNullable())


def anti_join(
    df: DataFrame, stored: DataFrame, keys: Sequence[str], nullable_keys: bool = True
) -> DataFrame:
    """Return the rows whose key is not in `stored`. Only the key columns of `stored` are read.

    Non-nullable keys allow a plain equi-join, which reuses any existing partitioning on them.
    """
    return _join_on_keys(df, stored, keys, "<=>" if nullable_keys else "=", "left_anti")


def semi_join(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `stored`."""
    return _join_on_keys(df, stored, keys, "<=>", "left_semi")


def _join_on_keys(
    df: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    equality_op: str,
    join_type: str,
) -> DataFrame:
    stored_keys = stored.selectExpr(*(f"`{key}` AS `_stored_{key}`" for key in keys))
    join_condition = " AND ".join(
        f"`{key}` {equality_op} `_stored_{key}`" for key in keys
    )
    return df.join(stored_keys, F.expr(join_condition), join_type)


def upsert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], nullable_keys: bool = True
) -> DataFrame:
    """Upsert a batch with one row per key. Matching rows are fully overwritten, even by nulls.

    The result has the stored columns followed by any new columns from the batch.
    """
    unmatched = anti_join(stored, batch, keys, nullable_keys)
    return union_batches(unmatched, align_to_stored_schema(batch, stored.schema))
