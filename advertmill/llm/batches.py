"""Helpers for running vectorised text processing in Spark tasks on size-bounded Arrow slices."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from advertmill.llm.arrays import run_start_mask

SLICE_SIZE = 2**21


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def iter_bounded_slices(
    values: pa.Array, slice_size: int = SLICE_SIZE
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_size` bytes or list items, never splitting a value.

    Python workers are reused across tasks, so unused Arrow memory is released to the operating
    system after each slice.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // slice_size, prepend=-1)
    )
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each slice of `input_col`.

    Only `input_col` is serialized to the Python worker, and no shuffle is required.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_bounded_slices(batch, slice_size):
                columns = zip(func(values), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Nondeterministic so the optimizer doesn't run the UDF once for a filter and again for output.
    udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    temp_col = f"results_{uuid.uuid4().hex}"
    output_cols = {name: F.col(temp_col)[name] for name in result_type.names}
    return (
        df.withColumn(temp_col, udf(input_col)).withColumns(output_cols).drop(temp_col)
    )


def map_sorted_groups(
    df: DataFrame,
    key: str,
    order_by: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Group by an integer `key` and apply `func` to each group, sorted by `order_by`.

    Groups must be small. Unlike `applyInArrow`, this transfers many groups per Arrow batch.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            starts = np.flatnonzero(run_start_mask(batch[key].to_numpy())).tolist()
            if len(starts) > 1:
                yield pa.concat_batches(
                    [func(batch[start:end]) for start, end in pairwise(starts)]
                )
            pending = [batch[starts[-1] :]]
        yield from map(func, pending)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, order_by)
        .mapInArrow(process_groups, schema)
    )
