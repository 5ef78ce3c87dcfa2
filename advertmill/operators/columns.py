"""Generic column transformations for any DataFrame."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from advertmill.functions.text import TAG_SEPARATOR, tag_list


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, ensuring that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, which would re-parse a body
    for every predicate on the result. A single-row generator blocks pushdown of those predicates,
    while filters on the other columns still reach the scan.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(computed)))


def move_key_first(df: DataFrame, key: str = "job_id") -> DataFrame:
    """Reorder the columns so that `key` comes first."""
    return df.select(key, *(name for name in df.columns if name != key))


def stringify_leaf_types(schema: StructType) -> StructType:
    """Change numeric and boolean fields to strings, for strict casting by `flatten_struct`."""

    def stringify(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return stringify_leaf_types(data_type)
        return (
            StringType()
            if isinstance(data_type, NumericType | BooleanType)
            else data_type
        )

    return StructType(
        [StructField(field.name, stringify(field.dataType)) for field in schema]
    )


def flatten_struct(
    struct: Column, schema: StructType, prefix: str = ""
) -> Iterator[Column]:
    """Yield one column per leaf field of a struct, named by its underscore-joined path.

    String arrays are joined into a delimited string. Other fields are cast to their type in
    `schema`, or become null if the cast fails.
    """
    for field in schema:
        name = prefix + field.name
        value = struct.getField(field.name)
        if isinstance(field.dataType, StructType):
            yield from flatten_struct(value, field.dataType, f"{name}_")
        elif field.dataType == ArrayType(StringType()):
            yield F.array_join(value, TAG_SEPARATOR).alias(name)
        else:
            yield value.try_cast(field.dataType).alias(name)


def coerce_dates(df: DataFrame, formats: Mapping[str, str | None]) -> DataFrame:
    """Convert columns to dates: parse strings by their format, truncate timestamps (format None)."""
    return df.withColumns(
        {name: F.try_to_date(name, fmt) for name, fmt in formats.items()}
    )


def tags_to_arrays(
    df: DataFrame, *columns: str, separator: str = TAG_SEPARATOR
) -> DataFrame:
    """Split delimited tag strings into arrays of trimmed labels, keeping order and duplicates."""
    return df.withColumns({name: tag_list(name, separator) for name in columns})


def tags_to_strings(
    df: DataFrame, *columns: str, separator: str = TAG_SEPARATOR
) -> DataFrame:
    """Join arrays of labels into delimited strings, which CSV files and SQL tables can store."""
    return df.withColumns({name: F.concat_ws(separator, name) for name in columns})


def explode_tags(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Explode tag columns into one row per key, `tag_column` and `label`, with a 1-based `tag_no`.

    Each row also has the list length as `tag_count` and the normalized list as `tags`. An empty
    list yields a single row with `tag_no` 0 and a null label.
    """
    unpivoted_df = tags_to_arrays(
        df.unpivot(key, list(columns), "tag_column", "tags"), "tags"
    )
    exploded_df = unpivoted_df.select(
        "*", F.posexplode_outer("tags").alias("_i", "label")
    ).selectExpr(
        key,
        "tag_column",
        "nvl(_i + 1, 0) AS tag_no",
        "label",
        "size(tags) AS tag_count",
        "tags",
    )
    return tags_to_strings(exploded_df, "tags")
