"""Read CSV exports (with header rows) from external tools, flagging malformed records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from advertmill.operators.merge import union_batches
from advertmill.operators.sizing import broadcast_if_small
from advertmill.scratch import checkpoint
from advertmill.sources.files import (
    CSV,
    require_folder,
    is_hidden,
    read_files_recursive,
)

# Line separator auto-detection would also rewrite line endings inside quoted values, so `lineSep`
# is fixed to LF. Trailing CRs in CRLF files, blank lines and then the header are removed afterwards.
_HEADERLESS_CSV = CSV.with_options(header="false", columnNameOfCorruptRecord="_text")
# Hadoop's checksummed local file system cannot handle a ':' in a file name.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'


def read_exports(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    prefix: str = "",
    *,
    header_names: Mapping[str, Sequence[str]] | None = None,
    required: bool = False,
) -> DataFrame:
    """Read every '.csv' file whose path relative to `root` starts with `prefix`.

    `columns` are read as untrimmed strings, with empty values as null. They are matched by position
    or, if `header_names` is given, by looking up their aliases in each file's header, ignoring case
    and underscores. Each row also includes its `file_path` and its position `pos` in that file.

    If a row has the wrong field count or its header is missing a column, `problem` gives the reason
    and `record` holds the row's text. Each hidden file that Spark skips (a path component starts
    with '_' or '.') produces one row with `problem` set. If `required` is set, finding no readable
    files raises `FileNotFoundError`. Records are checkpointed, so the files are read only once.
    """
    paths = list(require_folder(spark, root).files(".csv", prefix))
    hidden_file_rows = [(path, "hidden_file") for path in paths if is_hidden(path)]
    if required and len(paths) == len(hidden_file_rows):
        raise FileNotFoundError(f"no readable '.csv' file starts with {root}/{prefix}")
    options = _NO_CHECKSUM_OPTIONS if any(":" in path for path in paths) else {}
    records_df = checkpoint(_records(spark, root, len(columns), prefix, options))

    header_aggs = [F.min("_number").alias("_first")]
    column_indexes = {name: F.lit(index) for index, name in enumerate(columns)}
    if header_names:
        header_aggs.append(F.min_by("_fields", "_number").alias("_header"))
        column_indexes = {
            name: _find_header_index(header_names[name]) for name in columns
        }
    headers_df = records_df.groupBy("file_path").agg(*header_aggs)
    headers_df = headers_df.select(
        "file_path", "_first", F.array(*column_indexes.values()).alias("_places")
    )
    problem_sql = """CASE WHEN exists(_places, place -> place < 0) THEN 'other_header'
                      WHEN _malformed IS NOT NULL THEN 'wrong_field_count' END"""
    parsed_df = (
        records_df.join(broadcast_if_small(headers_df), "file_path")
        .where("_number > _first")
        .withColumn("problem", F.expr(problem_sql))
        .selectExpr(
            *(
                f"get(_fields, _places[{index}]) AS `{name}`"
                for index, name in enumerate(columns)
            ),
            "file_path",
            "int(_number - _first) AS pos",
            "nvl2(problem, nvl(_malformed, to_json(_fields)), NULL) AS record",
            "problem",
        )
    )
    if not hidden_file_rows:
        return parsed_df
    return union_batches(
        parsed_df,
        spark.createDataFrame(hidden_file_rows, "file_path string, problem string"),
    )


def _records(
    spark: SparkSession, root: str, num_columns: int, prefix: str, options: dict
) -> DataFrame:
    """Read CSV records into `_fields`, numbered in file order by `_number`.

    `_malformed` holds the text of any record that does not have exactly `num_columns` fields.

    The schema declares one extra column so that Spark fills the corrupt record column for valid
    records too. That raw text shows whether a trailing CR in the last field was inside its quotes
    or part of the line ending.
    """
    field_names = [f"_field_{index}" for index in range(num_columns + 1)]
    schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, "_text")]
    )
    raw_df = read_files_recursive(
        spark, root, schema, prefix, _HEADERLESS_CSV.with_options(**options)
    )
    raw_text = F.col("_text")
    last_field = F.col(field_names[-2])
    last_field_without_cr = F.nullif(
        F.regexp_replace(last_field, r"\r\z", ""), F.lit("")
    )
    fields = F.array(
        *field_names[:-2],
        F.when(raw_text.endswith('\r"'), last_field).otherwise(last_field_without_cr),
    )
    malformed_text = F.when(
        raw_text.isNull(), F.to_csv(F.struct(*field_names), CSV.options)
    ).when(
        ~raw_text.rlike(
            rf"\A\n*+{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_columns - 1}}}\z"
        ),
        raw_text,
    )
    return raw_df.where(raw_text.isNull() | raw_text.rlike(r"[^\r\n]")).select(
        fields.alias("_fields"),
        malformed_text.alias("_malformed"),
        "file_path",
        F.monotonically_increasing_id().alias("_number"),
    )


def _find_header_index(aliases: Sequence[str]) -> Column:
    """Return the zero-based index of the header field matching one of `aliases`, or -1."""
    normalised_header = F.transform(
        "_header", lambda name: F.lower(F.regexp_replace(name, r"[\W_]", ""))
    )
    positions = (
        F.array_position(normalised_header, alias.replace("_", "").lower())
        for alias in aliases
    )
    return F.greatest(F.lit(0), *positions).cast("int") - 1
