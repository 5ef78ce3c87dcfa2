"""Read responses that were saved as individual files, one response body per file."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmill import schemas
from advertmill.operators.sizing import broadcast_if_small
from advertmill.operators.skew import running_total
from advertmill.sources.files import require_folder, is_hidden, source_file_path


class WholeFileSource:
    """Recursively reads the files in a directory that match `suffixes`, one row per file."""

    def __init__(self, spark: SparkSession, root: str, suffixes: tuple[str, ...]):
        self._folder = require_folder(spark, root)
        self._suffixes = suffixes
        relative_path = F.substr(
            source_file_path(), F.lit(len(self._folder.address()) + 2)
        )
        files_df = _read_binary_files(spark, root, f"*{{{','.join(suffixes)}}}")
        self._files = files_df.withColumn("file_name", relative_path)

    def sizes(self) -> DataFrame:
        """Return each file's relative path as `file_name` and its size as `file_bytes`.

        Spark skips empty and hidden files, so the names come from a directory listing. The size of
        a hidden file is null.
        """
        file_names = list(self._folder.files(self._suffixes))
        fallback_sizes = pa.array(
            [None if is_hidden(name) else 0 for name in file_names], pa.int64()
        )
        listing = pa.table(
            {"file_name": pa.array(file_names, pa.string()), "unread": fallback_sizes}
        )
        listing_df = self._files.sparkSession.createDataFrame(listing)
        files_df = listing_df.join(
            self._files.select("file_name", "length"), "file_name", "full"
        )
        return files_df.selectExpr("file_name", "nvl(length, unread) AS file_bytes")

    def as_responses(self, kind: str, suffix: str = "") -> DataFrame:
        """Return files ending in `suffix` as HTTP 200 responses, with `file_name` as `seq`."""
        files_df = self._files.where(F.col("_metadata.file_name").endswith(suffix))
        return _files_to_responses(files_df.withColumnRenamed("file_name", "seq"), kind)


def read_saved_responses(
    spark: SparkSession, path: str, kind: str, first_seq: int = 1
) -> DataFrame:
    """Read the files at a path or glob as HTTP 200 responses of `kind`, with their URI as `url`.

    `seq` starts at `first_seq` and is assigned in order of modification time, then path.
    """
    files_df = _read_binary_files(spark, path, "*")
    order_by = ["modificationTime", "path"]
    seq_df = running_total(files_df.select(*order_by), F.lit(1), order_by).selectExpr(
        "path", f"running_total + {first_seq - 1:d} AS seq"
    )
    return _files_to_responses(files_df.join(broadcast_if_small(seq_df), "path"), kind)


def _read_binary_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter=pattern)
    return reader.format("binaryFile").load(str(path))


def _files_to_responses(files_df: DataFrame, kind: str) -> DataFrame:
    response_columns = {
        "kind": F.lit(kind),
        "url": F.col("path"),
        "status": F.lit(200),
        "fetched_at": F.col("modificationTime").cast("timestamp_ntz"),
        "search_keywords": F.lit(None).cast("string"),
        "search_location": F.lit(None).cast("string"),
        "body": F.col("content").cast("string"),
    }
    return files_df.withColumns(response_columns).select(*schemas.RESPONSES.names)
