"""Read and write Parquet and CSV (with header rows) at a local path or storage URI."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from advertmill import schemas
from advertmill.sources.folders import HadoopPath


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and the options needed to preserve values on a write/read round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def with_options(self, **options: str) -> "FileFormat":
        """Return a copy of this format with added or overridden options, such as `sep`."""
        return replace(self, options={**self.options, **options})

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df` in this format that adds a `_SUCCESS` marker on commit."""
        writer = df.write.format(self.name).options(**self.options)
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")

    def reader(self, spark: SparkSession, schema: StructType | None) -> DataFrameReader:
        """Return a reader for this format. `schema` is required for CSV but not for Parquet."""
        if schema is None and self.name == "csv":
            raise ValueError("CSV holds no types: declare a schema to read it")
        reader = spark.read.format(self.name).options(**self.options)
        return reader if schema is None else reader.schema(schema)


PARQUET = FileFormat("parquet")
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        # An explicit separator stops the reader from rewriting line endings inside quoted values.
        "lineSep": "\n",
        # Multiline CSV files are not splittable (one task per file), so limit the file size.
        "multiLine": "true",
        "maxRecordsPerFile": "500000",
    },
)

FORMATS = {"parquet": PARQUET, "csv": CSV}


def get_file_format(name: str) -> FileFormat:
    """Look up a file format by name, either 'parquet' or 'csv'."""
    if name not in FORMATS:
        raise ValueError(
            f"unsupported file format {name!r}: use one of {', '.join(FORMATS)}"
        )
    return FORMATS[name]


def _infer_file_format(path: str, separator: str) -> FileFormat:
    file_format = get_file_format(
        path.rstrip("/").rpartition("/")[2].rpartition(".")[2].lower()
    )
    return (
        file_format.with_options(sep=separator) if file_format is CSV else file_format
    )


def write_file(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write `df` to a new path, inferring the format from the extension."""
    _infer_file_format(path, separator).writer(df).save(path)


def read_file(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str = ",",
    keep_empty: bool = True,
) -> DataFrame:
    """Read a dataset written by `write_file`, inferring the format from the extension.

    CSV does not distinguish null from an empty string. Both are read as '' if `keep_empty` is set,
    and as null otherwise.
    """
    file_format = _infer_file_format(path, separator)
    df = file_format.reader(spark, schema).load(path)
    return df.fillna("") if keep_empty and file_format.name == "csv" else df


def read_files_recursive(
    spark: SparkSession,
    root: str,
    schema: StructType,
    prefix: str = "",
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Recursively read the files of a format whose path relative to `root` starts with `prefix`.

    The relative path is added as `file_path`. Files with other extensions are skipped, and the
    result is empty if nothing matches. A missing root raises `FileNotFoundError`, as it is more
    likely a typo than an empty dataset.
    """
    root_dir = require_folder(spark, root)
    load_path = (
        root_dir / f"{prefix}*"
        if prefix and not prefix.endswith("/")
        else root_dir / prefix
    )
    if not HadoopPath(spark, load_path).exists():
        return create_empty_df(spark, schema).withColumn("file_path", F.lit(""))
    return (
        file_format.reader(spark, schema)
        .options(recursiveFileLookup="true", pathGlobFilter=f"*.{file_format.name}")
        .load(load_path)
        .withColumn(
            "file_path",
            F.substr(source_file_path(), F.lit(len(root_dir.address()) + 2)),
        )
    )


def require_folder(spark: SparkSession, path: str) -> HadoopPath:
    """Return `path` as a `HadoopPath`, raising `FileNotFoundError` if it does not exist."""
    directory = HadoopPath(spark, path)
    if not directory.exists():
        raise FileNotFoundError(f"there is nothing at {path}")
    return directory


def is_hidden(path: str) -> bool:
    """Return whether Spark silently skips this relative path as a hidden or metadata file."""
    return any(
        part[0] == "." or (part[0] == "_" and "=" not in part)
        for part in path.split("/")
    )


def source_file_path() -> Column:
    """Return a column with the full, percent-decoded URI of each row's source file."""
    return F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `schemas.INPUT_TABLES` from a data directory."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        input_path(data_dir, name)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = (
        f"cast(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
