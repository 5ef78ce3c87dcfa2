"""Snapshots of collected adverts, partitioned by search term, place and day.

    <root>/adverts/term=<slug>/place=<slug>/day=<date>/run=<number>/    one snapshot's adverts
    <root>/index/run=<number>/    the job ids in each snapshot; written last to commit the run

The current version of a snapshot is the one written by its latest committed run. A rerun therefore
replaces only the snapshots it contains, atomically on commit, and never deletes another run's files.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from advertmill import schemas
from advertmill.functions.text import slug
from advertmill.operators.merge import keep_first, union_batches
from advertmill.operators.sizing import broadcast_if_small, estimate_write_partitions
from advertmill.scratch import checkpoint
from advertmill.sources.files import (
    FORMATS,
    FileFormat,
    get_file_format,
    create_empty_df,
)
from advertmill.sources.folders import HadoopPath

SNAPSHOT_KEY = ("term_slug", "place_slug", "snapshot_day")

_PARTITION_COLUMNS = ("term", "place", "day", "run")
_UNSAFE_PATH_CHAR_PATTERN = "[^a-z0-9-]"
_MAX_SLUG_PREFIX_LENGTH = 60


def slugify_searches(adverts_df: DataFrame) -> DataFrame:
    """Add the `SNAPSHOT_KEY` columns: the search term slug, location slug and search date."""
    return adverts_df.withColumns(
        {
            "term_slug": slug("search_keywords"),
            "place_slug": slug("search_location"),
            "snapshot_day": F.to_date("search_date"),
        }
    )


def _encode_partition_value(slug_column: str) -> Column:
    """Encode a slug as a partition value that is safe on any file system.

    Empty, overlong or unsafe slugs become a sanitised prefix plus a hash; others are unchanged.
    """
    sanitised = F.regexp_replace(
        F.substring(slug_column, 1, _MAX_SLUG_PREFIX_LENGTH),
        _UNSAFE_PATH_CHAR_PATTERN,
        "_",
    )
    is_path_safe = (sanitised == F.col(slug_column)) & (sanitised != "")
    digest = F.substring(F.sha2(slug_column, 256), 1, 16)
    return F.when(is_path_safe, sanitised).otherwise(
        F.concat_ws("_", sanitised, digest)
    )


def _add_partition_columns(keyed_df: DataFrame) -> DataFrame:
    term = _encode_partition_value("term_slug")
    place = _encode_partition_value("place_slug")
    return keyed_df.withColumns(
        {"term": term, "place": place, "day": F.col("snapshot_day")}
    )


def _build_snapshot_index(adverts_df: DataFrame) -> DataFrame:
    return slugify_searches(adverts_df).select(*SNAPSHOT_KEY, "job_id").distinct()


def write_snapshots(
    adverts_df: DataFrame, root: str, file_format: str = "parquet"
) -> None:
    """Write raw adverts as a new run, keeping the lowest `seq` per `job_id` in each snapshot.

    Every advert must have a `job_id`.
    """
    create_writer = get_file_format(file_format).writer
    index_dir = HadoopPath(adverts_df.sparkSession, f"{root}/index")
    last_run = max(
        (int(name.removeprefix("run=")) for name in index_dir.names("run=*")), default=0
    )
    run_id = f"{last_run + 1:08d}"
    index_dir.touch(f"run={run_id}/_STARTED")

    deduped_df = keep_first(
        slugify_searches(adverts_df), [*SNAPSHOT_KEY, "job_id"], ["seq"]
    )
    # Range partitioning keeps a small snapshot in one file and spreads a large one across tasks.
    repartitioned_df = deduped_df.repartitionByRange(
        estimate_write_partitions(adverts_df), *SNAPSHOT_KEY, "job_id"
    )
    output_df = _add_partition_columns(repartitioned_df).withColumn(
        "run", F.lit(run_id)
    )
    output_df = output_df.select(*schemas.RAW_ADVERTS.names, *_PARTITION_COLUMNS)
    create_writer(output_df).mode("append").partitionBy(*_PARTITION_COLUMNS).save(
        f"{root}/adverts"
    )
    create_writer(_build_snapshot_index(adverts_df)).mode("append").save(
        index_dir / f"run={run_id}"
    )


def read_snapshots(spark: SparkSession, root: str, term_prefix: str = "") -> DataFrame:
    """Read the current snapshots whose term starts with `term_prefix`, adding `SNAPSHOT_KEY`.

    Each run is read in the format it was written in. The index identifies the current partitions;
    those of other terms and of superseded or uncommitted runs are pruned without opening their
    files. Raises `FileNotFoundError` if `root` has no committed run.
    """
    index_dir = HadoopPath(spark, f"{root}/index")
    committed_runs = index_dir.completed_names()
    if not committed_runs:
        raise FileNotFoundError(f"there are no snapshots at {root}")
    slug_prefix = term_prefix.lower().replace(" ", "-")
    matches_term = F.startswith("term_slug", F.lit(slug_prefix))
    uncommitted_runs = sorted(set(index_dir.names("run=*")) - set(committed_runs))
    is_committed = ~F.col("run").isin(
        [name.removeprefix("run=") for name in uncommitted_runs]
    )
    formats = [
        f
        for f in FORMATS.values()
        if HadoopPath(spark, index_dir / f"run=*/*.{f.name}").exists()
    ]

    adverts_df = _read_partitioned_files(
        spark, f"{root}/adverts", schemas.RAW_ADVERTS, _PARTITION_COLUMNS, formats
    )
    sanitised_prefix = re.sub(
        _UNSAFE_PATH_CHAR_PATTERN, "_", slug_prefix[:_MAX_SLUG_PREFIX_LENGTH]
    )
    adverts_df = adverts_df.where(
        is_committed & F.col("term").startswith(sanitised_prefix)
    )
    if len(committed_runs) > 1:
        index_df = _read_partitioned_files(
            spark,
            index_dir.path,
            _build_snapshot_index(adverts_df).schema,
            ["run"],
            formats,
        )
        runs_by_snapshot = (
            index_df.where(is_committed).fillna("").groupBy(*SNAPSHOT_KEY)
        )
        # Joining on partition columns against a filtered side enables dynamic partition pruning.
        latest_runs_df = checkpoint(
            runs_by_snapshot.agg(F.max("run").alias("run"))
        ).where(matches_term)
        partition_key = F.concat_ws("/", *_PARTITION_COLUMNS)
        current_df = broadcast_if_small(
            _add_partition_columns(latest_runs_df).select(
                partition_key.alias("current")
            )
        )
        adverts_df = adverts_df.join(
            current_df, partition_key == F.col("current"), "left_semi"
        )
    # The CSV reader returns null for an empty search term or location.
    keyed_df = slugify_searches(
        adverts_df.fillna("", ["search_keywords", "search_location"])
    )
    return keyed_df.where(matches_term).select(
        *schemas.RAW_ADVERTS.names, *SNAPSHOT_KEY
    )


def _read_partitioned_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_columns: Sequence[str],
    formats: Sequence[FileFormat],
) -> DataFrame:
    """Read and union the files of `formats` under `path`, with `partition_columns` as strings."""
    schema = StructType(
        [*schema, *(StructField(name, StringType()) for name in partition_columns)]
    )
    readers = (
        f.reader(spark, schema).option("pathGlobFilter", f"*.{f.name}") for f in formats
    )
    dfs = (
        [reader.load(path) for reader in readers]
        if HadoopPath(spark, path).exists()
        else []
    )
    return union_batches(create_empty_df(spark, schema), *dfs)


def describe_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per snapshot with its term's first word, advert count and `seq` range."""
    term_head = F.substring_index("term_slug", "-", 1).alias("term_head")
    return snapshots_df.groupBy(*SNAPSHOT_KEY, term_head).agg(
        F.count("*").alias("adverts"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def compact_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate adverts by `job_id`, keeping the first row in `SNAPSHOT_KEY` order.

    The `snapshots` column counts the snapshots that contain each advert.
    """
    snapshot_count = F.count("*").alias("snapshots")
    deduped_df = keep_first(snapshots_df, ["job_id"], SNAPSHOT_KEY, snapshot_count)
    return deduped_df.select(
        *schemas.drop_fields(schemas.RAW_ADVERTS, "seq").names, "seq", "snapshots"
    )
