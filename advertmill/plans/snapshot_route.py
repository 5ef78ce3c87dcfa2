"""Snapshot pipeline: write daily snapshots to object storage and build a processed dataset."""

from pyspark.sql import DataFrame, SparkSession

from advertmill.operators.enrich import prepare_snapshot_adverts
from advertmill.operators.tagging import Dictionaries
from advertmill.sources.dictionaries import read_dictionary_folder
from advertmill.sources.rejects import RejectStore
from advertmill.sources.snapshots import (
    compact_snapshots,
    read_snapshots,
    write_snapshots,
)
from advertmill.sources.tables import Table


def write_daily_snapshots(
    raw_adverts: DataFrame, root: str, file_format: str = "parquet"
) -> None:
    """Write one snapshot per search term, location and day, overwriting matching snapshots.

    Rows with a null ID are written to 'rejects' under the same root.
    """
    write_snapshots(raw_adverts.where("job_id IS NOT NULL"), root, file_format)
    rejects = RejectStore(raw_adverts.sparkSession, f"{root}/rejects")
    rejects.record_adverts_without_id("write_daily_snapshots", raw_adverts)


def process_snapshots(
    spark: SparkSession,
    root: str,
    dictionary_path: str,
    output_path: str,
    term_prefix: str = "",
) -> DataFrame:
    """Deduplicate and enrich snapshot adverts, then overwrite and return the output table."""
    dictionaries = Dictionaries(read_dictionary_folder(spark, dictionary_path))
    adverts = compact_snapshots(read_snapshots(spark, root, term_prefix)).drop(
        "seq", "snapshots"
    )
    return Table(spark, output_path).replace(
        prepare_snapshot_adverts(adverts, dictionaries)
    )
