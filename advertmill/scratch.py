"""Checkpointing and caching helpers for intermediate results that must survive executor loss.

Checkpoints are written to the shared directory configured in `spark.checkpoint.dir`.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from advertmill.sources.folders import HadoopPath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_transient_folders: ContextVar[list[str] | None] = ContextVar(
    "transient_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="advertmill-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/work-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage so that later actions see the same data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate lineage and reset size statistics.

    Use this in loops: size estimates carry over regular checkpoints and multiply with every join.
    Inside `transient_tables`, the files are deleted when the block exits unless `lasting` is set.
    """
    path = new_scratch_path(rows.sparkSession)
    if not lasting and (transient_paths := _transient_folders.get()) is not None:
        transient_paths.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def transient_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the non-`lasting` tables that `checkpoint_to_parquet` wrote in the block."""
    transient_paths = []
    token = _transient_folders.set(transient_paths)
    try:
        yield
    finally:
        _transient_folders.reset(token)
        for parent, _, name in (path.rpartition("/") for path in transient_paths):
            HadoopPath(spark, parent).discard(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
