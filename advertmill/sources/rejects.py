"""Dead-letter storage for rejected input records, so they can be counted, fixed and replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmill import schemas
from advertmill.operators.merge import union_batches
from advertmill.sources.files import create_empty_df
from advertmill.sources.folders import HadoopPath
from advertmill.sources.tables import Table

_REJECT_COLUMN_RENAMES = {"url": "source", "file_path": "source", "problem": "reason"}


class RejectStore:
    """Rejected records stored under `path`, with one table per job so jobs can run concurrently."""

    keys = ("job", "source", "seq", "pos")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopPath(spark, path)

    def record(self, job: str, *parsed: DataFrame) -> None:
        """Store the rows with a non-null `problem`. Idempotent: reruns do not add duplicates.

        Rows are traced to their source by `url` or `file_path`, `seq`, `pos` and `record`,
        whichever are present.
        """
        rejects_df = union_batches(*map(_select_rejects, parsed))
        self._table(job).insert_new(rejects_df.withColumn("job", F.lit(job)).distinct())

    def record_adverts_without_id(self, job: str, raw_adverts_df: DataFrame) -> None:
        """Store the raw adverts with a null `job_id`, serialising each full row as JSON."""
        reject_exprs = ("seq", "'no_id' AS problem", "to_json(struct(*)) AS record")
        self.record(
            job, raw_adverts_df.where("job_id IS NULL").selectExpr(*reject_exprs)
        )

    def read(self) -> DataFrame:
        """Read the rejected records of all jobs."""
        job_dfs = (self._table(job).read() for job in self._folder.names())
        return union_batches(create_empty_df(self.spark, schemas.REJECTS), *job_dfs)

    def _table(self, job: str) -> Table:
        return Table(self.spark, self._folder / job, self.keys, schemas.REJECTS)


def _select_rejects(parsed: DataFrame) -> DataFrame:
    return (
        parsed.where("problem IS NOT NULL")
        .withColumnsRenamed(_REJECT_COLUMN_RENAMES)
        .to(schemas.REJECTS)
    )
