"""Streaming file source for a landing directory, with its trigger and checkpoint settings."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from advertmill.session import temporary_settings

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Feed:
    """A stream of the Parquet files in `path` or its partition directories, read oldest first.

    `progress_path` is the checkpoint location a job resumes from, so it must be unique per job.
    With a trigger `interval` such as '5 minutes' the query keeps running; without one it processes
    the available files and stops. `batch_bytes` caps the micro-batch size regardless of the
    backlog. No job's final table depends on micro-batch boundaries.

    `state_partitions` is fixed on the first run and defaults to `spark.sql.shuffle.partitions`.
    """

    spark: SparkSession
    path: str
    progress_path: str
    interval: str | None = None
    batch_bytes: int = 64 * 2**30
    state_partitions: int | None = None

    def read(self, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame with the given schema."""
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        return reader.parquet(self.path).select(*schema.names)

    def follow(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query calling `process_batch` per micro-batch. A restart may replay a batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

        def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
            process_batch(batch_df)

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.progress_path)
            .trigger(**trigger)
            .foreachBatch(handle_batch)
        )
        num_partitions = self.state_partitions or self.spark.conf.get(
            _SHUFFLE_PARTITIONS_CONF
        )
        with temporary_settings(
            self.spark, {_SHUFFLE_PARTITIONS_CONF: str(num_partitions)}
        ):
            return writer.start()
