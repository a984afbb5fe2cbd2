"""A streaming source backed by a landing folder of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallylake.sources.folders import count_files

_REPLAY_PARTS = 3


class StreamJob(Protocol):
    """A streaming job that declares its input schema and builds writers from a source stream."""

    schema: str

    def __call__(self, df: DataFrame) -> Sequence[DataStreamWriter]: ...


@dataclass(frozen=True)
class Inbox:
    """An append-only landing folder. Each job tracks processed files in its checkpoints."""

    spark: SparkSession
    folder: str

    def deliver(self, df: DataFrame) -> None:
        df.write.parquet(self.folder, mode="append")

    def stream(
        self, schema: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.folder)

    def drain(self, job: StreamJob, max_files_per_trigger: int | None = None) -> None:
        """Resume the job from its checkpoints, process all available files, then stop."""
        writers = job(self.stream(job.schema, max_files_per_trigger))
        queries = [writer.trigger(availableNow=True).start() for writer in writers]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(self, history: DataFrame, job: StreamJob) -> None:
        """Replay a table through a job in several micro-batches, restarting the job once.

        Rows are assigned to batches by hash, so they arrive out of order, as in a backfill.
        """
        history = history.select(StructType.fromDDL(job.schema).names)
        bucket = pmod(xxhash64(*history.columns), lit(_REPLAY_PARTS))
        first_batch, second_batch, third_batch = (
            history.filter(bucket == n) for n in range(_REPLAY_PARTS)
        )
        self.deliver(first_batch)
        file_count = count_files(self.spark, self.folder, "*.parquet")
        self.deliver(second_batch)
        self.drain(job, file_count)
        self.deliver(third_batch)
        self.drain(job)
