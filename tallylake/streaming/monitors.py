"""Streaming monitors for API health and job status.

Each API monitor keeps one aggregation in Spark's state store, with partial aggregation before the
shuffle, and upserts changed groups into a forge-layer table. Setting a job's ``late_after`` adds a
watermark that bounds its state: older windows are evicted from the state store but remain in the
table, and late rows for those windows are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.dates import seconds_between
from tallylake.functions.text import null_to_empty, truncate_message
from tallylake.jobs.monitoring.job_runs import is_end_row
from tallylake.operators.envelopes import with_verdict
from tallylake.sources.api import REPLY_SCHEMA
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.mirror import MergeOnReadTable
from tallylake.storage.tables import Table
from tallylake.streaming.sinks import for_each_batch, upsert_into

OUTAGE_SESSION_GAP_SECONDS = 600
MIN_OUTAGE_FAILURES = 3
STALLED_AFTER = timedelta(hours=24)


@dataclass(frozen=True)
class EndpointErrors:
    """Counts calls, timeouts and errors per endpoint and hour."""

    lake: Lakehouse
    late_after: timedelta | None = None
    schema = REPLY_SCHEMA

    @property
    def mirror(self) -> MergeOnReadTable:
        return self.lake.mirror("forge", "erros_por_hora", ["endpoint", "window_start"])

    def __call__(self, responses: DataFrame) -> list[DataStreamWriter]:
        error = col("error")
        hourly_stats = (
            with_verdict(_with_watermark(responses, self.late_after))
            .groupBy("endpoint", window("fetched_at", "1 hour").alias("window_start"))
            .agg(
                count("*").alias("calls"),
                count_if(error == "timeout").alias("timeouts"),
                count_if(error == "http").alias("http_errors"),
                count_if(error.isin("not_json", "rejected")).alias("bad_bodies"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
            .withColumn("window_start", col("window_start.start"))
        )
        return [upsert_into(self.lake, self.mirror, hourly_stats)]

    def read(self) -> DataFrame:
        return self.mirror.read()


@dataclass(frozen=True)
class Outages:
    """Sessionizes timeouts and server errors per environment, with a ten-minute session gap.

    Failures are counted in ten-minute tumbling windows, so those in one window always belong to
    the same session. Adjacent windows are merged on read. This lets a late failure bridge two
    sessions and limits each environment to one row per window, regardless of the failure count.
    """

    lake: Lakehouse
    late_after: timedelta | None = None
    schema = "environment string, fetched_at timestamp, http_status int"

    @property
    def mirror(self) -> MergeOnReadTable:
        return self.lake.mirror(
            "forge", "falhas_por_intervalo", ["environment", "slot"]
        )

    def __call__(self, responses: DataFrame) -> list[DataStreamWriter]:
        status = col("http_status")
        time_window = window("fetched_at", f"{OUTAGE_SESSION_GAP_SECONDS} seconds")
        windowed_failures = (
            _with_watermark(responses, self.late_after)
            .filter(status.isNull() | (status >= 500))
            .groupBy("environment", time_window.alias("slot"))
            .agg(
                F.min("fetched_at").alias("first_failure"),
                F.max("fetched_at").alias("last_failure"),
                count("*").alias("failures"),
                count_if(status.isNull()).alias("timeouts"),
            )
            .withColumn("slot", col("slot.start"))
        )
        return [upsert_into(self.lake, self.mirror, windowed_failures)]

    def read(self, min_failures: int = MIN_OUTAGE_FAILURES) -> DataFrame:
        window_spec = Window.partitionBy("environment").orderBy("slot")
        gap_seconds = seconds_between(
            lag("last_failure").over(window_spec), "first_failure"
        )
        return (
            self.mirror.read()
            .withColumn("starts_burst", gap_seconds > OUTAGE_SESSION_GAP_SECONDS)
            .withColumn("burst", count_if("starts_burst").over(window_spec))
            .groupBy("environment", "burst")
            .agg(
                F.min("first_failure").alias("first_failure"),
                F.max("last_failure").alias("last_failure"),
                F.sum("failures").alias("failures"),
                F.sum("timeouts").alias("timeouts"),
            )
            .filter(col("failures") >= min_failures)
            .drop("burst")
        )


@dataclass(frozen=True)
class TaskStatus:
    """Tracks the live status of each task from the start and end events in the job log.

    The stream is stateless. Each micro-batch appends one row per end event and one row per task
    for its other events. Only min and max aggregates are stored, so reprocessing a row or batch
    does not change the result.
    """

    lake: Lakehouse
    schema = (
        "log_id string, run_id string, table_name string, status string, rows_processed bigint, "
        "started_at timestamp, finished_at timestamp, error_message string"
    )

    @property
    def table(self) -> Table:
        return self.lake.table("forge", "eventos_tarefa")

    def __call__(self, job_log: DataFrame) -> list[DataStreamWriter]:
        is_end = is_end_row()
        message = truncate_message("error_message").alias("error_message")
        end_event = struct("finished_at", "log_id", "status", "rows_processed", message)
        events = job_log.select(
            "run_id",
            "table_name",
            when(is_end, col("log_id")).alias("end_id"),
            "started_at",
            (col("status") == "STARTED").alias("start_logged"),
            when(is_end, end_event).alias("end"),
        )
        return [for_each_batch(self.lake, self.table, events, self._append)]

    def compact(self) -> int:
        """Re-aggregate the rows from all batches and return the resulting row count."""
        return self.table.replace(_aggregate_task_events(self.table.read()))

    def _append(self, events: DataFrame) -> None:
        self.table.append(_aggregate_task_events(events))

    def read(self, as_of: datetime) -> DataFrame:
        """Return each task's latest end status, else ``RUNNING`` or ``STALLED`` at ``as_of``."""
        started_at = F.min("started_at")
        latest_end = F.max("end")
        unfinished_status = when(
            started_at < as_of - STALLED_AFTER, "STALLED"
        ).otherwise("RUNNING")
        return (
            self.table.read()
            .groupBy("run_id", "table_name")
            .agg(
                coalesce(latest_end["status"], unfinished_status).alias("status"),
                started_at.alias("started_at"),
                latest_end["finished_at"].alias("finished_at"),
                latest_end["rows_processed"].alias("rows_processed"),
                null_to_empty(latest_end["error_message"]).alias("error_message"),
                count_distinct("end_id").alias("ends"),
                F.max("start_logged").alias("start_logged"),
            )
        )


def _aggregate_task_events(events: DataFrame) -> DataFrame:
    return events.groupBy("run_id", "table_name", "end_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("start_logged").alias("start_logged"),
        F.max("end").alias("end"),
    )


def _with_watermark(
    responses: DataFrame, watermark_delay: timedelta | None
) -> DataFrame:
    if watermark_delay is None:
        return responses
    return responses.withWatermark(
        "fetched_at", f"{watermark_delay.total_seconds():.0f} seconds"
    )
