"""Append-only job execution and data quality logs in the forge layer."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallylake.functions.text import MAX_MESSAGE_LENGTH
from tallylake.run import Run
from tallylake.session import create_local_dataframe
from tallylake.storage.lakehouse import Lakehouse, table_name

JOB_LOG_ENTITY = "execucoes"
QUALITY_LOG_ENTITY = "qualidade"

JOB_LOG_SCHEMA = (
    "log_id string, run_id string, job_name string, layer string, table_name string, "
    "status string, rows_processed bigint, started_at timestamp, finished_at timestamp, "
    "error_message string, rows_read bigint"
)
QUALITY_COLUMNS = ("table_name", "test", "subject", "checked", "violations", "passed")

# The log table supports one writer at a time, but a job may process several tables concurrently.
_JOB_LOG_LOCK = threading.Lock()


@dataclass
class TaskMetrics:
    """Row counts that a job reports for one table."""

    rows_written: int | None = None
    rows_read: int | None = None


@contextmanager
def logged(
    lake: Lakehouse, run: Run, job: str, layer: str, entity: str
) -> Iterator[TaskMetrics]:
    """Log the start of a job on a table, then its success or failure. Errors are re-raised."""
    metrics = TaskMetrics()
    start_time = time.monotonic()

    def log_status(status: str, message: str = "") -> None:
        elapsed = timedelta(seconds=time.monotonic() - start_time)
        entry = (
            str(uuid.uuid4()),
            run.id,
            job,
            layer,
            table_name(layer, entity),
            status,
            metrics.rows_written,
            run.clock,
            None if status == "STARTED" else run.clock + elapsed,
            message[:MAX_MESSAGE_LENGTH],
            metrics.rows_read,
        )
        log_df = create_local_dataframe(lake.spark, [entry], JOB_LOG_SCHEMA)
        with _JOB_LOG_LOCK:
            lake.table("forge", JOB_LOG_ENTITY).append(log_df)

    log_status("STARTED")
    try:
        yield metrics
    except Exception as error:
        log_status("ERROR", str(error))
        raise
    log_status("SUCCESS")


def log_quality(lake: Lakehouse, run: Run, results: DataFrame) -> None:
    """Append test results to the data quality log. They must include the ``QUALITY_COLUMNS``."""
    entries = results.select(
        lit(run.id).alias("run_id"),
        lit(run.clock).alias("checked_at"),
        *QUALITY_COLUMNS,
    )
    lake.table("forge", QUALITY_LOG_ENTITY).append(entries)
