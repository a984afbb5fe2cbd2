"""Replay each streaming job's full source in micro-batches, with a restart partway through."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallylake.queries.workspace import REFERENCE_TIME, Workspace
from tallylake.storage.lakehouse import Lakehouse
from tallylake.streaming.inbox import Inbox, StreamJob
from tallylake.streaming.loads import MonthlySales, StatementUpsert, TitleIngestion
from tallylake.streaming.monitors import EndpointErrors, Outages, TaskStatus

Job = TypeVar("Job", bound=StreamJob)


def stream_replies_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest receivable and payable responses into Bronze exactly once and return the table."""
    bronze = _replay_table(spark, data_dir, "api_replies", TitleIngestion).read()
    return bronze.drop("empresa", "_other_fields", "_environment")


def stream_statement_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the statement CDC stream to the mirror and return its current state."""
    mirror = _replay_table(spark, data_dir, "statement_changes", StatementUpsert).read()
    return mirror.drop("id_fatura_download")


def stream_company_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly sales per company as invoice versions arrive and return the totals."""
    return _replay_table(spark, data_dir, "bronze_invoices", MonthlySales).read()


def stream_endpoint_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, timeouts and errors per endpoint and hour."""
    return _replay_table(spark, data_dir, "api_replies", EndpointErrors).read()


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages as bursts of failed calls per environment."""
    return _replay_table(spark, data_dir, "api_replies", Outages).read()


def stream_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each task's status by matching its start and end events in the job log."""
    return _replay_table(spark, data_dir, "job_log", TaskStatus).read(REFERENCE_TIME)


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_factory: Callable[[Lakehouse], Job],
) -> Job:
    workspace = Workspace.over(spark, data_dir)
    job = job_factory(workspace.lake)
    Inbox(spark, workspace.lake.files(f"inbox/{table}")).replay(workspace[table], job)
    return job
