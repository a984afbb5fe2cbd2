"""Health reports for jobs, loads and the API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.ingestion.sources import BRONZE_SOURCES
from tallylake.jobs.monitoring.api_replies import compute_weekly_latency
from tallylake.jobs.monitoring.job_runs import summarize_jobs, detect_volume_anomalies
from tallylake.jobs.monitoring.tables import count_bronze_rows
from tallylake.sources.folders import ParquetExport


def row_counts_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows and loads per endpoint, with a grand total."""
    tables = ParquetExport(spark, data_dir)
    return count_bronze_rows(tables[name] for name in BRONZE_SOURCES)


def job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, unfinished runs, row counts and duration per job."""
    return summarize_jobs(ParquetExport(spark, data_dir)["job_log"])


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily loaded row counts per table, flagging outliers against the recent baseline."""
    return detect_volume_anomalies(ParquetExport(spark, data_dir)["job_log"])


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate latency percentiles per endpoint and week."""
    return compute_weekly_latency(ParquetExport(spark, data_dir)["api_replies"])
