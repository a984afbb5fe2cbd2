"""Job health and load volume metrics from the job log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallylake.functions.dates import seconds_between, utc_date

BASELINE_DAYS = 7
ANOMALY_FACTOR = 3


def is_end_row() -> Column:
    """Return whether a job log row marks the end of its task."""
    return col("status").isin("SUCCESS", "ERROR") & col("finished_at").isNotNull()


def summarize_jobs(log_df: DataFrame) -> DataFrame:
    """Summarize runs, failures, unfinished runs, row counts and duration per job and layer.

    A task's status comes from its latest end row, so a successful retry clears an error. Log rows
    are aggregated only with min and max, so duplicates do not affect the result.
    """
    end_row = when(
        is_end_row(), struct("finished_at", "log_id", "status", "rows_processed")
    )
    tasks_df = log_df.groupBy("job_name", "layer", "run_id", "table_name").agg(
        F.min("started_at").alias("started_at"), F.max(end_row).alias("end")
    )
    task_status = col("end.status")
    run_status = (
        when(count_if(task_status == "ERROR") > 0, "failed")
        .when(count_if(task_status.isNull()) > 0, "unfinished")
        .otherwise("succeeded")
    )
    runs_df = tasks_df.groupBy("job_name", "layer", "run_id").agg(
        run_status.alias("outcome"),
        F.sum(when(task_status == "SUCCESS", col("end.rows_processed"))).alias("rows"),
        F.min("started_at").alias("started_at"),
        F.max("end.finished_at").alias("finished_at"),
    )
    succeeded_at = when(col("outcome") == "succeeded", col("finished_at"))
    return runs_df.groupBy("job_name", "layer").agg(
        count("*").alias("runs"),
        count_if(col("outcome") == "failed").alias("failed_runs"),
        count_if(col("outcome") == "unfinished").alias("unfinished_runs"),
        coalesce(F.sum("rows"), lit(0)).alias("rows_processed"),
        avg(seconds_between("started_at", succeeded_at)).alias("mean_seconds"),
        F.max(succeeded_at).alias("last_success"),
    )


def detect_volume_anomalies(log_df: DataFrame) -> DataFrame:
    """Flag each table's daily row count against the median of its previous seven load dates."""
    daily_df = (
        log_df.filter((col("status") == "SUCCESS") & col("rows_processed").isNotNull())
        .select(
            "log_id",
            "table_name",
            utc_date("started_at").alias("load_date"),
            "rows_processed",
        )
        .distinct()
        .groupBy("table_name", "load_date")
        .agg(F.sum("rows_processed").alias("rows_loaded"))
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    recent_counts = sort_array(collect_list("rows_loaded").over(baseline_window))
    median = when(
        size(recent_counts) == BASELINE_DAYS, get(recent_counts, BASELINE_DAYS // 2)
    )
    rows_loaded, baseline = (
        col(name).cast("decimal(20,0)") for name in ("rows_loaded", "baseline")
    )
    flag = (
        when(rows_loaded > baseline * ANOMALY_FACTOR, "high")
        .when(rows_loaded * ANOMALY_FACTOR < baseline, "low")
        .when(baseline.isNotNull(), "normal")
    )
    return daily_df.withColumn("baseline", median).withColumn("flag", flag)
