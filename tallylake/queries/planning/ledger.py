"""Queries that read and maintain the checkpoint ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.plans.coverage import (
    find_coverage_gaps,
    reconcile_with_replies,
    reopen_premature,
)
from tallylake.plans.endpoints import INCREMENTAL_ENDPOINTS
from tallylake.queries.workspace import TODAY, Workspace
from tallylake.sources.folders import ParquetExport
from tallylake.storage.ledger import pending, get_latest_slice_states


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest checkpoint for each slice."""
    return get_latest_slice_states(ParquetExport(spark, data_dir)["checkpoint_ledger"])


def checkpoint_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each open slice that is fetched successfully, even if empty, and return the ledger."""
    workspace = Workspace.over(spark, data_dir)
    workspace.import_ledger()
    loader = workspace.loader()
    ledger = workspace.lake.ledger()
    open_slices = pending(loader.api.requests(INCREMENTAL_ENDPOINTS), ledger.entries())
    results = loader.fetch(open_slices, INCREMENTAL_ENDPOINTS)
    ledger.close(results.filter(col("error").isNull()), workspace.run)
    return ledger.entries()


def ledger_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that daily loads missed, for use in a backfill."""
    return find_coverage_gaps(
        ParquetExport(spark, data_dir)["checkpoint_ledger"], TODAY
    )


def reopen_premature_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen and return the slices that were closed before their period ended."""
    workspace = Workspace.over(spark, data_dir)
    workspace.import_ledger()
    return reopen_premature(workspace.lake.ledger(), workspace.run)


def ledger_reply_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed slices with no valid response and uncheckpointed data, per endpoint."""
    tables = ParquetExport(spark, data_dir)
    return reconcile_with_replies(tables["checkpoint_ledger"], tables["api_replies"])
