"""Change history queries for customers and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.ingestion.mirrors import build_statement_history
from tallylake.jobs.publishing import publish
from tallylake.jobs.silver.customers import (
    HISTORY_ENTITY,
    detect_customer_changes,
    build_customer_history,
)
from tallylake.jobs.silver.invoices import with_customer_status
from tallylake.queries.workspace import Workspace
from tallylake.sources.folders import ParquetExport


def scd2_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 customer history."""
    workspace = Workspace.over(spark, data_dir)
    history = build_customer_history(workspace["bronze_customers"])
    return publish(workspace.lake, workspace.run, "silver", HISTORY_ENTITY, history)


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive customer snapshots."""
    return detect_customer_changes(ParquetExport(spark, data_dir)["bronze_customers"])


def cdc_statement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each statement version in the CDC feed."""
    return build_statement_history(ParquetExport(spark, data_dir)["statement_changes"])


def invoice_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice to its customer's status and credit limit as of the invoice date."""
    tables = ParquetExport(spark, data_dir)
    return with_customer_status(tables["bronze_invoices"], tables["bronze_customers"])
