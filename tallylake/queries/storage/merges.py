"""Queries that merge changes into the current-state mirror tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.ingestion.mirrors import (
    get_customer_mirror,
    extract_customers_from_responses,
    extract_customers_from_bronze,
    get_statement_mirror,
)
from tallylake.queries.workspace import Workspace, new_run


def scd1_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched customers into the mirror and return it with each row's merge action."""
    workspace = Workspace.over(spark, data_dir)
    mirror = get_customer_mirror(workspace.lake)
    mirror.merge(
        extract_customers_from_bronze(workspace["bronze_customers"]), new_run()
    )
    mirror.merge(
        extract_customers_from_responses(workspace["api_replies"]), workspace.run
    )
    return mirror.read(workspace.run)


def cdc_apply_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement snapshot, apply the CDC feed, and return the current state."""
    workspace = Workspace.over(spark, data_dir)
    mirror = get_statement_mirror(workspace.lake)
    mirror.load_snapshot(workspace["invoice_statements"])
    mirror.apply(workspace["statement_changes"])
    return mirror.read()
