"""Queries that build the Silver entity tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.jobs.publishing import publish
from tallylake.jobs.silver.dimensions import conform_dimensions
from tallylake.jobs.silver.entities import (
    CUSTOMERS,
    INVOICES,
    STANDARD_ENTITIES,
    TITLES,
    refine,
)
from tallylake.jobs.silver.invoices import refine_invoice_lines
from tallylake.jobs.silver.leads import PHASES_ENTITY, deduplicate_and_order_phases
from tallylake.jobs.silver.refresh import refresh_invoice_lines, refresh_silver
from tallylake.operators.dedupe import keep_first_copy
from tallylake.queries.workspace import Workspace, new_run
from tallylake.sources.folders import ParquetExport


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one typed, cleaned row per customer."""
    workspace = Workspace.over(spark, data_dir)
    return refine(workspace.lake, workspace.run, CUSTOMERS, workspace.tables)


def silver_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one typed row per receivable and payable, quarantining invalid rows."""
    workspace = Workspace.over(spark, data_dir)
    return refine(workspace.lake, workspace.run, TITLES, workspace.tables)


def silver_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one typed row per invoice, quarantining those missing a date or an amount."""
    workspace = Workspace.over(spark, data_dir)
    return refine(workspace.lake, workspace.run, INVOICES, workspace.tables)


def silver_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one typed row per invoice line, quarantining invoices with malformed lines."""
    workspace = Workspace.over(spark, data_dir)
    return refine_invoice_lines(
        workspace.lake, workspace.run, workspace["bronze_invoices"]
    )


def silver_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each lead's phases, deduplicated and ordered, with standardized labels."""
    workspace = Workspace.over(spark, data_dir)
    phases = workspace["opportunity_phases"]
    ordered = deduplicate_and_order_phases(phases)
    return publish(
        workspace.lake, workspace.run, "silver", PHASES_ENTITY, ordered, source=phases
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate statements, returning the first download of each with its copy count."""
    statements = ParquetExport(spark, data_dir)["invoice_statements"].drop("observacao")
    dedupe_keys = ["num_fatura", "valor_fatura", "data_vencimento"]
    return keep_first_copy(statements, dedupe_keys, "id_fatura_bruta")


def silver_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every entity from pre-June loads, merge the later loads, and report key counts."""
    workspace = Workspace.over(spark, data_dir)

    def merge_batch(is_new: Column) -> DataFrame:
        return refresh_silver(
            workspace.lake,
            new_run(),
            STANDARD_ENTITIES,
            lambda table, _: workspace[table].filter(is_new),
        )

    before_cutoff = col("_extracted_at") < datetime(2025, 6, 1, tzinfo=UTC)
    merge_batch(before_cutoff)
    return merge_batch(~before_cutoff)


def silver_lines_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build invoice lines from pre-June loads, merge the later loads, and return all lines."""
    workspace = Workspace.over(spark, data_dir)
    before_cutoff = col("_extracted_at") < datetime(2025, 6, 1, tzinfo=UTC)
    refresh_invoice_lines(
        workspace.lake,
        new_run(),
        lambda table, _: workspace[table].filter(before_cutoff),
    )
    return refresh_invoice_lines(
        workspace.lake,
        workspace.run,
        lambda table, _: workspace[table].filter(~before_cutoff),
    )


def silver_conformed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dimensions from snapshots before 25 June, merge the rest, and return the result."""
    workspace = Workspace.over(spark, data_dir)
    before_cutoff = col("fetched_at") < datetime(2025, 6, 25, tzinfo=UTC)
    conform_dimensions(
        workspace.lake, new_run(), workspace["api_replies"].filter(before_cutoff)
    )
    return conform_dimensions(
        workspace.lake, workspace.run, workspace["api_replies"].filter(~before_cutoff)
    ).select(
        "environment",
        "dimension",
        "codigo",
        "member_key",
        "nome",
        "data_atualizacao",
        "snapshots",
        "in_source",
    )
