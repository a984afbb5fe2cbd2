"""Data quality checks for the Bronze tables and the relational source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.quality import columns, rules
from tallylake.jobs.silver.entities import BALANCES
from tallylake.queries.workspace import REFERENCE_TIME, Workspace
from tallylake.sources.folders import ParquetExport

TITLE_SCHEMA = {
    **dict.fromkeys(("titulo", "empresa", "pessoa", "moeda"), "string"),
    **dict.fromkeys(("data_emissao", "data_vencimento", "data_pagamento"), "date"),
    **dict.fromkeys(("valor", "valor_pago"), "decimal"),
}


def check_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the titles table against its declared schema, and log the results."""
    workspace = Workspace.over(spark, data_dir)
    table = "bronze_titles"
    return columns.check_schema(
        workspace.lake, workspace.run, table, workspace[table], TITLE_SCHEMA
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value placeholders in required columns, and log the results."""
    workspace = Workspace.over(spark, data_dir)
    return columns.check_required(workspace.lake, workspace.run, workspace.tables)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations, distinguishing exact duplicates from conflicting records."""
    return rules.check_unique(ParquetExport(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that revenue and billed amounts are non-negative, and save the failing rows."""
    workspace = Workspace.over(spark, data_dir)
    return rules.check_signs(workspace.lake, workspace.run, workspace.tables)


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each company's feeds were loaded within the last 24 hours."""
    tables = ParquetExport(spark, data_dir)
    return rules.check_feed_freshness(
        [tables[name] for name in rules.COMPANY_FEEDS], REFERENCE_TIME
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in fact tables that have no matching dimension row."""
    return rules.find_missing_references(ParquetExport(spark, data_dir))


def check_balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly balances that do not reconcile, do not carry over or follow a missing month."""
    return rules.find_invalid_balances(
        BALANCES.conform(ParquetExport(spark, data_dir)["bronze_balances"])
    )


def check_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose total differs from the sum of their line items."""
    return rules.find_unbalanced_invoices(
        ParquetExport(spark, data_dir)["bronze_invoices"]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the titles table by endpoint: missing values, lengths and approximate cardinality."""
    return columns.profile_columns(
        ParquetExport(spark, data_dir)["bronze_titles"], "_endpoint"
    )
