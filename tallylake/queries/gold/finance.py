"""Queries for receivables, payables and accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.gold import accounts, receivables
from tallylake.jobs.publishing import publish
from tallylake.jobs.silver.entities import (
    ACCOUNTS,
    BALANCES,
    CUSTOMERS,
    INVOICES,
    TITLES,
)
from tallylake.queries.workspace import TODAY, Workspace
from tallylake.sources.folders import ParquetExport


def gold_financial_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's billed, settled, open and overdue amounts."""
    workspace = Workspace.over(spark, data_dir)
    customers = CUSTOMERS.conform(workspace["bronze_customers"], "nome")
    position = receivables.financial_position(
        customers, _load_titles(spark, data_dir), TODAY
    )
    return publish(
        workspace.lake, workspace.run, "gold", receivables.POSITION_ENTITY, position
    )


def gold_collections_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each company's open receivables by days overdue."""
    workspace = Workspace.over(spark, data_dir)
    summary = receivables.collections_summary(_load_titles(spark, data_dir), TODAY)
    return publish(
        workspace.lake, workspace.run, "gold", receivables.COLLECTIONS_ENTITY, summary
    )


def gold_customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's charges and payments in order, with the running balance."""
    workspace = Workspace.over(spark, data_dir)
    statement = receivables.customer_statement(_load_titles(spark, data_dir))
    return publish(
        workspace.lake, workspace.run, "gold", receivables.STATEMENT_ENTITY, statement
    )


def gold_cash_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open receivables and payables by due date and each company's running net position."""
    return receivables.cash_schedule(_load_titles(spark, data_dir))


def gold_month_end_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's open and overdue receivables at every month end since January 2024."""
    return receivables.month_end_receivables(
        _load_titles(spark, data_dir), date(2024, 1, 31), TODAY
    )


def gold_collection_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days taken to collect receivables, per company and month."""
    return receivables.collection_speed(_load_titles(spark, data_dir))


def invoice_title_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices without receivables, receivables without invoices, and amount mismatches."""
    invoices = INVOICES.conform(
        ParquetExport(spark, data_dir)["bronze_invoices"], "valor_total"
    )
    return receivables.reconcile_invoices(invoices, _load_titles(spark, data_dir))


def account_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart of accounts with root, depth and path, including invalid branches."""
    return accounts.account_paths(
        ACCOUNTS.conform(ParquetExport(spark, data_dir)["bronze_accounts"])
    )


def balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each company's monthly balances through the chart of accounts."""
    tables = ParquetExport(spark, data_dir)
    return accounts.trial_balance(
        BALANCES.conform(tables["bronze_balances"]),
        ACCOUNTS.conform(tables["bronze_accounts"]),
    )


def _load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return TITLES.conform(ParquetExport(spark, data_dir)["bronze_titles"])
