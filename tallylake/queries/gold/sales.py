"""Queries for sales and lead metrics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.jobs.gold.funnel import opportunity_funnel, seller_results
from tallylake.jobs.gold.sales import (
    REGIONS_ENTITY,
    active_customers,
    product_ranking,
    publish_sales_kpi,
    region_totals,
)
from tallylake.jobs.gold.sales_totals import SalesTotals, diff_totals
from tallylake.jobs.publishing import publish
from tallylake.jobs.silver.entities import CUSTOMERS, INVOICES
from tallylake.jobs.silver.invoices import (
    invoice_lines,
    get_current_invoices_with_lines,
)
from tallylake.queries.workspace import Workspace
from tallylake.session import materialize
from tallylake.sources.folders import ParquetExport


def gold_sales_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate daily revenue and sales counts."""
    workspace = Workspace.over(spark, data_dir)
    return publish_sales_kpi(
        workspace.lake, workspace.run, workspace["bronze_invoices"]
    )


def gold_kpi_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales per company as of 1 June, apply later invoices, and return the diff."""
    workspace = Workspace.over(spark, data_dir)
    invoices = workspace["bronze_invoices"]
    totals = SalesTotals.in_lake(workspace.lake, monthly=False)
    is_before_cutoff = col("_extracted_at") < datetime(2025, 6, 1, tzinfo=UTC)
    totals.apply(invoices.filter(is_before_cutoff))
    initial_totals = materialize(totals.read(), "totals")
    totals.apply(invoices.filter(~is_before_cutoff))
    return diff_totals(initial_totals, totals.read())


def gold_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales totals by customer region."""
    workspace = Workspace.over(spark, data_dir)
    totals = region_totals(
        INVOICES.conform(workspace["bronze_invoices"]),
        CUSTOMERS.conform(workspace["bronze_customers"]),
    )
    return publish(workspace.lake, workspace.run, "gold", REGIONS_ENTITY, totals)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct purchasing customers per day and over the trailing 30 and 90 days."""
    return active_customers(
        INVOICES.conform(ParquetExport(spark, data_dir)["bronze_invoices"])
    )


def gold_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign their ABC class."""
    invoices = ParquetExport(spark, data_dir)["bronze_invoices"]
    return product_ranking(invoice_lines(get_current_invoices_with_lines(invoices)))


def gold_seller_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize won and lost leads per seller."""
    return seller_results(ParquetExport(spark, data_dir)["opportunity_phases"])


def gold_opportunity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead counts and time to reach each phase, per monthly cohort and product."""
    return opportunity_funnel(ParquetExport(spark, data_dir)["opportunity_phases"])
