"""Dimension lookup and entity resolution queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.silver.customers import consolidate_by_tax_id
from tallylake.jobs.silver.invoices import join_dimensions
from tallylake.jobs.silver.leads import cluster_leads_by_identity
from tallylake.jobs.silver.matching import propose_matches
from tallylake.sources.folders import ParquetExport


def invoice_reference_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich invoices with company and customer names, and flag whether the lookups matched."""
    tables = ParquetExport(spark, data_dir)
    return join_dimensions(
        tables["bronze_invoices"],
        tables["bronze_companies"],
        tables["bronze_customers"],
    )


def consolidate_customers_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer ID to the master ID and name for its tax ID."""
    return consolidate_by_tax_id(ParquetExport(spark, data_dir)["bronze_customers"])


def customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers, tolerating misspelled names or a missing tax ID."""
    return propose_matches(ParquetExport(spark, data_dir)["bronze_customers"])


def lead_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lead to a cluster of leads connected by shared fingerprints."""
    return cluster_leads_by_identity(
        ParquetExport(spark, data_dir)["opportunity_phases"]
    )
