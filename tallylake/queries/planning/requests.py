"""Queries that preview the requests a load would make."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.plans.endpoints import FULL_ENDPOINTS, INCREMENTAL_ENDPOINTS
from tallylake.plans.periods import DateRange
from tallylake.plans.requests import resolve_company_codes, plan_requests
from tallylake.queries.workspace import TODAY
from tallylake.sources.api import REQUEST_KEY_COLUMNS
from tallylake.sources.folders import ParquetExport
from tallylake.storage.ledger import pending


def company_codes_or_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company codes to request per environment, or fallback codes if Bronze has none."""
    tables = ParquetExport(spark, data_dir)
    return resolve_company_codes(tables.get("bronze_companies"), tables["api_replies"])


def request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and JSON payload of each request for the last 30 days."""
    companies = resolve_company_codes(
        ParquetExport(spark, data_dir)["bronze_companies"]
    )
    endpoints = FULL_ENDPOINTS | INCREMENTAL_ENDPOINTS
    return plan_requests(companies, DateRange.resolve(TODAY), endpoints).select(
        *REQUEST_KEY_COLUMNS, "payload"
    )


def pending_backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending slices for a backfill of the last six months."""
    tables = ParquetExport(spark, data_dir)
    companies = resolve_company_codes(tables["bronze_companies"])
    plan = plan_requests(
        companies, DateRange(date(2024, 12, 31), TODAY), INCREMENTAL_ENDPOINTS
    )
    is_reopened = col("last_entry_at").isNotNull().alias("reopened")
    return pending(plan, tables["checkpoint_ledger"]).select(
        *REQUEST_KEY_COLUMNS, "codigo", "period_start", "period_end", is_reopened
    )
