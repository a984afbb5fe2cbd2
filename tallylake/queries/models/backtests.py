"""Backtests that train each model on historical data and score a later holdout period."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.models.late_payment import late_payment_scores
from tallylake.jobs.models.lead_conversion import lead_conversion_scores
from tallylake.jobs.models.revenue import forecast_revenue
from tallylake.jobs.silver.entities import INVOICES, TITLES
from tallylake.sources.folders import ParquetExport


def late_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late payment probability of each receivable due from January to May 2025."""
    titles = TITLES.conform(ParquetExport(spark, data_dir)["bronze_titles"])
    return late_payment_scores(titles, date(2025, 1, 1), date(2025, 5, 31))


def lead_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the conversion probability of each lead opened in 2025."""
    phases = ParquetExport(spark, data_dir)["opportunity_phases"]
    return lead_conversion_scores(phases, datetime(2025, 1, 1, tzinfo=UTC))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per company for the four weeks from 2 June 2025."""
    invoices = INVOICES.conform(ParquetExport(spark, data_dir)["bronze_invoices"])
    return forecast_revenue(invoices, date(2025, 6, 2), days=28)
