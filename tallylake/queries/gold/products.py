"""Publish and validate the Gold data products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.jobs.gold.layer import publish_gold
from tallylake.queries.workspace import Workspace

CORE_PRODUCTS = (
    "gold_sales_kpi",
    "gold_region_totals",
    "gold_financial_position",
    "gold_collections_summary",
    "gold_cash_schedule",
    "gold_month_end_receivables",
    "gold_opportunity_funnel",
)


def publish_gold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the Gold layer, and return results per core product and test type."""
    workspace = Workspace.over(spark, data_dir)
    results = publish_gold(workspace.lake, workspace.run, workspace.tables)
    is_column_null_check = (col("test") == "not_null") & (col("subject") != "")
    return results.filter(
        col("product").isin(*CORE_PRODUCTS) & ~is_column_null_check
    ).select(
        "product", "test", col("checked").alias("row_count"), "violations", "passed"
    )
