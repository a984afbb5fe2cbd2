"""Queries for the raw payload archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from tallylake.queries.workspace import REFERENCE_TIME, TODAY, Workspace, new_run
from tallylake.run import Run
from tallylake.sources.folders import ParquetExport
from tallylake.storage.archive import PayloadArchive, to_archive_rows, retention_report


def raw_payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive response bodies unchanged and return each payload's lineage, size and checksum."""
    workspace = Workspace.over(spark, data_dir)
    archive = PayloadArchive(spark, workspace.lake.files("payloads"))
    archive.add(workspace["api_replies"], Run("run-1", REFERENCE_TIME))
    return archive.payloads().select(
        "reply_id",
        "_source_endpoint",
        "ingest_date",
        "_ingested_at",
        "_process_id",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def payload_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive partition's size and whether its two-month retention has expired."""
    return retention_report(
        to_archive_rows(ParquetExport(spark, data_dir)["api_replies"], new_run()), TODAY
    )
