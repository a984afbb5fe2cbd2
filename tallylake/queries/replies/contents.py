"""Inspect the envelopes, records and schemas of recorded API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.jobs.ingestion.landed_files import (
    ORDER_FIELD_MAPPING,
    ResponseFileSource,
)
from tallylake.jobs.monitoring.api_replies import (
    build_field_name_report,
    find_late_arriving_changes,
    infer_record_schemas,
    detect_schema_drift,
)
from tallylake.jobs.silver.entities import get_quarantine_entity
from tallylake.operators.envelopes import describe_envelopes, unwrap_irregular
from tallylake.queries.workspace import Workspace
from tallylake.sources.api import filter_by_endpoints
from tallylake.sources.folders import ParquetExport, repartition_small_scan


def unwrap_reply_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope shape and value counts of each response."""
    return describe_envelopes(_load_replies(spark, data_dir)).select(
        "reply_id",
        "shape",
        "snapshot_values",
        "slice_values",
        "success",
        "first_message",
    )


def unwrap_wrapped_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records as JSON strings from responses of any shape, with each record's location."""
    ok_responses = (
        _load_replies(spark, data_dir)
        .filter(col("http_status") < 400)
        .dropna(subset="body")
    )
    return unwrap_irregular(ok_responses).select(
        "reply_id", "record_pos", "source", "wrapper", "field_count", "record"
    )


def landed_orders_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land order responses as files, quarantine corrupt ones and read the rest as typed records."""
    workspace = Workspace.over(spark, data_dir)
    file_source = ResponseFileSource(spark, workspace.lake.files("pedidos"))
    file_source.land(
        filter_by_endpoints(workspace["api_replies"], ["pedidos"]).filter(
            col("http_status") == 200
        )
    )
    workspace.lake.table("bronze", get_quarantine_entity("pedidos")).append(
        file_source.unsound()
    )
    return file_source.records(ORDER_FIELD_MAPPING)


def infer_reply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each endpoint's typed, nested schema, with one row per field path."""
    return infer_record_schemas(_load_replies(spark, data_dir))


def column_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source field to its Bronze column name, and report name collisions."""
    return build_field_name_report(_load_replies(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes per endpoint and week."""
    return detect_schema_drift(_load_replies(spark, data_dir))


def late_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that changed between a slice's first and last fetch."""
    return find_late_arriving_changes(_load_replies(spark, data_dir))


def _load_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(ParquetExport(spark, data_dir)["api_replies"])
