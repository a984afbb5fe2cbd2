"""Load responses into typed tables, rejecting only the affected response on a type conflict."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    uuid,
    when,
)
from pyspark.sql.types import LongType, StructType

from tallylake.functions.json_values import Json, infer_json_type
from tallylake.functions.names import quoted
from tallylake.functions.text import null_to_empty, truncate_message
from tallylake.jobs.ingestion.typed_load import (
    RECORD_TOO_LARGE_MESSAGE,
    lookup_value,
    try_append,
    get_typed_table,
)
from tallylake.operators.envelopes import explode_records, with_verdict
from tallylake.operators.json_scan import ScanConfig
from tallylake.operators.schemas import infer_schemas
from tallylake.operators.tabulate import union_batches
from tallylake.run import Run
from tallylake.session import run_concurrently, materialize
from tallylake.sources.api import filter_by_endpoints
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.typed import INGESTION_TS_COLUMN

RESPONSE_LOG_ENTITY = "respostas_tipadas"


def load_typed_responses(
    lake: Lakehouse, run: Run, responses: DataFrame, numeric_fields: Mapping[str, str]
) -> DataFrame:
    """Append all or none of each response's records, and return one log row per response.

    ``numeric_fields`` maps each endpoint to the field that must stay numeric. That field starts as
    a long and is widened on the first fractional value. Other fields become strings if their types
    are mixed.

    The ``cause`` of an ``ERROR`` is ``call`` for an invalid response, ``type_conflict`` if a record
    has a non-null, non-numeric value in that field, and ``write`` if the records could not be
    written. ``row_count`` and ``value_total`` are read back from the tables.
    """
    responses = filter_by_endpoints(responses, numeric_fields)
    scan = ScanConfig().if_needed(responses)
    exploded_df = explode_records(responses, "variant", plain_numbers=False, scan=scan)
    records = materialize(
        exploded_df.select(
            "endpoint",
            "reply_id",
            "record",
            _rejection_reason(numeric_fields).alias("refusal"),
        ),
        "records",
        ["endpoint"],
    )
    errors_by_response = records.dropna(subset="refusal").groupBy("reply_id")
    rejected_responses = materialize(
        errors_by_response.agg(F.min("refusal").alias("refusal")), "refusals"
    )
    valid_records = records.join(rejected_responses, "reply_id", "left_anti")

    tables = {endpoint: get_typed_table(lake, endpoint) for endpoint in numeric_fields}
    metadata_columns = {
        INGESTION_TS_COLUMN: lit(run.iso_clock),
        "_process_id": lit(run.id),
        "_reply_id": col("reply_id"),
    }
    for endpoint, field in numeric_fields.items():
        tables[endpoint].declare(
            StructType().add(field, LongType()), list(metadata_columns)
        )
    schemas = infer_schemas(valid_records, "endpoint")
    append = partial(try_append, mixed_as_text=True)
    write_tasks = [
        partial(
            append,
            tables[endpoint],
            filter_by_endpoints(valid_records, [endpoint]),
            schema,
            metadata_columns,
        )
        for endpoint, schema in schemas.items()
    ]
    write_error = lookup_value(
        dict(zip(schemas, run_concurrently(lake.spark, write_tasks))), col("endpoint")
    )

    written_totals = union_batches(
        tables[endpoint]
        .read()
        .filter(col("_process_id") == run.id)
        .groupBy("_reply_id")
        .agg(count("*"), F.sum(col(quoted(field)).try_cast("double")))
        .toDF("reply_id", "rows", "total")
        for endpoint, field in numeric_fields.items()
    )
    call_error = concat_ws(
        ": ", "error", concat(lit("HTTP "), "http_status"), "message"
    )
    error = coalesce(
        when(col("error").isNotNull(), _error_struct("call", call_error)),
        "refusal",
        when(
            write_error.isNotNull() & (col("records") > 0),
            _error_struct("write", write_error),
        ),
    )
    checked_df = with_verdict(responses, scan=scan).join(
        rejected_responses, "reply_id", "left"
    )
    results = checked_df.withColumn("problem", error).join(
        written_totals, "reply_id", "left"
    )
    log_table = lake.table("forge", RESPONSE_LOG_ENTITY)
    log_table.append(_build_log_rows(results, run))
    return log_table.read().filter(col("run_id") == run.id)


def _rejection_reason(numeric_fields: Mapping[str, str]) -> Column:
    """Return why a record causes its entire response to be rejected, or null if it is valid."""
    reason = when(
        col("record").isNull(), _error_struct("write", lit(RECORD_TOO_LARGE_MESSAGE))
    )
    for endpoint, field in numeric_fields.items():
        value = Json(col("record"))[field]
        is_type_conflict = (col("endpoint") == endpoint) & ~infer_json_type(
            value.opening
        ).isin("number", "null")
        message = concat(lit(f"{field} must be a number, not "), value.source)
        reason = reason.when(is_type_conflict, _error_struct("type_conflict", message))
    return reason


def _error_struct(cause: str, message: Column) -> Column:
    return struct(lit(cause).alias("cause"), truncate_message(message).alias("message"))


def _build_log_rows(results: DataFrame, run: Run) -> DataFrame:
    return results.select(
        uuid().alias("execution_id"),
        lit(run.id).alias("run_id"),
        "reply_id",
        "endpoint",
        when(col("problem").isNull(), "SUCCESS").otherwise("ERROR").alias("status"),
        "problem.cause",
        coalesce("rows", lit(0)).alias("row_count"),
        coalesce("total", lit(0.0)).alias("value_total"),
        null_to_empty("problem.message").alias("error_message"),
        lit(run.iso_clock).alias("created_at_utc"),
    )
