"""Load predefined API requests into Bronze folders with typed, nested schemas, logging each call."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    expr,
    format_string,
    lit,
    row_number,
    substr,
    uuid,
    when,
)
from pyspark.sql.types import StructType

from tallylake.functions.text import null_to_empty, truncate_message
from tallylake.operators.envelopes import unwrap_irregular
from tallylake.operators.json_scan import ScanConfig
from tallylake.operators.path_types import (
    TYPE_MASKS,
    infer_path_types,
    schema_paths,
    type_name,
)
from tallylake.operators.schemas import infer_schemas
from tallylake.operators.tabulate import union_batches
from tallylake.run import Run
from tallylake.session import run_concurrently, materialize, create_local_dataframe
from tallylake.sources.api import (
    REQUEST_KEY_COLUMNS,
    Api,
    RetryPolicy,
    join_first_replies,
    filter_by_endpoints,
)
from tallylake.storage.lakehouse import TABLE_PREFIXES, Lakehouse, table_name
from tallylake.storage.typed import INGESTION_TS_COLUMN, TypedTable

CALL_LOG_ENTITY = "chamadas"
RECORD_TOO_LARGE_MESSAGE = (
    "A single record has more than the 128 MB that a typed row can hold"
)

_NO_RETRY_POLICY = RetryPolicy(attempts=1)
_TOO_MANY_KEYS_MESSAGE = "The records have more distinct keys than a table can hold"


def load_typed(
    lake: Lakehouse, api: Api, run: Run, definitions: DataFrame
) -> DataFrame:
    """Send each defined request once, append its records, and return this run's log rows.

    Environments run in parallel. Each sends its requests ordered by endpoint and parameter key,
    and stops at its first error: a failed call, or records that conflict with the existing table
    schema. Schemas are inferred from all records of a table. If a table write fails, its calls are
    logged as errors and the other tables are still written.
    """
    window = Window.partitionBy("environment").orderBy("endpoint", "parameter_key")
    round_number = row_number().over(window)
    requests = materialize(
        definitions.dropDuplicates(REQUEST_KEY_COLUMNS).withColumn(
            "turn", round_number
        ),
        "plan",
    )
    num_rounds, endpoints = requests.agg(F.max("turn"), collect_set("endpoint")).first()
    tables = {name: get_typed_table(lake, name) for name in endpoints}
    existing_schemas = {
        name: schema for name in endpoints if (schema := tables[name].record_schema())
    }
    if api.is_replay or not num_rounds:
        executed_calls = _call(api, run, requests, existing_schemas)
    else:
        executed_calls = _fetch_in_rounds(
            api, run, requests, num_rounds, existing_schemas
        )

    records = materialize(
        _extract_records(executed_calls).select(*REQUEST_KEY_COLUMNS, "record"),
        "records",
        ["endpoint"],
    )
    schemas = infer_schemas(records, "endpoint")
    metadata_columns = {INGESTION_TS_COLUMN: lit(run.iso_clock)}
    write_tasks = [
        partial(
            try_append,
            tables[name],
            filter_by_endpoints(records, [name]),
            schema,
            metadata_columns,
        )
        for name, schema in schemas.items()
    ]
    write_error = lookup_value(
        dict(zip(schemas, run_concurrently(lake.spark, write_tasks))), col("endpoint")
    )
    calls = executed_calls.withColumn("problem", coalesce("problem", write_error))

    log_table = lake.table("forge", CALL_LOG_ENTITY)
    log_table.append(
        _build_log_rows(
            calls.join(
                records.groupBy(REQUEST_KEY_COLUMNS).count(),
                REQUEST_KEY_COLUMNS,
                "left",
            ),
            lake,
            run,
        )
    )
    return log_table.read().filter(col("run_id") == run.id)


def get_typed_table(lake: Lakehouse, endpoint: str) -> TypedTable:
    """Return the table that stores an endpoint's typed records."""
    name = table_name("bronze", quote(lake.target(endpoint), safe=""))
    return TypedTable(lake.spark, f"{lake.location('bronze')}/typed/{name}")


def try_append(
    table: TypedTable,
    records: DataFrame,
    inferred: StructType | None,
    stamps: Mapping[str, Column],
    *,
    mixed_as_text: bool = False,
) -> str | None:
    """Append records to a table. Return an error message on failure, or None on success."""
    if inferred is None:
        return _TOO_MANY_KEYS_MESSAGE
    try:
        table.append(records, inferred, stamps, mixed_as_text=mixed_as_text)
    except Exception as error:
        return f"{type(error).__name__}: {error}"
    return None


def lookup_value(mapping: Mapping[str, str | None], key: Column) -> Column:
    """Look up each row's key in a small dictionary; missing or empty values yield null."""
    literals = [lit(part) for pair in mapping.items() if pair[1] for part in pair]
    return create_map(*literals).cast("map<string,string>")[key]


def _fetch_in_rounds(
    api: Api,
    run: Run,
    requests: DataFrame,
    num_rounds: int,
    existing_schemas: Mapping[str, StructType],
) -> DataFrame:
    """In round ``n``, send the ``n``-th request of every environment with no errors so far."""
    results = [_call(api, run, requests.filter(col("turn") == 1), existing_schemas)]
    for round_number in range(2, num_rounds + 1):
        active_environments = (
            results[-1].filter(col("problem").isNull()).select("environment")
        )
        round_requests = requests.filter(col("turn") == round_number).join(
            active_environments, "environment", "left_semi"
        )
        if round_requests.isEmpty():
            break
        results.append(_call(api, run, round_requests, existing_schemas))
    return union_batches(results)


def _call(
    api: Api, run: Run, requests: DataFrame, existing_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Call the API and return each environment's calls up to and including its first error."""
    status = col("http_status")
    error = when(status.isNull(), "No reply").when(
        status >= 400, concat_ws(": ", concat(lit("HTTP "), status), "body")
    )
    responses = api.call(requests.drop("turn"), _NO_RETRY_POLICY, run)
    joined_df = join_first_replies(
        requests.select(*REQUEST_KEY_COLUMNS, "turn"), responses, 1
    )
    calls = materialize(
        joined_df.select(
            *REQUEST_KEY_COLUMNS,
            "turn",
            "body",
            truncate_message(error).alias("problem"),
        ),
        "calls",
    )
    if existing_schemas or ScanConfig().if_needed(calls):
        checked_df = calls.join(
            materialize(_find_schema_errors(calls, existing_schemas), "refusals"),
            REQUEST_KEY_COLUMNS,
            "left",
        )
        calls = checked_df.withColumn("problem", coalesce("problem", "refusal")).drop(
            "refusal"
        )
    first_errors = (
        calls.dropna(subset="problem")
        .groupBy("environment")
        .agg(F.min("turn").alias("end"))
    )
    calls_with_cutoff = calls.join(
        materialize(first_errors, "first-errors"), "environment", "left"
    )
    return calls_with_cutoff.filter(
        col("end").isNull() | (col("turn") <= col("end"))
    ).drop("end")


def _find_schema_errors(
    calls: DataFrame, existing_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return one error for each request with a type conflict or an oversized record.

    Records are validated on the executors.
    """
    records = materialize(
        _extract_records(calls).select(*REQUEST_KEY_COLUMNS, "record"), "records"
    )
    paths = [
        (endpoint, segments, TYPE_MASKS[dtype])
        for endpoint, schema in existing_schemas.items()
        for segments, dtype in schema_paths(schema)
    ]
    existing_types_df = create_local_dataframe(
        calls.sparkSession, paths, "endpoint string, steps array<string>, held int"
    )
    existing_type = type_name(col("held"))
    incoming_type = type_name(col("kinds"))
    is_type_conflict = (existing_type != "string") & (
        type_name(expr("held | kinds")) == "string"
    )
    path = substr(array_join("steps", ""), lit(2))
    message = format_string(
        "%s is stored as %s, not %s", path, existing_type, incoming_type
    )
    conflicts = (
        infer_path_types(records, REQUEST_KEY_COLUMNS)
        .join(existing_types_df, ["endpoint", "steps"])
        .filter(is_type_conflict)
    )
    oversized_df = records.filter(col("record").isNull()).select(
        *REQUEST_KEY_COLUMNS, lit(RECORD_TOO_LARGE_MESSAGE)
    )
    errors = conflicts.select(*REQUEST_KEY_COLUMNS, message.alias("refusal")).union(
        oversized_df
    )
    return errors.groupBy(REQUEST_KEY_COLUMNS).agg(F.min("refusal").alias("refusal"))


def _extract_records(calls: DataFrame) -> DataFrame:
    successful_calls = calls.filter(col("problem").isNull()).select(
        *REQUEST_KEY_COLUMNS, "body"
    )
    return unwrap_irregular(successful_calls, typed=True)


def _build_log_rows(calls: DataFrame, lake: Lakehouse, run: Run) -> DataFrame:
    target = coalesce(lookup_value(lake.targets, col("endpoint")), "endpoint")
    has_succeeded = col("problem").isNull()
    return calls.select(
        uuid().alias("execution_id"),
        lit(run.id).alias("run_id"),
        *REQUEST_KEY_COLUMNS,
        concat(lit(TABLE_PREFIXES["bronze"]), target).alias("table_name"),
        when(has_succeeded, "SUCCESS").otherwise("ERROR").alias("status"),
        coalesce(when(has_succeeded, col("count")), lit(0)).alias("row_count"),
        null_to_empty(truncate_message("problem")).alias("error_message"),
        lit(run.iso_clock).alias("created_at_utc"),
    )
