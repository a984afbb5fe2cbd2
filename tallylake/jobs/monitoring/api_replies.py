"""Monitor API latency, schemas and late-arriving changes from recorded responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    map_keys,
    max_by,
    min_by,
    nullif,
    posexplode,
    sort_array,
    struct,
    substr,
    when,
)

from tallylake.functions.dates import utc_week
from tallylake.functions.json_values import Json, infer_json_type
from tallylake.functions.names import normal_name_of
from tallylake.functions.sketches import quantiles
from tallylake.functions.text import amount, clean
from tallylake.operators.envelopes import record_shapes, texts_by_endpoint, with_verdict
from tallylake.operators.history import compare_snapshots
from tallylake.operators.json_scan import ScanConfig
from tallylake.operators.path_types import infer_path_types, type_name
from tallylake.plans.endpoints import DOCUMENT_FIELDS, VALUE_FIELDS
from tallylake.session import materialize
from tallylake.sources.api import REQUEST_KEY_COLUMNS, filter_by_endpoints

PERCENTILES = (50, 95, 99)


def compute_weekly_latency(responses_df: DataFrame) -> DataFrame:
    """Compute latency percentiles of answered calls per endpoint and week, for tuning timeouts."""
    estimates = quantiles(
        "elapsed_ms", [percentile / 100 for percentile in PERCENTILES]
    )
    return (
        responses_df.dropna(subset=["http_status", "elapsed_ms"])
        .groupBy("endpoint", utc_week("fetched_at").alias("week_start"))
        .agg(
            count("*").alias("calls"),
            F.max("elapsed_ms").alias("max_ms"),
            *[
                estimates[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def build_field_name_report(responses_df: DataFrame) -> DataFrame:
    """Map each record field to its Bronze column name and flag name collisions."""
    fields_df = (
        record_shapes(responses_df, "map<string,struct<>>")
        .select("endpoint", explode(map_keys("record")).alias("field"))
        .groupBy("endpoint", "field")
        .count()
        .select(
            "endpoint",
            "field",
            normal_name_of("field").alias("column_name"),
            col("count").alias("record_count"),
        )
    )
    fields_per_column = count("*").over(Window.partitionBy("endpoint", "column_name"))
    return fields_df.withColumn("collides", fields_per_column > 1)


def infer_record_schemas(responses_df: DataFrame) -> DataFrame:
    """Infer the type of every path in each endpoint's records, for any depth or number of keys.

    ``/`` denotes an object field and ``[]`` an array element. All-null paths default to string.
    """
    paths_df = infer_path_types(record_shapes(responses_df, "variant"), ["endpoint"])
    path = substr(array_join("steps", ""), lit(2)).alias("path")
    type_mask = nullif(bit_or("kinds"), lit(0))
    return paths_df.groupBy("endpoint", path).agg(
        type_name(type_mask).alias("data_type")
    )


def detect_schema_drift(responses_df: DataFrame) -> DataFrame:
    """Find fields that were added, removed or changed type week over week, per endpoint."""
    fields_df = record_shapes(responses_df, "map<string,variant>").select(
        "endpoint",
        utc_week("fetched_at").alias("week"),
        explode_outer("record").alias("field", "value"),
    )
    json_prefix = Json(col("value")).opening.alias("opening")
    distinct_df = materialize(
        fields_df.select("endpoint", "week", "field", json_prefix).distinct(), "fields"
    )
    json_type = infer_json_type(col("opening"))
    # Keep null values as rows with a null field, so their week still counts as having records.
    field = when(json_type != "null", col("field")).alias("field")
    weekly_df = distinct_df.groupBy("endpoint", "week", field).agg(
        array_join(sort_array(collect_set(json_type)), ",").alias("types")
    )
    changes_df = compare_snapshots(
        weekly_df, "endpoint", "week", "field", ["types"], is_small=True
    )
    old_types = col("old.types")
    new_types = col("new.types")
    change_type = (
        when(old_types.isNull(), "added")
        .when(new_types.isNull(), "removed")
        .otherwise("retyped")
    )
    return changes_df.dropna(subset="field").select(
        "endpoint",
        col("snapshot_at").alias("week_start"),
        "field",
        change_type.alias("change"),
        old_types.alias("old_types"),
        new_types.alias("new_types"),
    )


def find_late_arriving_changes(responses_df: DataFrame) -> DataFrame:
    """Compare each slice's first and last valid responses to find late-arriving changes.

    Return the documents that were added, removed or changed in value. These are exactly the
    changes a load misses if it never refetches a completed slice.
    """
    response = struct("http_status", "body")
    successful_df = filter_by_endpoints(responses_df, VALUE_FIELDS).filter(
        col("http_status").between(200, 299)
    )
    # Only slices with multiple successful responses need their bodies parsed.
    refetched_keys_df = materialize(
        successful_df.groupBy(REQUEST_KEY_COLUMNS).count().filter(col("count") > 1),
        "refetched",
    )
    scan_config = ScanConfig().if_needed(successful_df)
    refetched_df = (
        with_verdict(
            successful_df.join(refetched_keys_df, REQUEST_KEY_COLUMNS, "left_semi"),
            scan=scan_config,
        )
        .filter(col("error").isNull())
        .groupBy(REQUEST_KEY_COLUMNS)
        .agg(
            min_by(response, "reply_id").alias("first"),
            max_by(response, "reply_id").alias("last"),
        )
        .filter(col("first.body") != col("last.body"))
        .select(
            *REQUEST_KEY_COLUMNS,
            posexplode(array("first", "last")).alias("side", "reply"),
        )
        .select(*REQUEST_KEY_COLUMNS, "side", "reply.*")
    )
    fields = {"document": DOCUMENT_FIELDS, "value": VALUE_FIELDS}
    records_df = texts_by_endpoint(refetched_df, fields, scan=scan_config)

    def get_last_record(side: int) -> Column:
        record = struct("record_pos", amount("value").alias("value"))
        return F.max(when(col("side") == side, record))

    documents_df = (
        records_df.withColumn("document", clean("document"))
        .dropna(subset="document")
        .groupBy(*REQUEST_KEY_COLUMNS, "document")
        .agg(get_last_record(0).alias("first"), get_last_record(1).alias("last"))
    )
    first, last = col("first"), col("last")
    change_type = (
        when(first.isNull(), "added")
        .when(last.isNull(), "removed")
        .when(~first["value"].eqNullSafe(last["value"]), "changed")
    )
    return documents_df.select(
        *REQUEST_KEY_COLUMNS,
        "document",
        change_type.alias("change"),
        first["value"].alias("first_value"),
        last["value"].alias("latest_value"),
    ).dropna(subset="change")
