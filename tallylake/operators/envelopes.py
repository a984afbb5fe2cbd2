"""Validate API responses and extract records from their JSON envelopes.

A response is successful if its ``http_status`` is 2xx and its ``body`` is strict JSON that an
:class:`UnwrapRule` accepts. The same rule applies to bodies of every size. A regular body is parsed
into a single VARIANT in the JVM. A large body is scanned across tasks, the rule is applied to its
outline, and its records are extracted as source text.

Checking for large bodies takes an extra pass over the data. Callers that know there are none can
skip it with ``scan=None``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    map_keys,
    posexplode,
    size,
    struct,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    when,
)

from tallylake.functions.json_source import abridged, with_text_values
from tallylake.functions.json_values import (
    Json,
    read_long_json,
    unmask_numbers,
    with_parsed_json,
)
from tallylake.functions.names import quoted
from tallylake.functions.text import truncate_message
from tallylake.operators.json_scan import (
    OUTLINE,
    PLACES,
    ScanConfig,
    location_at,
    extract_source_records,
)
from tallylake.operators.unwrapping import (
    DATA,
    IRREGULAR,
    MESSAGES,
    PAYLOAD_KEYS,
    STANDARD,
    SUCCESS,
    WRAPPER_KEYS,
    UnwrapRule,
)

_PARSED = "_parsed"

Step = Callable[[DataFrame], DataFrame]


def with_verdict(
    responses: DataFrame,
    rule: UnwrapRule = STANDARD,
    *,
    scan: ScanConfig | None = ScanConfig(),
) -> DataFrame:
    """Add validation and summary columns, parsing each body once.

    ``error`` is null on success, otherwise ``timeout``, ``http``, ``not_json`` or ``rejected``.
    ``message`` is the API's first message. ``records`` counts the records and ``fields`` lists
    their distinct keys.
    """

    def add_verdict(df: DataFrame, record_count: Column, fields: Column) -> DataFrame:
        is_success = col("error").isNull()
        return df.withColumn("error", _classify_error(rule)).withColumns(
            {
                "message": _first_message(),
                "records": coalesce(when(is_success, record_count), lit(0)),
                "fields": when(is_success, coalesce(fields, array())),
            }
        )

    def process_parsed(df: DataFrame) -> DataFrame:
        keys = flatten(transform(_records(rule, "map<string,struct<>>"), map_keys))
        return add_verdict(
            df, array_size(_records(rule, "struct<>")), array_distinct(keys)
        )

    def process_scanned(df: DataFrame) -> DataFrame:
        return add_verdict(df, _place(rule)["records"], _place(rule)["fields"])

    return _dispatch_by_size(responses, rule, scan, process_parsed, process_scanned)


def describe_envelopes(
    responses: DataFrame, *, scan: ScanConfig | None = ScanConfig()
) -> DataFrame:
    """Add each body's ``shape``, ``success`` flag and ``first_message``, regardless of HTTP status.

    ``snapshot_values`` counts the values in ``Data`` when it is a list or an object;
    ``slice_values`` also counts a scalar. A difference between them indicates values that are not
    loaded into any table.
    """
    envelope = Json.parsed(_PARSED)
    data = envelope[DATA]
    shape = (
        when(col("body").isNull(), "no_body")
        .when(envelope.variant.isNull(), "not_json")
        .when(data.length.isNotNull(), "list")
        .when(data.is_object, "object")
        .when(data.source == "null", "null")
        .when(data.exists, "scalar")
        .otherwise("no_data")
    )

    def make_describe_step(value_count: Column) -> Step:
        base_cols = {"shape": shape, "snapshot_values": value_count}
        extra_cols = {
            "slice_values": col("snapshot_values")
            + (col("shape") == "scalar").cast("int"),
            "success": envelope[SUCCESS].boolean,
            "first_message": _first_message(),
        }
        return lambda df: df.withColumns(base_cols).withColumns(extra_cols)

    process_parsed = make_describe_step(
        coalesce(data.length, data.is_object.cast("int"))
    )
    process_scanned = make_describe_step(coalesce(_place(STANDARD)["values"], lit(0)))
    return _dispatch_by_size(responses, STANDARD, scan, process_parsed, process_scanned)


def explode_records(
    responses: DataFrame,
    data_type: str,
    *,
    plain_numbers: bool = True,
    scan: ScanConfig | None = ScanConfig(),
) -> DataFrame:
    """Explode each successful response into one row per record.

    ``body`` is replaced by a zero-based ``record_pos`` and ``record``, a VARIANT cast to
    ``data_type`` that is null if it exceeds VARIANT's 128 MB limit. With ``plain_numbers``, its
    numbers can be read as exact text; otherwise they keep their types.
    """

    def parse_records(raw_records: DataFrame) -> DataFrame:
        return _parse_variant_records(raw_records, data_type, plain_numbers)

    return _extract_records(
        responses, STANDARD, scan, data_type, plain_numbers, str, parse_records
    )


def record_shapes(
    responses: DataFrame, data_type: str, *, scan: ScanConfig | None = ScanConfig()
) -> DataFrame:
    """Like :func:`explode_records` for records of any size, when only keys and types matter."""

    def parse_records(raw_records: DataFrame) -> DataFrame:
        return _parse_variant_records(raw_records, data_type, False)

    return _extract_records(
        responses, STANDARD, scan, data_type, False, abridged, parse_records
    )


def record_maps(
    responses: DataFrame, *, scan: ScanConfig | None = ScanConfig()
) -> DataFrame:
    """Like :func:`record_texts`, but ``record`` is a map of all keys to their string values."""
    records = _extract_text_records(
        responses, STANDARD, scan, "map<string,string>", False
    )
    unmasked = transform_values("record", lambda _, text: unmask_numbers(text))
    return records.withColumn("record", unmasked)


def record_texts(
    responses: DataFrame,
    fields: Mapping[str, str],
    rule: UnwrapRule = STANDARD,
    *,
    spread: bool = False,
    scan: ScanConfig | None = ScanConfig(),
) -> DataFrame:
    """Explode records of any size, with a string column for each ``{column: key}`` in ``fields``.

    Strings yield their content, null or missing values yield null, and anything else yields compact
    JSON with numbers in plain notation. With ``spread``, records from regular responses are
    repartitioned before conversion, as records from large responses always are.
    """

    def build_string_schema(names: list[str]) -> str:
        return f"struct<{', '.join(f'{quoted(name)}: string' for name in names)}>"

    records = _extract_text_records(
        responses, rule, scan, build_string_schema(list(fields.values())), spread
    )
    # Rename by position to distinguish keys that differ only in case.
    renamed = records.withColumn(
        "record", col("record").cast(build_string_schema(list(fields)))
    )
    columns = [unmask_numbers(f"record.{quoted(name)}").alias(name) for name in fields]
    return renamed.select("*", *columns).drop("record")


def texts_by_endpoint(
    responses: DataFrame,
    columns: Mapping[str, Mapping[str, str]],
    rule: UnwrapRule = STANDARD,
    *,
    scan: ScanConfig | None = ScanConfig(),
) -> DataFrame:
    """Return one row per record, with string columns whose source key depends on the endpoint."""
    keys = sorted(
        {
            key
            for key_by_endpoint in columns.values()
            for key in key_by_endpoint.values()
        }
    )
    aliases = {key: f"_field_{n}" for n, key in enumerate(keys)}

    def select_field(key_by_endpoint: Mapping[str, str]) -> Column:
        endpoint = col("endpoint")
        return coalesce(
            *[
                when(endpoint == name, col(aliases[key]))
                for name, key in key_by_endpoint.items()
            ]
        )

    records = record_texts(
        responses, {alias: key for key, alias in aliases.items()}, rule, scan=scan
    )
    mapped = records.withColumns(
        {name: select_field(fields) for name, fields in columns.items()}
    )
    return mapped.drop(*aliases.values())


def unwrap_irregular(
    responses: DataFrame, *, typed: bool = False, scan: ScanConfig | None = ScanConfig()
) -> DataFrame:
    """Extract records from bodies of any shape with the ``IRREGULAR`` rule, ignoring HTTP status.

    ``source`` is the payload's key or ``body``, and ``wrapper`` is the key of a list within it. A
    non-JSON body becomes the record ``{"raw": body}``. ``record`` is the record's exact value as
    JSON text, with ``field_count`` keys. If ``typed``, it is a VARIANT, or null above 128 MB.
    """
    body = Json.parsed(_PARSED)
    is_raw = body.variant.isNull()
    raw = struct(col("body").alias("raw"))
    metadata_cols = [
        *(name for name in responses.columns if name != "body"),
        "source",
        "wrapper",
    ]

    def locate_payload(
        df: DataFrame, read_value: Callable[[Json], Column]
    ) -> DataFrame:
        def describe_location(place: Json) -> Column:
            source = next((key for key in place.steps if key in PAYLOAD_KEYS), "body")
            wrapper = next((key for key in place.steps if key in WRAPPER_KEYS), None)
            path_cols = lit(source).alias("source"), lit(wrapper).cast("string").alias(
                "wrapper"
            )
            return struct(*path_cols, read_value(place).alias("value"))

        located = df.withColumn(
            "_found", explode(array(IRREGULAR.chosen(body, describe_location)))
        )
        source = when(is_raw, "raw").otherwise(col("_found.source"))
        return located.withColumns({"source": source, "wrapper": col("_found.wrapper")})

    def process_parsed(df: DataFrame) -> DataFrame:
        objects = Json(col("_found.value")).objects("variant")
        records = when(is_raw, array(to_variant_object(raw))).otherwise(objects)
        record = Json(col("record"))
        return (
            locate_payload(df, lambda place: place.cast("variant"))
            .select(*metadata_cols, posexplode(records).alias("record_pos", "record"))
            .select(
                *metadata_cols,
                "record_pos",
                size(record.keys).alias("field_count"),
                (record.variant if typed else record.cast("string")).alias("record"),
            )
        )

    def process_scanned(df: DataFrame) -> DataFrame:
        located = locate_payload(df, _path_steps)
        location = location_at(col("_found.value"))
        json_records = extract_source_records(
            located.drop(_PARSED), location, str
        ).drop("_found")
        non_json_records = located.filter(is_raw).select(
            *metadata_cols, lit(0), lit(1), to_json(raw)
        )
        records = json_records.union(non_json_records)
        return _parse_variant_records(records, "variant", False) if typed else records

    return _dispatch_by_size(
        responses,
        IRREGULAR,
        scan,
        process_parsed,
        process_scanned,
        plain_numbers=not typed,
    )


def _dispatch_by_size(
    responses: DataFrame,
    rule: UnwrapRule,
    scan: ScanConfig | None,
    process_parsed: Step,
    process_scanned: Step,
    *,
    plain_numbers: bool = False,
) -> DataFrame:
    """Route responses by body size and union the results.

    ``process_parsed`` receives regular bodies and ``process_scanned`` receives the outlines of
    large bodies, both parsed into the ``_PARSED`` column.
    """
    scan = scan and scan.if_needed(responses)
    regular = responses.filter(~scan.applies) if scan else responses
    parsed = with_parsed_json(
        regular, col("body"), _PARSED, plain_numbers=plain_numbers
    )
    results = process_parsed(parsed).drop(_PARSED)
    if not scan:
        return results
    outlined = scan.outlined(responses.filter(scan.applies), {MESSAGES, *rule.keys})
    parsed = with_parsed_json(
        outlined, col(OUTLINE), _PARSED, plain_numbers=plain_numbers
    )
    return results.unionByName(process_scanned(parsed).drop(_PARSED, OUTLINE, PLACES))


def _extract_records(
    responses: DataFrame,
    rule: UnwrapRule,
    scan: ScanConfig | None,
    data_type: str,
    plain_numbers: bool,
    rewrite: Callable[[str], str],
    parse_records: Step,
    spread: bool = False,
) -> DataFrame:
    """Extract the records of successful responses.

    Source text from large bodies is converted to ``data_type`` by ``rewrite`` and then
    ``parse_records``.
    """
    is_success = _classify_error(rule).isNull()

    def process_parsed(df: DataFrame) -> DataFrame:
        records = when(is_success, _records(rule, "variant" if spread else data_type))
        exploded = df.select("*", posexplode(records).alias("record_pos", "record"))
        exploded = exploded.drop(_PARSED, "body")
        if not spread:
            return exploded
        num_partitions = int(
            responses.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = exploded.repartition(num_partitions, "reply_id", "record_pos")
        return repartitioned.withColumn("record", Json(col("record")).cast(data_type))

    def process_scanned(df: DataFrame) -> DataFrame:
        located = df.withColumn("_place", when(is_success, _place(rule))).drop(_PARSED)
        raw_records = extract_source_records(located, col("_place"), rewrite)
        return parse_records(raw_records.drop("_place", "field_count"))

    return _dispatch_by_size(
        responses,
        rule,
        scan,
        process_parsed,
        process_scanned,
        plain_numbers=plain_numbers,
    )


def _extract_text_records(
    responses: DataFrame,
    rule: UnwrapRule,
    scan: ScanConfig | None,
    data_type: str,
    spread: bool,
) -> DataFrame:
    def parse_records(raw_records: DataFrame) -> DataFrame:
        return raw_records.withColumn(
            "record", read_long_json(col("record"), data_type)
        )

    return _extract_records(
        responses, rule, scan, data_type, True, with_text_values, parse_records, spread
    )


def _parse_variant_records(
    raw_records: DataFrame, data_type: str, plain_numbers: bool
) -> DataFrame:
    parsed = with_parsed_json(
        raw_records, col("record"), "record", plain_numbers=plain_numbers
    )
    return parsed.withColumn("record", Json.parsed("record").cast(data_type))


def _path_steps(place: Json) -> Column:
    return lit(list(place.steps)).cast("array<string>")


# Cache expressions that are the same for every table, since building them takes many Py4J calls.
@lru_cache
def _records(rule: UnwrapRule, data_type: str) -> Column:
    return rule.chosen(Json.parsed(_PARSED), lambda place: place.objects(data_type))


@lru_cache
def _place(rule: UnwrapRule) -> Column:
    return location_at(rule.chosen(Json.parsed(_PARSED), _path_steps))


@lru_cache
def _classify_error(rule: UnwrapRule) -> Column:
    envelope = Json.parsed(_PARSED)
    status = col("http_status")
    return (
        when(status.isNull(), "timeout")
        .when(~status.between(200, 299), "http")
        .when(envelope.variant.isNull(), "not_json")
        .when(rule.accepts(envelope), None)
        .otherwise("rejected")
    )


@lru_cache
def _first_message() -> Column:
    message = Json.parsed(_PARSED)[MESSAGES][0]
    return when(
        message.source.startswith('"'), truncate_message(message.cast("string"))
    )
