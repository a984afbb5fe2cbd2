"""Infer typed, nested schemas from all JSON records, and handle schema evolution between loads."""

from __future__ import annotations

import re
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    schema_of_variant_agg,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallylake.functions.json_values import Json, normalize_json_numbers
from tallylake.session import collect_at_most

MAX_TABLES = 10_000
MAX_SCHEMA_CHARS = 1_000_000

_QUOTED_NAME_OR_OBJECT = re.compile(r"(`(?:[^`]|``)*`)|OBJECT<")


class SchemaConflict(ValueError):
    """Raised when an incoming column is incompatible with its stored type."""


def infer_schemas(
    records_df: DataFrame, group_column: str
) -> dict[str, StructType | None]:
    """Infer the schema of each table in ``group_column`` from all its VARIANT ``record`` objects.

    Schemas are merged map-side, so only one schema per task and group is shuffled. Integers become
    long, other numbers double, mixed types string, and all-null fields the null type. A table whose
    schema exceeds ``MAX_SCHEMA_CHARS``, as happens when data values are used as keys, maps to
    ``None``; :mod:`tallylake.operators.path_types` has no such limit.
    """
    spark = records_df.sparkSession
    view = f"records_{uuid.uuid4().hex}"
    # By default Spark merges keys that differ only in case, losing one of them. Enable case
    # sensitivity in a separate session so that other queries are unaffected.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    case_sensitive_spark.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    database = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    records_df.select(group_column, "record").createGlobalTempView(view)
    try:
        view_df = case_sensitive_spark.table(f"{database}.{view}")
        schema_ddl = schema_of_variant_agg("record").alias("written")
        bounded_ddl = when(length("written") <= MAX_SCHEMA_CHARS, col("written"))
        schemas_df = (
            view_df.groupBy(group_column)
            .agg(schema_ddl)
            .select(group_column, bounded_ddl)
        )
        inferred = dict(collect_at_most(schemas_df, MAX_TABLES, "typed tables"))
    finally:
        spark.catalog.dropGlobalTempView(view)
    return {
        name: inferred[name] and _parsed(inferred[name]) for name in sorted(inferred)
    }


def fit_to_stored(
    new: DataType,
    stored: DataType | None,
    path: str = "record",
    *,
    mixed_as_text: bool = False,
) -> DataType:
    """Resolve a read type for new JSON values that is compatible with the stored table.

    A stored string accepts any value and a stored double accepts integers. Fractional values
    require widening a stored long with :func:`widen_type`; with ``mixed_as_text``, any other
    mismatch widens to string. Parquet cannot represent all-null fields or empty structs, so new
    ones become strings.
    """
    resolve_type = partial(fit_to_stored, mixed_as_text=mixed_as_text)
    if isinstance(stored, StringType) or isinstance(new, NullType):
        return stored or StringType()
    if isinstance(new, StructType) and isinstance(stored, StructType | None):
        if not new.fields:
            return stored or StringType()
        stored_types = {field.name: field.dataType for field in stored or []}
        return StructType(
            [
                StructField(
                    f.name, resolve_type(f.dataType, stored_types.get(f.name), f.name)
                )
                for f in new
            ]
        )
    if isinstance(new, ArrayType) and isinstance(stored, ArrayType | None):
        return ArrayType(
            resolve_type(new.elementType, stored and stored.elementType, path)
        )
    if stored is None or stored == new:
        return new
    if {new, stored} == {LongType(), DoubleType()}:
        return DoubleType()
    if mixed_as_text:
        return StringType()
    raise SchemaConflict(
        f"{path} is stored as {stored.simpleString()}, not {new.simpleString()}"
    )


def widen_type(stored: DataType | None, new: DataType) -> DataType:
    """Merge the stored type with a result of :func:`fit_to_stored`, appending new fields."""
    if isinstance(stored, StructType) and isinstance(new, StructType):
        field_types = {field.name: field.dataType for field in stored}
        field_types |= {
            f.name: widen_type(field_types.get(f.name), f.dataType) for f in new
        }
        return StructType([StructField(*field) for field in field_types.items()])
    if isinstance(stored, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(widen_type(stored.elementType, new.elementType))
    return new


def converted(value: Column, old: DataType, new: DataType) -> Column:
    """Cast a stored value to its type from :func:`widen_type`. Casts to string use compact JSON."""
    if old == new:
        return value
    if isinstance(new, StructType):
        fields = [
            (
                converted(value[f.name], old[f.name].dataType, f.dataType)
                if f.name in old.names
                else lit(None).cast(f.dataType)
            )
            for f in new
        ]
        return when(value.isNotNull(), struct(*fields).cast(new))
    if isinstance(new, ArrayType):
        return transform(
            value, lambda element: converted(element, old.elementType, new.elementType)
        )
    if isinstance(old, StructType | ArrayType):
        return to_json(value)
    if isinstance(old, DoubleType):
        json_array = Json(try_parse_json(normalize_json_numbers(to_json(array(value)))))
        return json_array[0].cast("string")
    return value.cast(new)


def deduplicate_field_names(
    data_type: DataType, reserved_names: frozenset[str] = frozenset()
) -> DataType:
    """Suffix field names that are reserved or differ only in case, as Spark's writers require."""
    if isinstance(data_type, ArrayType):
        return ArrayType(deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed_schema = StructType()
    used_names = set(reserved_names)
    for field in data_type:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        renamed_schema.add(name, deduplicate_field_names(field.dataType))
    return renamed_schema


def _parsed(variant_ddl: str) -> StructType:
    ddl = _QUOTED_NAME_OR_OBJECT.sub(lambda match: match[1] or "STRUCT<", variant_ddl)
    return _simplify_type(DataType.fromDDL(ddl))


def _simplify_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _simplify_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_simplify_type(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return StringType() if isinstance(data_type, VariantType) else data_type
