"""Cast columns to the database types declared in the configuration."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from tallylake.functions.names import quoted

# Database-to-Spark type mapping. DECIMAL is handled separately; other types default to string.
SPARK_TYPES = {
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "INT": IntegerType(),
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "FLOAT": FloatType(),
    "DOUBLE": DoubleType(),
    "DOUBLE PRECISION": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}
DEFAULT_DECIMAL = DecimalType(38, 10)

_SIZED_DECIMAL = re.compile(r"DECIMAL\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)")
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_spark_type(type_name: str) -> DataType:
    """Map a database type name to a Spark type, ignoring case and surrounding whitespace."""
    normalized = type_name.strip().upper()
    if decimal_match := _SIZED_DECIMAL.fullmatch(normalized):
        return DecimalType(*map(int, decimal_match.groups()))
    if normalized.startswith("DECIMAL"):
        return DEFAULT_DECIMAL
    return SPARK_TYPES.get(normalized, StringType())


def parse_declared_types(columns: Iterable[Mapping[str, str]]) -> dict[str, DataType]:
    """Parse ``[{"name": ..., "datatype": ...}, ...]``, rejecting an empty or incomplete list."""
    column_types = {}
    for entry in columns:
        name = entry.get("name")
        type_name = entry.get("datatype")
        if not (name and type_name and type_name.strip()):
            raise ValueError(
                f"A declared column needs a name and a datatype: {dict(entry)}"
            )
        column_types[name] = to_spark_type(type_name)
    if not column_types:
        raise ValueError("The declaration has no columns")
    return column_types


def cast_to_declared(
    df: DataFrame, column_types: Mapping[str, DataType], *, strict: bool = False
) -> DataFrame:
    """Cast the declared columns present in ``df``, leaving other columns unchanged.

    Names are matched case-sensitively. A value that cannot be cast becomes null, or fails the job
    if ``strict`` is set.
    """
    casts = {
        field.name: _cast(field, column_types[field.name], strict)
        for field in df.schema
        if column_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts)


def _cast(field: StructField, target_type: DataType, strict: bool) -> Column:
    value = col(quoted(field.name))
    converted = value.try_cast(target_type)
    if isinstance(field.dataType, StringType) and isinstance(target_type, DecimalType):
        # Spark's built-in cast accepts non-ASCII digits and treats 0e50 as an overflow.
        is_zero = value.try_cast("double") == 0
        decimal_value = when(is_zero, lit(0).cast(target_type)).otherwise(converted)
        converted = when(value.rlike(_DECIMAL_PATTERN), decimal_value)
    if not strict:
        return converted
    error_message = lit(
        f"Column {field.name} has a value that is no {target_type.simpleString()}"
    )
    return when(
        value.isNotNull() & converted.isNull(), raise_error(error_message)
    ).otherwise(converted)
