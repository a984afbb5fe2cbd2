"""Infer JSON types as one row per path, scaling to any number of paths and groups.

Records are exploded level by level. The value types at a path are encoded as bitmasks, whose union
follows a type lattice: null widens to any type, long to double, and every type to string. The type
of a path is therefore a simple aggregate that does not depend on record order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    schema_of_variant,
    sequence,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallylake.functions.json_values import Json
from tallylake.operators.tabulate import union_batches
from tallylake.session import materialize

TYPE_MASKS = {
    "void": 0,
    "long": 1,
    "double": 3,
    "boolean": 4,
    "struct": 8,
    "array": 16,
    "string": 31,
}
# A path is a list of steps: KEY_STEP followed by an object key, or ELEMENT_STEP for array elements.
KEY_STEP, ELEMENT_STEP = "/", "[]"

_SCALAR_TYPES = {
    "VOID": "void",
    "BIGINT": "long",
    "BOOLEAN": "boolean",
    "STRING": "string",
}


def infer_path_types(records_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return ``steps`` and ``kinds`` for every path in each group's VARIANT ``record`` objects.

    A path with mixed types becomes a string, so its descendants are omitted. Type masks are merged
    before each shuffle, and only a level's objects and arrays are materialized for the next level.
    """
    root_path = array().cast("array<string>").alias("steps")
    level_df = records_df.select(
        *group_columns, root_path, col("record").alias("parent")
    )
    path_dfs = []
    while True:
        children_df = _explode_children(level_df, group_columns)
        path_dfs.append(children_df.drop("parent"))
        is_container = col("kinds").isin(TYPE_MASKS["struct"], TYPE_MASKS["array"])
        level_df = materialize(children_df.filter(is_container), "nested-values")
        if level_df.isEmpty():
            break
        # Emit an element path for every array, even one that is always empty.
        arrays_df = level_df.filter(col("kinds") == TYPE_MASKS["array"])
        element_path = array_append("steps", ELEMENT_STEP).alias("steps")
        path_dfs.append(
            arrays_df.select(
                *group_columns, element_path, lit(TYPE_MASKS["void"]).alias("kinds")
            )
        )

    paths_df = (
        union_batches(path_dfs)
        .groupBy(*group_columns, "steps")
        .agg(bit_or("kinds").alias("kinds"))
    )
    if len(path_dfs) == 1:
        return paths_df
    paths_df = materialize(paths_df, "paths")
    prefixes_df = paths_df.withColumn(
        "length", explode(sequence(lit(0), size("steps") - 1))
    )
    scalar_paths_df = paths_df.filter(~is_container).select(
        *group_columns, col("steps").alias("ancestor")
    )
    excluded_df = prefixes_df.withColumn(
        "ancestor", F.slice("steps", 1, col("length"))
    ).join(scalar_paths_df, [*group_columns, "ancestor"], "left_semi")
    return paths_df.join(
        excluded_df.select(*group_columns, "steps"),
        [*group_columns, "steps"],
        "left_anti",
    )


def type_name(type_mask: Column) -> Column:
    """Return the name of the narrowest type in ``TYPE_MASKS`` that covers ``type_mask``."""
    names_by_mask = create_map(
        *(lit(item) for name, mask in TYPE_MASKS.items() for item in (mask, name))
    )
    return coalesce(names_by_mask[type_mask], lit("string"))


def schema_paths(
    data_type: DataType, steps: Sequence[str] = ()
) -> Iterator[tuple[list, str]]:
    """Yield the steps and type name of every path nested in a Spark type."""
    children = []
    if isinstance(data_type, StructType):
        children = [(KEY_STEP + field.name, field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        children = [(ELEMENT_STEP, data_type.elementType)]
    for step, child in children:
        yield [*steps, step], child.typeName()
        yield from schema_paths(child, [*steps, step])


def _explode_children(level_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Explode each ``parent`` into its children, which become the new ``parent`` column."""
    value = Json(col("value"))
    scalar_entries = [
        lit(item)
        for variant_type, name in _SCALAR_TYPES.items()
        for item in (variant_type, TYPE_MASKS[name])
    ]
    scalar_mask = coalesce(
        create_map(*scalar_entries)[schema_of_variant("value")],
        lit(TYPE_MASKS["double"]),
    )
    type_mask = (
        when(value.is_object, TYPE_MASKS["struct"])
        .when(value.length.isNotNull(), TYPE_MASKS["array"])
        .otherwise(scalar_mask)
    )
    step = coalesce(concat(lit(KEY_STEP), "key"), lit(ELEMENT_STEP))
    exploded_df = level_df.sparkSession.tvf.variant_explode(col("parent").outer())
    return level_df.lateralJoin(exploded_df).select(
        *group_columns,
        array_append("steps", step).alias("steps"),
        col("value").alias("parent"),
        type_mask.alias("kinds"),
    )
