"""Storage for typed, nested records that supports type widening without rewriting files."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tallylake.functions.names import quoted
from tallylake.operators.schemas import (
    converted,
    fit_to_stored,
    widen_type,
    deduplicate_field_names,
)
from tallylake.sources.folders import count_files, create_text_file, read_text_file

INGESTION_TS_COLUMN = "_ingestion_ts_utc"
# Metadata columns that loads may add. A record field with the same name is stored with a suffix.
METADATA_COLUMN_TYPES = {
    INGESTION_TS_COLUMN: "string",
    "_process_id": "string",
    "_reply_id": "bigint",
}

_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class TypedTable:
    """A Parquet table split into *generations*: one subfolder and schema file per schema version.

    A batch that adds a field or widens a type starts a new generation. :meth:`read` casts older
    generations to the latest schema, so the folder reads as one table and schema evolution only
    writes the new batch. Files left in the root folder by plain appends are the oldest generation.
    """

    spark: SparkSession
    folder: str

    def record_schema(self) -> StructType | None:
        """Return the record schema with source field names, or ``None`` before the first write."""
        generations = self._generations()
        return generations[-1][1]["record"].dataType if generations else None

    def read(self) -> DataFrame:
        """Read all records and their metadata columns, cast to the latest schema."""
        generations = self._generations()
        if not generations:
            raise FileNotFoundError(f"{self.folder} holds no typed table")
        latest_schema = _build_storage_schema(generations[-1][1])
        dfs = []
        for path, generation_schema in generations:
            file_schema = _build_storage_schema(generation_schema)
            df = self.spark.read.schema(file_schema).parquet(path)
            row = converted(
                struct(*map(quoted, file_schema.names)), file_schema, latest_schema
            )
            dfs.append(
                df
                if file_schema == latest_schema
                else df.select(row.alias("row")).select("row.*")
            )
        return reduce(DataFrame.union, dfs)

    def declare(self, schema: StructType, stamps: list[str]) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if not self._generations():
            self._generation_for(schema, stamps)

    def append(
        self,
        records: DataFrame,
        inferred_schema: StructType,
        stamps: Mapping[str, Column],
        *,
        mixed_as_text: bool = False,
    ) -> None:
        """Append VARIANT ``record`` objects described by ``inferred_schema``.

        ``stamps`` maps column names from ``METADATA_COLUMN_TYPES`` to their values.

        Fractional values widen integer fields. Incompatible types raise ``SchemaConflict`` unless
        ``mixed_as_text`` is set, which converts the field to string, including in existing rows.
        """
        if inferred_schema.fields:
            inferred_schema = fit_to_stored(
                inferred_schema, self.record_schema(), mixed_as_text=mixed_as_text
            )
        path, generation_schema = self._generation_for(inferred_schema, list(stamps))
        schema = generation_schema["record"].dataType
        record = (
            col("record")
            .try_cast(schema)
            .cast(_with_positional_names(schema))
            .alias("record")
        )
        metadata_columns = [
            value.cast(METADATA_COLUMN_TYPES[name]).alias(name)
            for name, value in stamps.items()
        ]
        df = records.select(record, *metadata_columns).select("record.*", *stamps)
        df.write.parquet(path, mode="append")

    def _generation_for(
        self, schema: StructType, stamps: list[str]
    ) -> tuple[str, StructType]:
        """Return the latest generation, creating a new one first if the schema must evolve."""
        metadata_schema = StructType.fromDDL(
            ", ".join(f"{n} {METADATA_COLUMN_TYPES[n]}" for n in stamps)
        )
        generation_schema = (
            StructType().add("record", schema).add("stamps", metadata_schema)
        )
        if generations := self._generations():
            generation_schema = widen_type(generations[-1][1], generation_schema)
        generation = self._generation_count()
        if not generation or generation_schema != generations[-1][1]:
            generation += 1
            create_text_file(
                self.spark,
                f"{self._files(generation)}/{_SCHEMA_FILE}",
                generation_schema.json(),
            )
        return self._files(generation), generation_schema

    def _generations(self) -> list[tuple[str, StructType]]:
        """Return each generation's path and schema (``record`` and ``stamps``), oldest first."""
        generations = []
        if count_files(self.spark, self.folder, "*.parquet"):
            path = f"{self.folder}/*.parquet"
            merged_schema = self.spark.read.parquet(path, mergeSchema=True).schema
            record_schema = StructType(
                [
                    field
                    for field in merged_schema
                    if field.name not in METADATA_COLUMN_TYPES
                ]
            )
            metadata_schema = StructType(
                [
                    field
                    for field in merged_schema
                    if field.name in METADATA_COLUMN_TYPES
                ]
            )
            generations.append(
                (
                    path,
                    StructType()
                    .add("record", record_schema)
                    .add("stamps", metadata_schema),
                )
            )
        for path in map(self._files, range(1, self._generation_count() + 1)):
            schema_json = read_text_file(self.spark, f"{path}/{_SCHEMA_FILE}")
            generations.append((path, StructType.fromJson(json.loads(schema_json))))
        return generations

    def _generation_count(self) -> int:
        return count_files(self.spark, self.folder, f"generation=*/{_SCHEMA_FILE}")

    def _files(self, generation: int) -> str:
        return f"{self.folder}/generation={generation}"


def _with_positional_names(schema: StructType) -> StructType:
    """Deduplicate field names. Fields are append-only, so names are stable across generations."""
    return deduplicate_field_names(schema, frozenset(METADATA_COLUMN_TYPES))


def _build_storage_schema(generation_schema: StructType) -> StructType:
    return StructType(
        [
            *_with_positional_names(generation_schema["record"].dataType),
            *generation_schema["stamps"].dataType,
        ]
    )
