"""File-backed catalog tables with schema evolution and failure-safe writes.

All writes assume a single writer per table. Partition column names should not begin with an
underscore, since the Hive metastore cannot filter on such names.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tallylake.functions.names import quoted
from tallylake.operators.schemas import SchemaConflict
from tallylake.sources.folders import make_folder

WRITE_MODES = ("append", "overwrite", "overwrite_partitions", "error", "ignore")

# A full overwrite writes to the table's alternate folder, then points the catalog at it.
_ALTERNATE_FOLDER_SUFFIX = ".alt"
# Suffixes for the staging and backup tables, used when an overwrite needs a new catalog entry.
_NEXT_SUFFIX = "__next"
_RETIRED_SUFFIX = "__retired"
_PROPERTY_PREFIX = "tallylake."


@dataclass(frozen=True)
class Table:
    """An external catalog table stored in a folder under its database's ``location``.

    ``options`` are passed to the file format's writer.
    """

    spark: SparkSession
    database: str
    name: str
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, hash=False)

    @property
    def qualified_name(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.name)}"

    @property
    def folder(self) -> str:
        return f"{self.location}/{self.name}"

    def exists(self) -> bool:
        return self._entry() is not None

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up writes from other sessions and streams."""
        table_name = self._entry() or self.qualified_name
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def describe(self) -> dict[str, Any]:
        """Return table metadata: ``location``, ``partition_columns``, ``table_properties``, etc."""
        table_name = self._entry() or self.qualified_name
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table_name} AS JSON").collect()[0][0]
        )

    def get_property(self, key: str) -> str | None:
        """Return a table property, or ``None`` if the property or table does not exist."""
        return (
            self.describe().get("table_properties", {}).get(key)
            if self.exists()
            else None
        )

    def set_property(self, key: str, value: str) -> None:
        self._repair()
        properties_sql = _format_sql_properties({key: value})
        self.spark.sql(
            f"ALTER TABLE {self.qualified_name} SET TBLPROPERTIES {properties_sql}"
        )

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        path: str | None = None,
    ) -> None:
        """Register the table and its database if they do not exist. No files are modified."""
        if self._repair():
            return
        create_database(self.spark, self.database, self.location)
        make_folder(self.spark, path or self.folder)
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.qualified_name} ({schema.toNullable().toDDL()})",
            f"USING {self.format}",
            f"OPTIONS {_format_sql_properties({'partitionOverwriteMode': 'dynamic', **self.options})}",
            f"LOCATION {_quote_sql_string(path or self.folder)}",
        ]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
        if properties:
            clauses.append(f"TBLPROPERTIES {_format_sql_properties(properties)}")
        self.spark.sql(" ".join(clauses))

    def write(
        self, df: DataFrame, mode: str = "append", partition_by: Sequence[str] = ()
    ) -> int:
        """Write ``df`` in one of ``WRITE_MODES`` and return the row count. Skip empty batches."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; use one of {', '.join(WRITE_MODES)}"
            )
        if mode == "error" and self.exists():
            raise FileExistsError(f"Table {self.qualified_name} already exists")
        if (mode == "ignore" and self.exists()) or df.isEmpty():
            return 0
        if mode == "overwrite":
            return self.replace(df, partition_by)
        if mode == "overwrite_partitions":
            return self.replace_partitions(df, partition_by)
        return self.append(df, partition_by)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written.

        The table is created on first write. New columns are added to its schema, and columns
        missing from the batch are filled with nulls. A type mismatch raises :class:`SchemaConflict`.
        """
        return self._insert(df, partition_by, overwrite=False)

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        New files are staged until every task has succeeded, so ``df`` may read from this table.
        """
        if not partition_by or (
            self.exists()
            and self.describe().get("partition_columns") != list(partition_by)
        ):
            raise ValueError(
                f"{self.qualified_name} is not partitioned by {list(partition_by)}"
            )
        return self._insert(df, partition_by, overwrite=True)

    def register_partitions(self) -> None:
        """Register partition folders that are missing from the catalog."""
        self._repair()
        self.spark.catalog.recoverPartitions(self.qualified_name)

    def drop_partition(self, column: str, value: object) -> None:
        """Drop a partition from the catalog. Its files remain until the partition is rewritten."""
        partition_spec = f"{quoted(column)} = {_quote_sql_string(str(value))}"
        self.spark.sql(
            f"ALTER TABLE {self.qualified_name} DROP IF EXISTS PARTITION ({partition_spec})"
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> int:
        """Overwrite the entire table with ``df`` and return the number of rows written.

        Readers see the old data until the write completes, so a failure leaves the table unchanged
        and ``df`` may read from this table. The given ``properties`` are updated together with the
        data, and other ``tallylake.*`` properties are preserved.
        """
        metadata = self.describe() if self._repair() else None
        use_alternate = metadata is not None and not metadata["location"].endswith(
            _ALTERNATE_FOLDER_SUFFIX
        )
        path = self.folder + _ALTERNATE_FOLDER_SUFFIX if use_alternate else self.folder
        writer, observation = create_observed_writer(df)
        writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        ).save(path, format=self.format, mode="overwrite", **self.options)
        is_partitioned = bool(
            partition_by or (metadata and metadata.get("partition_columns"))
        )
        if (
            metadata
            and not (is_partitioned or properties)
            and self.read().dtypes == df.dtypes
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} SET LOCATION {_quote_sql_string(path)}"
            )
        else:
            staging_table = self._sibling(_NEXT_SUFFIX)
            # The tables are external, so dropping one does not delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table.qualified_name}")
            existing_props = metadata.get("table_properties", {}) if metadata else {}
            preserved_props = {
                key: value
                for key, value in existing_props.items()
                if key.startswith(_PROPERTY_PREFIX)
            }
            staging_table.create(
                df.schema, partition_by, {**preserved_props, **(properties or {})}, path
            )
            if partition_by:
                staging_table.register_partitions()
            self._switch_to(staging_table)
        return observation.get["rows"]

    def _switch_to(self, staging_table: Table) -> None:
        backup_table = self._sibling(_RETIRED_SUFFIX)
        self.spark.sql(f"DROP TABLE IF EXISTS {backup_table.qualified_name}")
        try:
            if self.exists():
                self._rename_to(backup_table)
            staging_table._rename_to(self)
        finally:
            self._repair()
        self.spark.sql(f"DROP TABLE IF EXISTS {backup_table.qualified_name}")

    def _entry(self) -> str | None:
        """Resolve the table name to read, falling back to the backup table during a swap."""
        candidates = (
            self.qualified_name,
            self._sibling(_RETIRED_SUFFIX).qualified_name,
        )
        return next(filter(self.spark.catalog.tableExists, candidates), None)

    def _repair(self) -> bool:
        """Roll back an interrupted table swap and return whether the table exists."""
        table_name = self._entry()
        if table_name not in (None, self.qualified_name):
            self._sibling(_RETIRED_SUFFIX)._rename_to(self)
        return table_name is not None

    def _sibling(self, suffix: str) -> Table:
        return replace(self, name=self.name + suffix)

    def _rename_to(self, target: Table) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified_name} RENAME TO {target.qualified_name}"
        )

    def _insert(
        self, df: DataFrame, partition_by: Sequence[str], *, overwrite: bool
    ) -> int:
        if self._repair():
            batch_columns = {name.lower() for name in df.columns}
            columns = [
                (
                    quoted(f.name)
                    if f.name.lower() in batch_columns
                    else lit(None).cast(f.dataType)
                )
                for f in self._widened_for(df.schema)
            ]
        else:
            self.create(df.schema, partition_by)
            # The catalog puts partition columns last, and insertInto resolves columns by position.
            data_columns = [name for name in df.columns if name not in partition_by]
            columns = [quoted(name) for name in [*data_columns, *partition_by]]
        writer, observation = create_observed_writer(df.select(columns))
        writer.insertInto(self.qualified_name, overwrite)
        return observation.get["rows"]

    def _widened_for(self, batch_schema: StructType) -> StructType:
        table_schema = self.read().schema
        table_types = {f.name.lower(): f.dataType.simpleString() for f in table_schema}
        for f in batch_schema:
            batch_type = f.dataType.simpleString()
            if (
                table_type := table_types.get(f.name.lower(), batch_type)
            ) != batch_type:
                raise SchemaConflict(
                    f"{self.name}.{f.name} is stored as {table_type}, not {batch_type}"
                )
        new_fields = StructType(
            [f for f in batch_schema if f.name.lower() not in table_types]
        )
        if not new_fields:
            return table_schema
        self.spark.sql(
            f"ALTER TABLE {self.qualified_name} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
        )
        return self.read().schema


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_quote_sql_string(location)}"
    )


def rebalance_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns before a write to avoid small files.

    Unlike a plain repartition, this splits skewed partitions across multiple tasks.
    """
    return df.hint("rebalance", *columns)


def create_observed_writer(df: DataFrame) -> tuple[DataFrameWriter, Observation]:
    """Return a writer and an observation whose ``rows`` metric is the row count after the write."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")).write, observation


def _format_sql_properties(properties: Mapping[str, str]) -> str:
    return f"({', '.join(f'{_quote_sql_string(key)} = {_quote_sql_string(value)}' for key, value in properties.items())})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
