"""Migrate a table to its latest schema with versioned updates, each applied exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_seconds,
    to_json,
    unix_date,
)
from pyspark.sql.types import DataType, DateType, TimestampType

from tallylake.functions.dates import SECONDS_PER_DAY, utc_date
from tallylake.functions.names import quoted
from tallylake.run import Run
from tallylake.session import create_local_dataframe
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.tables import Table

CHANGELOG_ENTITY = "alteracoes_esquema"
REJECTED_ROWS_ENTITY = "valores_recusados"
# Maps each action to the field it requires in addition to the column name.
ACTIONS = {
    "add": "data_type",
    "rename": "new_name",
    "retype": "data_type",
    "drop": "column",
}

_CHANGELOG_SCHEMA = (
    "run_id string, changed_at timestamp, table_name string, version int, change string, "
    "status string, bad_values bigint"
)
_VERSION_PROPERTY = "tallylake.schema_version"


@dataclass(frozen=True)
class Update:
    """A column change from ``ACTIONS``. Added columns are backfilled with ``value``."""

    version: int
    action: str
    column: str
    data_type: str | None = None
    new_name: str | None = None
    value: object = None

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(
                f"Unknown action {self.action!r}; use one of {', '.join(ACTIONS)}"
            )
        if not getattr(self, ACTIONS[self.action]):
            raise ValueError(f"Update {self.version} needs a {ACTIONS[self.action]}")

    def __str__(self) -> str:
        return " ".join(
            filter(None, (self.action, self.column, self.data_type, self.new_name))
        )

    def applied(self, df: DataFrame) -> DataFrame:
        """Apply the update. Raise if the source column is missing or the new one already exists."""
        new_name = self.column if self.action == "add" else self.new_name
        if self.action != "add" and self.column not in df.columns:
            raise ValueError(f"Update {self.version} finds no column {self.column}")
        if new_name and new_name.lower() in map(str.lower, df.columns):
            raise ValueError(
                f"Update {self.version} would overwrite the column {new_name}"
            )
        if self.action == "add":
            return df.withColumn(self.column, lit(self.value).cast(self.data_type))
        if self.action == "rename":
            return df.withColumnRenamed(self.column, self.new_name)
        if self.action == "retype":
            return df.withColumn(self.column, self._there_and_back(df)[0])
        return df.drop(self.column)

    def altered_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose value changes in a round-trip cast through the new type."""
        return df.filter(
            ~self._there_and_back(df)[1].eqNullSafe(col(quoted(self.column)))
        )

    def _there_and_back(self, df: DataFrame) -> tuple[Column, Column]:
        source_type = df.schema[self.column].dataType
        target_type = DataType.fromDDL(self.data_type)
        cast_value = _try_cast(col(quoted(self.column)), source_type, target_type)
        return cast_value, _try_cast(cast_value, target_type, source_type)


@dataclass(frozen=True)
class SchemaUpdateResult:
    """The result of a schema update.

    ``status`` is ``applied``, ``refused``, ``pending`` (blocked by an earlier refused update) or
    ``skipped`` (already applied).
    """

    version: int
    status: str
    bad_values: int = 0


def schema_version(table: Table) -> int:
    """Return the version of the last update applied to the table, or 0 if there is none."""
    return int(table.get_property(_VERSION_PROPERTY) or 0)


def apply_updates(
    lake: Lakehouse,
    run: Run,
    table: Table,
    updates: Sequence[Update],
    on_result: Callable[[SchemaUpdateResult], None] = lambda _: None,
) -> list[SchemaUpdateResult]:
    """Apply outstanding updates in order, passing each result to ``on_result`` as it is produced.

    A lossy type change is refused: the affected rows are written to the forge layer, and later
    updates stay pending. Applied and refused updates are recorded in the changelog. The schema
    version is committed atomically with the data, so a failure leaves the table unchanged and a
    rerun never applies an update twice.
    """
    if [update.version for update in updates] != list(range(1, len(updates) + 1)):
        raise ValueError("Updates must be numbered from 1, in order and without a gap")
    results = []
    stored_version = schema_version(table)
    for update in updates:
        if update.version <= stored_version:
            results.append(SchemaUpdateResult(update.version, "skipped"))
        elif any(result.bad_values for result in results):
            results.append(SchemaUpdateResult(update.version, "pending"))
        else:
            results.append(_apply_update(lake, run, table, update))
        on_result(results[-1])
    return results


def _apply_update(
    lake: Lakehouse, run: Run, table: Table, update: Update
) -> SchemaUpdateResult:
    df, rejected_count = table.read(), 0
    updated_df = update.applied(df)
    if update.action == "retype":
        rejected_df = update.altered_rows(df).select(
            lit(run.id).alias("run_id"),
            lit(table.name).alias("table_name"),
            lit(update.version).alias("version"),
            col(quoted(update.column)).cast("string").alias("value"),
            to_json(struct("*")).alias("row"),
        )
        rejected_count = lake.table("forge", REJECTED_ROWS_ENTITY).append(rejected_df)
    if not rejected_count:
        partition_cols = table.describe().get("partition_columns", [])
        renamed_cols = [
            (name == update.column and update.new_name) or name
            for name in partition_cols
        ]
        new_partition_cols = [
            name for name in renamed_cols if name in updated_df.columns
        ]
        table.replace(
            updated_df, new_partition_cols, {_VERSION_PROPERTY: str(update.version)}
        )

    status = "refused" if rejected_count else "applied"
    entry = (
        run.id,
        run.clock,
        table.name,
        update.version,
        str(update),
        status,
        rejected_count,
    )
    changelog = lake.table("forge", CHANGELOG_ENTITY)
    changelog.append(create_local_dataframe(lake.spark, [entry], _CHANGELOG_SCHEMA))
    return SchemaUpdateResult(update.version, status, rejected_count)


def _try_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value``, returning null on failure. Date/timestamp conversions use UTC."""
    if (source_type, target_type) == (TimestampType(), DateType()):
        return utc_date(value)
    if (source_type, target_type) == (DateType(), TimestampType()):
        return timestamp_seconds(unix_date(value).cast("bigint") * SECONDS_PER_DAY)
    return value.try_cast(target_type)
