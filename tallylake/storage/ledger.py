"""The checkpoint ledger: an append-only table that tracks which slices are complete.

A slice is *closed* if its latest entry has a non-null ``last_value``. A null value reopens it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tallylake.run import Run
from tallylake.storage.tables import Table

SLICE_KEY_COLUMNS = ["environment", "endpoint", "parameter_key"]

LEDGER_SCHEMA = StructType(
    [StructField(name, StringType()) for name in [*SLICE_KEY_COLUMNS, "last_value"]]
    + [StructField(name, TimestampType()) for name in ["last_success", "created_at"]]
)


def slice_key_column(requests: DataFrame) -> str:
    """Return ``slice_key`` if present (requests share slices), otherwise ``parameter_key``."""
    return "slice_key" if "slice_key" in requests.columns else "parameter_key"


def get_latest_slice_states(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each slice, preferring a non-null ``last_value`` on ties."""
    states = entries.groupBy(*SLICE_KEY_COLUMNS).agg(
        F.max(struct("last_success", "last_value")).alias("newest"),
        F.min("created_at").alias("first_created_at"),
        count("*").alias("entries"),
    )
    return states.select(
        *SLICE_KEY_COLUMNS,
        "newest.last_value",
        "newest.last_success",
        "first_created_at",
        "entries",
    )


def get_slice_progress(entries: DataFrame) -> DataFrame:
    """Return ``is_closed`` and ``last_entry_at`` for each slice.

    Unlike :func:`get_latest_slice_states`, this aggregates no string columns, so Spark does not
    need to sort the ledger.
    """
    last_entry_at = F.max("last_success")
    last_closed_at = F.max(when(col("last_value").isNotNull(), col("last_success")))
    return entries.groupBy(*SLICE_KEY_COLUMNS).agg(
        last_closed_at.eqNullSafe(last_entry_at).alias("is_closed"),
        last_entry_at.alias("last_entry_at"),
    )


def get_closed_slices(entries: DataFrame) -> DataFrame:
    """Return the closed slices with their ``last_success`` timestamps."""
    closed_slices = get_slice_progress(entries).filter("is_closed")
    return closed_slices.select(
        *SLICE_KEY_COLUMNS, col("last_entry_at").alias("last_success")
    )


def with_progress(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``is_closed`` and ``last_entry_at``, which is null for slices not in the ledger."""
    key_column = slice_key_column(requests)
    progress_df = get_slice_progress(entries).withColumnRenamed(
        "parameter_key", key_column
    )
    joined_df = requests.join(
        progress_df, ["environment", "endpoint", key_column], "left"
    )
    return joined_df.fillna({"is_closed": False})


def pending(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return requests whose slice is not closed. ``last_entry_at`` is set for reopened slices."""
    return with_progress(requests, entries).filter(~col("is_closed")).drop("is_closed")


@dataclass(frozen=True)
class Ledger:
    """The ledger table. Closes or reopens any number of slices in a single append."""

    table: Table

    def create(self) -> None:
        self.table.create(LEDGER_SCHEMA)

    def entries(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if the table does not exist yet."""
        if not self.table.exists():
            return self.table.spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
        return self.table.read()

    def last_value(
        self, environment: str, endpoint: str, parameter_key: str
    ) -> str | None:
        """Return a slice's latest checkpoint value, or ``None`` if the slice is open."""
        predicates = [
            col(name) == value
            for name, value in zip(
                SLICE_KEY_COLUMNS, (environment, endpoint, parameter_key)
            )
        ]
        state = get_latest_slice_states(
            self.entries().filter(reduce(and_, predicates))
        ).first()
        return state and state.last_value

    def add(self, entries: DataFrame) -> int:
        """Append entries that already match the ledger schema, e.g. from another deployment."""
        self.create()
        return self.table.append(entries.select(LEDGER_SCHEMA.names))

    def close(
        self, slices: DataFrame, run: Run, closed_at: Column | None = None
    ) -> int:
        """Mark slices as complete at ``closed_at``, which defaults to ``run.clock``."""
        closed_at = lit(run.clock) if closed_at is None else closed_at
        return self._record(slices, run, col("parameter_key"), closed_at)

    def reopen(self, slices: DataFrame, run: Run) -> int:
        """Mark closed slices as pending by appending entries newer than their ``last_success``."""
        min_timestamp = col("last_success") + expr("INTERVAL 1 MICROSECOND")
        reopened_at = greatest(lit(run.clock), min_timestamp)
        return self._record(slices, run, lit(None).cast("string"), reopened_at)

    def _record(
        self, slices: DataFrame, run: Run, value: Column, timestamp: Column
    ) -> int:
        return self.add(
            slices.withColumns(
                {
                    "last_value": value,
                    "last_success": timestamp,
                    "created_at": lit(run.clock),
                }
            )
        )
