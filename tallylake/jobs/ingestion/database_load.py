"""Snapshot relational tables into Bronze folders, with declared types and lineage columns."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from tallylake.functions.declared_types import cast_to_declared, parse_declared_types
from tallylake.functions.names import normalize_column_names
from tallylake.run import Run
from tallylake.sources.database import (
    DEFAULT_RANGE_COUNT,
    BalancedRanges,
    RangeBoundaries,
    Database,
    Ranges,
)
from tallylake.sources.folders import replace_folder
from tallylake.storage.tables import create_observed_writer

logger = logging.getLogger(__name__)

_FOLDER_NAME = re.compile(r"\w[\w.-]*")


@dataclass(frozen=True)
class SnapshotTableConfig:
    """Snapshot settings for one table.

    The table is skipped if ``types`` is empty, and read unpartitioned if ``ranges`` is not set.
    """

    source_table: str
    target_table: str
    types: Mapping[str, DataType]
    enabled: bool = True
    ranges: Ranges | BalancedRanges | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)
    only_declared: bool = False
    normal_names: bool = False

    @classmethod
    def from_config(cls, entry: Mapping[str, Any]) -> SnapshotTableConfig:
        """Parse an entry with ``source_table``, ``target_table``, ``enabled`` and ``columns``.

        If ``partition_column``, ``lower_bound`` and ``upper_bound`` are all set, the table is read
        in ``num_partitions`` equal-width ranges. With ``balanced`` instead of the bounds, ranges
        are recomputed for each snapshot to have roughly equal row counts. A column with ``rename``
        is stored under that name. ``only_declared`` prunes undeclared columns from the database
        query, and ``normal_names`` normalizes column names as in the API tables.
        """
        enabled = entry.get("enabled", 1) == 1
        columns = (entry.get("columns") or []) if enabled else []
        range_args = [
            entry.get(key) for key in ("partition_column", "lower_bound", "upper_bound")
        ]
        num_partitions = entry.get("num_partitions", DEFAULT_RANGE_COUNT)
        ranges = None if None in range_args else Ranges(*range_args, num_partitions)
        if entry.get("balanced"):
            ranges = BalancedRanges(entry["partition_column"], num_partitions)
        return cls(
            source_table=entry["source_table"],
            target_table=entry["target_table"],
            types=parse_declared_types(columns) if columns else {},
            enabled=enabled,
            ranges=ranges,
            renamed={
                column["name"]: column["rename"]
                for column in columns
                if "rename" in column
            },
            only_declared=entry.get("only_declared", False),
            normal_names=entry.get("normal_names", False),
        )


@dataclass(frozen=True)
class SnapshotResult:
    """The result of one table's snapshot: ``loaded``, ``disabled``, ``no_columns`` or ``failed``.

    ``cuts`` holds the balanced range boundaries used to partition the read, if any.
    """

    table: str
    status: str
    rows: int = 0
    cuts: RangeBoundaries | None = None


class SnapshotError(RuntimeError):
    """A snapshot failed. Its table is last in ``outcomes``; later tables were not started."""

    def __init__(self, outcomes: list[SnapshotResult]) -> None:
        super().__init__(f"The snapshot of {outcomes[-1].table} failed")
        self.outcomes = outcomes


@dataclass(frozen=True)
class DatabaseLoader:
    """Stores the latest snapshot of each table in ``<base>/<domain>/<target table>``.

    If a snapshot fails, the previous one is preserved.
    """

    database: Database
    base: str
    domain: str
    source_system: str

    def folder(self, table: str) -> str:
        # The folder gets overwritten, so guard against path traversal in both names.
        if not (_FOLDER_NAME.fullmatch(self.domain) and _FOLDER_NAME.fullmatch(table)):
            raise ValueError(
                f"{self.domain!r} and {table!r} must be plain folder names"
            )
        return f"{self.base.rstrip('/')}/{self.domain}/{table}"

    def load(
        self, configs: Iterable[SnapshotTableConfig], run: Run
    ) -> list[SnapshotResult]:
        """Snapshot the tables in order, stopping at the first error, and return their results."""
        results = []
        for config in configs:
            try:
                results.append(self._snapshot(config, run))
            except Exception as error:
                results.append(SnapshotResult(config.target_table, "failed"))
                raise SnapshotError(results) from error
            logger.info("Run %s: %s", run.id, results[-1])
        return results

    def _snapshot(self, config: SnapshotTableConfig, run: Run) -> SnapshotResult:
        table = config.target_table
        if not (config.enabled and config.types):
            return SnapshotResult(table, "no_columns" if config.enabled else "disabled")
        boundaries = None
        if isinstance(config.ranges, BalancedRanges):
            boundaries = config.ranges.find(self.database, config.source_table)
        source_df = self.database.read(config.source_table, boundaries or config.ranges)
        if config.only_declared:
            source_df = source_df.drop(
                *[name for name in source_df.columns if name not in config.types]
            )
        typed_df = cast_to_declared(source_df, config.types).withColumnsRenamed(
            config.renamed
        )
        if config.normal_names:
            typed_df = normalize_column_names(typed_df)
        lineage_columns = {
            "_ingested_at": lit(run.clock),
            "_source_system": lit(self.source_system),
            "_process_id": lit(run.id),
        }
        writer, observation = create_observed_writer(
            typed_df.withColumns(lineage_columns)
        )
        replace_folder(source_df.sparkSession, self.folder(table), writer)
        return SnapshotResult(table, "loaded", observation.get["rows"], boundaries)
