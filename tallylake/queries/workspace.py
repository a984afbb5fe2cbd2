"""Query execution context: the source export, a temporary lakehouse and run metadata."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.ingestion.api_load import ApiLoader
from tallylake.run import Run
from tallylake.sources.api import RecordedApi
from tallylake.sources.folders import ParquetExport
from tallylake.storage.lakehouse import Lakehouse

# Queries use a fixed as-of timestamp so their results are reproducible.
REFERENCE_TIME = datetime(2025, 6, 30, 23, tzinfo=UTC)
TODAY = REFERENCE_TIME.date()


def new_run() -> Run:
    return Run(clock=REFERENCE_TIME)


@dataclass(frozen=True)
class Workspace:
    tables: ParquetExport
    lake: Lakehouse
    run: Run = field(default_factory=new_run)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Workspace:
        return cls(ParquetExport(spark, data_dir), Lakehouse.scratch(spark))

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table]

    def loader(self, run: Run | None = None) -> ApiLoader:
        """Return an API loader that replays the export's recorded responses."""
        return ApiLoader(self.lake, RecordedApi(self["api_replies"]), run or self.run)

    def import_ledger(self) -> None:
        """Seed the lakehouse's checkpoint ledger from the export."""
        self.lake.ledger().add(self["checkpoint_ledger"])
