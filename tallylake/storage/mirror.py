"""A merge-on-read table that upserts batches and exposes one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallylake.operators.dedupe import latest_per_key
from tallylake.storage.tables import Table

BATCH_COLUMN = "_batch"

_LAST_BATCH_PROPERTY = "tallylake.last_batch"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table that appends batches on merge and deduplicates by key on read.

    Reads keep each key's row with the highest ``order`` values, breaking ties by the latest batch.
    Merge cost is proportional to the batch size. Read cost grows with every batch appended since
    the last :meth:`compact`.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self.winners(self.table.read()).drop(BATCH_COLUMN)

    def winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.order, BATCH_COLUMN])

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch with one row per key. A permanent task failure leaves the data intact."""
        batch_id = 1
        if self.table.exists():
            batch_id = int(self.table.get_property(_LAST_BATCH_PROPERTY) or 1) + 1
            self.table.set_property(_LAST_BATCH_PROPERTY, str(batch_id))
        self.table.append(
            batch_df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint"))
        )

    def compact(self) -> int:
        """Rewrite the table with only the latest row per key and return the row count."""
        return self.table.replace(
            self.read().withColumn(BATCH_COLUMN, lit(0).cast("bigint"))
        )
