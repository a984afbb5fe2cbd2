"""Current-state mirrors of the sources, kept up to date by merges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tallylake.operators.dedupe import current, latest_per_key
from tallylake.operators.envelopes import record_texts
from tallylake.operators.history import build_version_intervals
from tallylake.run import Run
from tallylake.sources.api import filter_by_endpoints
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.mirror import BATCH_COLUMN, MergeOnReadTable

CUSTOMER_FIELDS = {"id": "Id", "nome": "Nome", "situacao": "Situação"}

STATEMENT_KEY = "id_fatura_bruta"
STATEMENT_VALUES = (
    "id_fatura_download",
    "situacao",
    "num_fatura",
    "valor_fatura",
    "data_vencimento",
)
DELETE_OP = "D"


@dataclass(frozen=True)
class SourceMirror:
    """An SCD Type 1 mirror: the latest row per key by ``_ingested_at``. Keys are never deleted."""

    mirror: MergeOnReadTable

    def merge(self, incoming_df: DataFrame, run: Run) -> None:
        """Upsert by key, replacing the entire row if the incoming one is at least as recent."""
        self.mirror.merge(incoming_df.withColumn("_process_id", lit(run.id)))

    def read(self, run: Run) -> DataFrame:
        """Read the mirror; ``action`` shows whether ``run`` inserted, updated or kept each row."""
        keys = self.mirror.keys
        first_batch = F.min(BATCH_COLUMN).over(
            Window.partitionBy(xxhash64(*keys), *keys)
        )
        action = (
            when(col("_process_id") != run.id, "kept")
            .when(col(BATCH_COLUMN) == first_batch, "inserted")
            .otherwise("updated")
        )
        versions = self.mirror.table.read().withColumn("action", action)
        return self.mirror.winners(versions).drop("_process_id", BATCH_COLUMN)


@dataclass(frozen=True)
class CdcMirror:
    """A mirror fed by CDC events with ``change_seq`` and ``op``, which may arrive out of order.

    Deleted keys are kept as tombstones, so a late-arriving older change cannot restore them.
    """

    mirror: MergeOnReadTable
    values: Sequence[str]

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Load an initial snapshot, treating its rows as older than every change."""
        self._merge(snapshot.withColumns({"change_seq": lit(None), "op": lit("")}))

    def apply(self, changes: DataFrame) -> None:
        """Merge the latest change for each key. This operation is idempotent."""
        self._merge(latest_per_key(changes, self.mirror.keys, ["change_seq"]))

    def read(self) -> DataFrame:
        """Return the non-deleted rows, with the ``last_seq`` applied to each key."""
        return self.mirror.read().filter(~col("_deleted")).drop("_deleted")

    def _merge(self, changes: DataFrame) -> None:
        updates = changes.select(
            *self.mirror.keys,
            *self.values,
            col("change_seq").cast("bigint").alias("last_seq"),
            (col("op") == DELETE_OP).alias("_deleted"),
        )
        self.mirror.merge(updates)


def get_customer_mirror(lake: Lakehouse) -> SourceMirror:
    return SourceMirror(
        lake.mirror("bronze", "clientes_espelho", ["id"], ["_ingested_at"])
    )


def get_statement_mirror(lake: Lakehouse) -> CdcMirror:
    mirror = lake.mirror("bronze", "extratos_espelho", [STATEMENT_KEY], ["last_seq"])
    return CdcMirror(mirror, STATEMENT_VALUES)


def extract_customers_from_bronze(bronze_df: DataFrame) -> DataFrame:
    """Return the current customers from a Bronze table, in the mirror's schema."""
    ingested_at = col("_extracted_at").alias("_ingested_at")
    return current(bronze_df, "id").select(*CUSTOMER_FIELDS, ingested_at)


def extract_customers_from_responses(responses: DataFrame) -> DataFrame:
    """Return each customer's latest record from the responses, in the mirror's schema."""
    records = record_texts(
        filter_by_endpoints(responses, ["clientes"]), CUSTOMER_FIELDS
    )
    latest_df = latest_per_key(
        records.dropna(subset="id"), ["id"], ["fetched_at", "reply_id", "record_pos"]
    )
    return latest_df.select(*CUSTOMER_FIELDS, col("fetched_at").alias("_ingested_at"))


def build_statement_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of each statement's status, amount and due date from CDC events."""
    tracked_columns = ["situacao", "valor_fatura", "data_vencimento"]
    versions = build_version_intervals(
        changes,
        [STATEMENT_KEY],
        "change_seq",
        tracked_columns,
        carry=["changed_at"],
        is_delete=col("op") == DELETE_OP,
    )
    closed_by = col("closed_by")
    return versions.select(
        STATEMENT_KEY,
        col("change_seq").alias("from_seq"),
        closed_by["change_seq"].alias("to_seq"),
        col("changed_at").alias("valid_from"),
        closed_by["changed_at"].alias("valid_to"),
        *tracked_columns,
        when(closed_by["is_delete"], "delete")
        .when(closed_by.isNotNull(), "update")
        .alias("ended_by"),
    )
