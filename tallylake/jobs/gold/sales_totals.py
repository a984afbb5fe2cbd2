"""Incrementally update per-company sales totals from new and corrected invoices."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    trunc,
    when,
)

from tallylake.functions.predicates import is_one_of
from tallylake.functions.text import null_to_empty, total
from tallylake.jobs.silver.entities import INVOICES
from tallylake.operators.dedupe import latest_per_key
from tallylake.session import materialize
from tallylake.storage.key_index import KEY, VERSION, KeyIndex
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.tables import Table, rebalance_for_write

MEASURES = ["receita_total", "quantidade_vendas"]

_PARTITION_COLUMN = "partition_start"
_VERSION_ORDER_COLUMNS = ["_extracted_at", "is_present"]


@dataclass(frozen=True)
class SalesTotals:
    """A Gold table of daily or monthly totals per company, backed by an invoice version history.

    Daily totals are partitioned by month and monthly totals by year. The append-only versions table
    uses the same partitioning. When an invoice changes period, a tombstone is written to its old
    period, so each period can be recomputed from its own partition. ``index`` maps each invoice to
    the period of its stored version, so small batches read little data regardless of history size.

    Gold is written first and the index last, which makes retries idempotent. If a run fails in
    between, replaying the batch detects the same new invoices and writes the same totals.
    """

    totals: Table
    versions: Table
    index: KeyIndex
    monthly: bool

    @classmethod
    def in_lake(cls, lake: Lakehouse, *, monthly: bool) -> SalesTotals:
        entity = "vendas_empresa_mes" if monthly else "vendas_empresa_dia"
        versions = lake.table("silver", f"{entity}_faturas")
        return cls(
            lake.table("gold", entity),
            versions,
            lake.key_index("gold", entity),
            monthly,
        )

    @property
    def period(self) -> str:
        return "month_start" if self.monthly else "data_ref"

    def read(self) -> DataFrame:
        return self.totals.read().drop(_PARTITION_COLUMN)

    def apply(self, bronze: DataFrame) -> None:
        """Apply a batch of Bronze invoices, recomputing only the affected old and new periods."""
        if self.versions.exists() and not self.index.table.exists():
            self.index.reset(self._index_entries(self.versions.read()))
        changes = materialize(self._entries(self._as_versions(bronze)), "invoices")
        # The collected set is bounded: there is at most one period per calendar day.
        change_count, periods = changes.agg(
            count("*"), collect_set(self.period)
        ).first()
        if not self.totals.exists():
            self.totals.create(self._summed(changes).schema, [_PARTITION_COLUMN])
        if periods:
            self._recompute(changes, periods)
        if change_count:
            self.versions.append(
                rebalance_for_write(changes, [_PARTITION_COLUMN]), [_PARTITION_COLUMN]
            )
            self.index.add(self._index_entries(changes))

    def compact(self) -> int:
        """Keep only the latest version of each invoice and return the resulting row count."""
        latest = latest_per_key(
            self.versions.read(), ["numero"], _VERSION_ORDER_COLUMNS
        )
        self.index.reset(self._index_entries(self.versions.read()))
        return self.versions.replace(
            rebalance_for_write(latest, [_PARTITION_COLUMN]), [_PARTITION_COLUMN]
        )

    def _as_versions(self, bronze: DataFrame) -> DataFrame:
        """Return each invoice's latest version in the batch. Invalid sales get a null period."""
        sale_date = when(col("valor_total").isNotNull(), col("data_fatura"))
        return INVOICES.conform(bronze, "empresa", "data_fatura", "valor_total").select(
            "numero",
            null_to_empty("empresa").alias("empresa"),
            (trunc(sale_date, "month") if self.monthly else sale_date).alias(
                self.period
            ),
            "valor_total",
            "_extracted_at",
        )

    def _entries(self, batch: DataFrame) -> DataFrame:
        """Return versions newer than the stored ones, plus tombstones where the period changed."""
        period = col(self.period)
        old_period = col("old_period")
        changes = batch.withColumn("is_present", lit(True))
        if self.versions.exists():
            changes = materialize(changes, "batch")
            index_hits = self.index.find(changes.select(col("numero").alias(KEY)))
            stored = index_hits.select(KEY, VERSION, period).toDF(
                "numero", "old_time", "old_period"
            )
            period_changed = old_period.isNotNull() & ~old_period.eqNullSafe(period)
            presence_flags = when(period_changed, lit([True, False])).otherwise(
                lit([True])
            )
            changes = (
                changes.join(stored, "numero", "left")
                .filter(coalesce(col("old_time") < col("_extracted_at"), lit(True)))
                .withColumn("is_present", explode(presence_flags))
                .withColumn(
                    self.period, when(col("is_present"), period).otherwise(old_period)
                )
                .drop("old_time", "old_period")
            )
        return changes.withColumn(_PARTITION_COLUMN, self._partition())

    def _recompute(self, changes: DataFrame, periods: Collection[date]) -> None:
        is_affected = is_one_of(self.period, periods)
        partitions = {
            date(day.year, 1 if self.monthly else day.month, 1) for day in periods
        }
        if self.versions.exists():
            changes = changes.unionByName(
                self.versions.read().filter(is_one_of(_PARTITION_COLUMN, partitions))
            )
        latest = latest_per_key(
            changes.filter(is_affected), ["numero", self.period], _VERSION_ORDER_COLUMNS
        )
        recomputed = self._summed(latest.filter("is_present"))

        unaffected = self.totals.read().filter(
            is_one_of(_PARTITION_COLUMN, partitions) & ~is_affected
        )
        write_metrics = Observation()
        output = rebalance_for_write(
            unaffected.unionByName(recomputed), [_PARTITION_COLUMN]
        )
        self.totals.replace_partitions(
            output.observe(
                write_metrics, collect_set(_PARTITION_COLUMN).alias("starts")
            ),
            [_PARTITION_COLUMN],
        )
        for empty_partition in partitions - set(write_metrics.get["starts"]):
            self.totals.drop_partition(_PARTITION_COLUMN, empty_partition)

    def _index_entries(self, versions: DataFrame) -> DataFrame:
        present = versions.filter("is_present").select(
            "numero", "_extracted_at", self.period
        )
        return present.toDF(KEY, VERSION, self.period)

    def _partition(self) -> Column:
        return trunc(self.period, "year" if self.monthly else "month")

    def _summed(self, versions: DataFrame) -> DataFrame:
        return (
            versions.groupBy("empresa", self.period)
            .agg(total("valor_total").alias(MEASURES[0]), count("*").alias(MEASURES[1]))
            .withColumn(_PARTITION_COLUMN, self._partition())
        )


def diff_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the final values and ``change`` for every company and period in either snapshot."""
    join_keys = [name for name in after.columns if name not in MEASURES]
    joined = before.select(*join_keys, struct(*MEASURES).alias("old")).join(
        after.select(*join_keys, struct(*MEASURES).alias("new")), join_keys, "full"
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    final_measures = [coalesce(new[name], lit(0)).alias(name) for name in MEASURES]
    return joined.select(*join_keys, *final_measures, change_type.alias("change"))
