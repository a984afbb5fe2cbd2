"""Upserts across a group of plain tables that share a key space, without full table rewrites."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    to_json,
    when,
)

from tallylake.functions.names import quoted
from tallylake.functions.predicates import is_one_of
from tallylake.session import run_concurrently, materialize
from tallylake.storage.key_index import KEY, VERSION, KeyIndex
from tallylake.storage.tables import Table, rebalance_for_write

TARGET_TABLE_COLUMN = "_home"
SEGMENT_COLUMN = "merge_segment"

_OLD_COLUMN = "_old"
# Segment range reserved by the last merge, as ``first:end``. The range is empty once it completes.
_PENDING_PROPERTY = "tallylake.pending_segments"

# A batch's key counts by (target before the merge, target after). The former is None for new keys.
MoveCounts = Counter[tuple[str | None, str]]


@dataclass(frozen=True)
class KeyedTables:
    """Named target tables (``homes``), with each key's latest version in exactly one of them.

    Tables are partitioned into segments of up to roughly ``segment_rows`` rows. A merge writes its
    rows to new segments and deletes the superseded versions from whichever table holds them. The
    ``index`` identifies the affected segments, so only those are read and rewritten. Most updates
    affect recent rows, so old segments are rarely rewritten. This is transparent to readers.

    The index is written last. A merge that fails before then must be retried with the same batch
    or a superset of it. Until it is, a key from that batch may be in both tables or in neither.
    """

    homes: Mapping[str, Table]
    index: KeyIndex
    keys: Sequence[str]
    segment_rows: int = 5_000_000

    @property
    def key(self) -> Column:
        """Expression that builds the composite ``KEY``. Requires all the ``keys`` columns."""
        return to_json(array(*(col(quoted(name)).cast("string") for name in self.keys)))

    def is_built(self) -> bool:
        """Return whether a merge has initialized the tables and none has been replaced since."""
        return bool(self.index.table.get_property(_PENDING_PROPERTY)) and all(
            table.exists()
            and table.describe().get("partition_columns") == [SEGMENT_COLUMN]
            for table in self.homes.values()
        )

    def merge(
        self,
        batch_df: DataFrame,
        columns_by_target: Mapping[str, Sequence[Column | str]],
    ) -> MoveCounts:
        """Upsert rows that have a unique ``KEY``, a ``VERSION`` and a ``TARGET_TABLE_COLUMN``.

        ``columns_by_target`` gives the projection stored in each target table. If it includes a
        generator such as ``explode``, a key can have any number of rows in that table. Versions no
        newer than the stored one are ignored, so merging the same batch again changes no files.
        If the tables are not initialized, they are overwritten with the batch.
        """
        batch_df = materialize(batch_df, "batch")
        is_built = self.is_built()
        first_segment = 0
        entry_struct = struct(VERSION, TARGET_TABLE_COLUMN, SEGMENT_COLUMN).alias(
            _OLD_COLUMN
        )
        if is_built:
            first_segment = self._discard_unfinished()
            existing_entries = self.index.find(batch_df)
        else:
            existing_entries = batch_df.limit(0).withColumn(SEGMENT_COLUMN, lit(0))
        joined_df = batch_df.join(
            existing_entries.select(KEY, entry_struct), KEY, "left"
        )
        old_entry = col(_OLD_COLUMN)
        is_newer = old_entry.isNull() | (old_entry[VERSION] < col(VERSION))
        # Safe to collect: a few groups per target table, each with at most one ID per segment.
        groups = (
            joined_df.groupBy(
                old_entry[TARGET_TABLE_COLUMN].alias("old"),
                when(is_newer, col(TARGET_TABLE_COLUMN)).alias("new"),
            )
            .agg(
                count("*").alias("size"),
                collect_set(old_entry[SEGMENT_COLUMN]).alias("segments"),
            )
            .collect()
        )
        move_counts: MoveCounts = Counter()
        for group in groups:
            move_counts[group.old, group.new or group.old] += group.size
        changed_groups = [group for group in groups if group.new]
        if is_built and not changed_groups:
            return move_counts

        num_segments = max(
            math.ceil(sum(group.size for group in changed_groups) / self.segment_rows),
            1,
        )
        segment_id = pmod(F.hash(KEY), lit(num_segments)) + first_segment
        changes_df = joined_df.filter(is_newer).withColumn(SEGMENT_COLUMN, segment_id)
        writes = []
        for target, table in self.homes.items():
            inserts_df = changes_df.filter(col(TARGET_TABLE_COLUMN) == target).select(
                *columns_by_target[target], SEGMENT_COLUMN
            )
            affected_segments = {
                n
                for group in changed_groups
                if group.old == target
                for n in group.segments
            }
            if not is_built:
                writes.append(
                    partial(
                        table.replace,
                        rebalance_for_write(inserts_df, [SEGMENT_COLUMN]),
                        [SEGMENT_COLUMN],
                    )
                )
            elif any(target in (group.old, group.new) for group in changed_groups):
                delete_keys_df = changes_df.filter(
                    old_entry[TARGET_TABLE_COLUMN] == target
                ).select(KEY)
                writes.append(
                    partial(
                        self._exchange,
                        table,
                        affected_segments,
                        delete_keys_df,
                        inserts_df,
                    )
                )

        if self.index.table.exists():
            self._set_pending(
                f"{first_segment}:{first_segment + num_segments}" if is_built else ""
            )
        run_concurrently(batch_df.sparkSession, writes)
        new_entries = changes_df.select(
            KEY, VERSION, TARGET_TABLE_COLUMN, SEGMENT_COLUMN
        )
        (self.index.add if is_built else self.index.reset)(new_entries)
        self._set_pending(
            f"{first_segment + num_segments}:{first_segment + num_segments}"
        )
        return move_counts

    def _exchange(
        self,
        table: Table,
        affected_segments: set[int],
        delete_keys_df: DataFrame,
        inserts_df: DataFrame,
    ) -> None:
        existing_df = table.read().filter(is_one_of(SEGMENT_COLUMN, affected_segments))
        observation = Observation()
        unchanged_df = existing_df.join(
            delete_keys_df, self.key == col(KEY), "left_anti"
        )
        merged_df = rebalance_for_write(
            unchanged_df.unionByName(inserts_df, allowMissingColumns=True),
            [SEGMENT_COLUMN],
        )
        observed_df = merged_df.observe(
            observation, collect_set(SEGMENT_COLUMN).alias("segments")
        )
        table.replace_partitions(observed_df, [SEGMENT_COLUMN])
        for empty_segment in affected_segments - set(observation.get["segments"]):
            table.drop_partition(SEGMENT_COLUMN, empty_segment)

    def _discard_unfinished(self) -> int:
        """Drop segments that a failed merge left unindexed and return the next segment ID."""
        first_segment, end_segment = map(
            int, self.index.table.get_property(_PENDING_PROPERTY).split(":")
        )
        if (
            first_segment < end_segment
            and self.index.table.read()
            .filter(col(SEGMENT_COLUMN) >= first_segment)
            .isEmpty()
        ):
            for table in self.homes.values():
                for segment_id in range(first_segment, end_segment):
                    table.drop_partition(SEGMENT_COLUMN, segment_id)
        return end_segment

    def _set_pending(self, segment_range: str) -> None:
        self.index.table.set_property(_PENDING_PROPERTY, segment_range)
