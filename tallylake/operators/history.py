"""Temporal operators: version intervals, snapshot diffs and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, inline, last, lit, struct, when

from tallylake.functions.dates import utc_date
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.sequences import (
    NEXT,
    PREVIOUS,
    RUNNING,
    SEGMENT,
    with_sequence_columns,
    segment_hot_keys,
)
from tallylake.operators.skew import HotKeys, find_hot_keys, lookup

_STATE = "_state"


def build_version_intervals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tracked_cols: Sequence[str],
    *,
    carry: Sequence[str] = (),
    is_delete: Column | None = None,
) -> DataFrame:
    """Collapse each key's observations into versions of ``tracked_cols``.

    A new version starts after a delete or when those columns differ from the previous observation,
    using null-safe comparison. Rows with the same key and ``order_by`` value must be exact
    duplicates. The result has each version's first observation, its 1-based ``version`` number, and
    ``closed_by``: a struct of ``order_by``, ``carry`` and ``is_delete`` from the observation that
    ended it, or null if it is still current.
    """
    is_delete = lit(False) if is_delete is None else is_delete
    states = df.select(
        *keys, order_by, *carry, when(~is_delete, struct(*tracked_cols)).alias(_STATE)
    )
    sequenced_states = with_sequence_columns(
        segment_hot_keys(states, keys, order_by).distinct(),
        keys,
        [order_by],
        carry=[_STATE],
    )
    changes = sequenced_states.filter(
        ~col(_STATE).eqNullSafe(col(PREVIOUS)[_STATE])
    ).select(*states.columns, SEGMENT, col(_STATE).isNull().alias("is_delete"))
    is_version = ~col("is_delete")
    sequenced_changes = with_sequence_columns(
        changes,
        keys,
        [order_by],
        carry=[*carry, "is_delete"],
        weight=is_version.cast("int"),
    )
    return sequenced_changes.filter(is_version).select(
        *keys,
        col(RUNNING).cast("int").alias("version"),
        order_by,
        *carry,
        f"{_STATE}.*",
        col(NEXT).alias("closed_by"),
    )


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history with an inclusive ``valid_from`` and an exclusive ``valid_to``."""
    return build_version_intervals(df, keys, timestamp_col, tracked_cols).select(
        *keys,
        "version",
        *tracked_cols,
        col(timestamp_col).alias("valid_from"),
        col("closed_by")[timestamp_col].alias("valid_to"),
        col("closed_by").isNull().alias("is_current"),
    )


def compare_snapshots(
    df: DataFrame,
    source_col: str,
    timestamp_col: str,
    key: str,
    tracked_cols: Sequence[str],
    *,
    is_small: bool = False,
) -> DataFrame:
    """Find the keys that changed between consecutive full snapshots of each source.

    ``old`` and ``new`` are structs of ``tracked_cols`` at ``previous_at`` and ``snapshot_at``, or
    null where the key is absent. Each row takes part in two comparisons, once as the newer side and
    once as the older, so a single aggregation detects inserts, updates and deletes. ``is_small``
    skips hot key detection for input that is already aggregated.
    """
    timestamps = df.select(source_col, timestamp_col)
    snapshot_times = segment_hot_keys(
        timestamps.distinct(),
        [source_col],
        timestamp_col,
        HotKeys() if is_small else None,
    )
    snapshots = with_sequence_columns(
        snapshot_times, [source_col], [timestamp_col]
    ).select(
        source_col,
        timestamp_col,
        col(PREVIOUS)[timestamp_col].alias("_before"),
        col(NEXT)[timestamp_col].alias("_after"),
    )

    def make_pair(older_col: str, newer_col: str) -> Column:
        return struct(
            col(older_col).alias("previous_at"), col(newer_col).alias("snapshot_at")
        )

    states = df.select(
        source_col, key, timestamp_col, struct(*tracked_cols).alias(_STATE)
    )
    hot_keys = HotKeys() if is_small else find_hot_keys(timestamps, timestamps.columns)
    if hot_keys:
        # Deduplicate first, since duplicate rows would all get the same salt.
        states = states.distinct()
    comparison_rows = lookup(
        states, snapshots, [source_col, timestamp_col], spread_by=[key], hot=hot_keys
    ).select(
        *states.columns,
        inline(
            array(
                make_pair("_before", timestamp_col), make_pair(timestamp_col, "_after")
            )
        ),
    )

    def state_at(snapshot_col: str) -> Column:
        return F.max(when(col(timestamp_col) == col(snapshot_col), col(_STATE)))

    pairs = (
        comparison_rows.dropna(subset=["previous_at", "snapshot_at"])
        .groupBy(source_col, "snapshot_at", key, "previous_at")
        .agg(state_at("previous_at").alias("old"), state_at("snapshot_at").alias("new"))
    )
    return pairs.filter(~col("old").eqNullSafe(col("new")))


def derive_change_feed(
    df: DataFrame,
    source_col: str,
    timestamp_col: str,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Derive a CDC feed from snapshots: ``op`` is I, U or D; updates list ``changed_columns``."""
    old, new = col("old"), col("new")
    op = when(old.isNull(), "I").when(new.isNull(), "D").otherwise("U")
    changed_cols = [
        when(~old[name].eqNullSafe(new[name]), name) for name in tracked_cols
    ]
    return compare_snapshots(df, source_col, timestamp_col, key, tracked_cols).select(
        source_col,
        "snapshot_at",
        key,
        "previous_at",
        op.alias("op"),
        when(op == "U", concat_ws(",", *changed_cols)).alias("changed_columns"),
    )


def join_as_of_day(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    known_at_col: str,
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each fact to the latest version of its ``key`` known by the end of its ``date_col`` day.

    Both sides are first reduced to one row per key and date, so each window partition is bounded
    by the number of dates and no fact is compared with more than one version. ``hot`` refers to
    (key, date) pairs.
    """
    value_cols = [name for name in versions.columns if name != key]
    daily_versions = latest_per_key(
        versions.withColumn(date_col, utc_date(known_at_col)),
        [key, date_col],
        [known_at_col],
    ).select(
        key, date_col, lit(False).alias("_asked"), struct(*value_cols).alias(_STATE)
    )
    fact_keys = facts.select(key, date_col).distinct().withColumn("_asked", lit(True))
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_versions = (
        daily_versions.unionByName(fact_keys, allowMissingColumns=True)
        .withColumn(_STATE, last(_STATE, ignorenulls=True).over(running_window))
        .filter(col("_asked"))
        .select(key, date_col, f"{_STATE}.*")
    )
    return lookup(facts, as_of_versions, [key, date_col], spread_by=spread_by, hot=hot)
