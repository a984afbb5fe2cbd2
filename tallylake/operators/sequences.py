"""Skew-resistant window operations per key: lag and lead, row numbers and medians.

A window partitioned by key sends all of a key's rows to one task. This module first splits each hot
key into contiguous segments of its sort order. Windows run per segment, and cross-segment values
come from a summary with one row per segment. Without hot keys, Catalyst optimizes that summary
away, leaving a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from tallylake.operators.skew import HotKeys, find_hot_keys, salt_bucket_count
from tallylake.session import materialize

SEGMENT = "_segment"
PREVIOUS = "_previous"
NEXT = "_next"
RUNNING = "_running"
OVERALL = "_overall"

_POSITION = "_position"


def segment_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    sort_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the ``SEGMENT`` column for :func:`with_sequence_columns`; it is null for non-hot keys.

    ``sort_column`` is the leading sort column and must be a non-null number, date or timestamp.
    Segments are split at its quantiles, so they are balanced for any distribution. Rows with equal
    values share a segment, so deduplicate or aggregate them before the next step.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.withColumn(SEGMENT, lit(None).cast("double"))
    num_buckets = salt_bucket_count(df.sparkSession)
    is_date = isinstance(df.schema[sort_column].dataType, DateType)
    position = (unix_date(sort_column) if is_date else col(sort_column)).cast("double")
    positions_df = df.withColumn(_POSITION, when(hot_keys.matches(keys), position))
    quantiles = positions_df.approxQuantile(
        _POSITION, [n / num_buckets for n in range(1, num_buckets)], 0.1 / num_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=_POSITION, outputCol=SEGMENT)
    return bucketizer.transform(positions_df).drop(_POSITION)


def segment_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the ``SEGMENT`` column for a single global ordering, such as a ranking.

    Rows are range-partitioned on all ``order`` columns, so ties in the first are split as well.
    The result is materialized because range boundaries are sampled and may change if recomputed.
    """
    partitioned_df = df.repartitionByRange(salt_bucket_count(df.sparkSession), *order)
    return materialize(
        partitioned_df.withColumn(SEGMENT, spark_partition_id()), "segments"
    )


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    carry: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add per-key lag, lead and total columns to a DataFrame that has a ``SEGMENT`` column.

    ``keys`` must not be null, and ``order`` must be unique within a key. Four columns are added:

    * ``PREVIOUS`` and ``NEXT``: the adjacent rows' ``order`` and ``carry`` columns as a struct, or
      null if there is no such row;
    * ``RUNNING``: the running total of ``weight``, by default the 1-based row number;
    * ``OVERALL``: the total ``weight`` for the key.
    """
    weight = lit(1) if weight is None else weight
    row_struct = struct(*order, *carry)
    segment_summaries_df = (
        df.filter(col(SEGMENT).isNotNull())
        .groupBy(*keys, SEGMENT)
        .agg(
            F.min(row_struct).alias("head"),
            F.max(row_struct).alias("tail"),
            F.sum(weight).alias("weight"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy(SEGMENT)
    boundaries_df = segment_summaries_df.select(
        *keys,
        SEGMENT,
        lag("tail").over(key_window).alias("_tail_before"),
        lead("head").over(key_window).alias("_head_after"),
        F.sum("weight")
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
        F.sum("weight").over(Window.partitionBy(*keys)).alias("_key_weight"),
    )

    segment_window = Window.partitionBy(*keys, SEGMENT).orderBy(*order)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sequenced_df = df.join(boundaries_df, [*keys, SEGMENT], "left").withColumns(
        {
            PREVIOUS: coalesce(lag(row_struct).over(segment_window), "_tail_before"),
            NEXT: coalesce(lead(row_struct).over(segment_window), "_head_after"),
            RUNNING: F.sum(weight).over(running_window) + coalesce("_before", lit(0)),
            OVERALL: coalesce("_key_weight", F.sum(weight).over(unbounded_window)),
        }
    )
    return sequenced_df.drop("_tail_before", "_head_after", "_before", "_key_weight")


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each key's row count (``size``) and the exact ``median`` of a non-null column.

    Spark's built-in median holds a whole group in one task's memory. This version counts equal
    values before the shuffle and locates the median with a running count.
    """
    segmented_df = segment_hot_keys(df, keys, value_column)
    value_counts_df = segmented_df.groupBy(*keys, SEGMENT, value_column).agg(
        count("*").alias("copies")
    )
    sequenced_df = with_sequence_columns(
        value_counts_df, keys, [value_column], weight=col("copies")
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col(RUNNING) >= rank, col(value_column).cast("double")))

    midpoint = col(OVERALL) / 2
    return sequenced_df.groupBy(*keys).agg(
        F.sum("copies").alias("size"),
        (
            (value_at_rank(ceil(midpoint)) + value_at_rank(floor(midpoint) + 1)) / 2
        ).alias("median"),
    )
