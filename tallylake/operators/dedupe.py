"""Deduplicate rows by key, or keep the top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, min_by, row_number, struct, xxhash64

# Versions of a Bronze key are ordered by load, then by position within the load where available.
RECENCY_COLUMNS = ("_extracted_at", "_reply_id", "_record_pos")

_RANK = "_rank"


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so even a hot key with a third of
    all rows shuffles only ``limit`` rows per task. Sorting by a hash first is faster than sorting
    by keys that share a common prefix.
    """
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key. Nulls rank lowest."""
    return first_per_key(df, keys, [desc(name) for name in order_by], 1, _RANK).drop(
        _RANK
    )


def current(bronze: DataFrame, *keys: str) -> DataFrame:
    """Keep the most recently extracted version of each key in a Bronze table."""
    return latest_per_key(
        bronze, keys, [name for name in RECENCY_COLUMNS if name in bronze.columns]
    )


def keep_first_copy(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key by ``order_by`` and add the key's row count as ``copies``."""
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), order_by).alias("first"), count("*").alias("copies")
    )
    return grouped.select(*keys, "first.*", "copies").select(*df.columns, "copies")
