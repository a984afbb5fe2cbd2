"""Detect hot keys and salt skewed joins to avoid straggler tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallylake.functions.names import quoted
from tallylake.functions.predicates import is_one_of

MIN_SALT_BUCKETS = 32
MAX_SALT_BUCKETS = 1000
# A key with fewer rows fits easily in one task, regardless of its share of the data.
MIN_HOT_ROWS = 1000

_SALT = "_salt"


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key, based on the shuffle partition count."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(num_partitions, MIN_SALT_BUCKETS), MAX_SALT_BUCKETS)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys. They affect only partitioning, never results."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true when a row's ``keys`` are hot."""
        return is_one_of(f"xxhash64({', '.join(map(quoted, keys))})", self.hashes)


def find_hot_keys(df: DataFrame, keys: Sequence[Column | str]) -> HotKeys:
    """Find keys that exceed one salt bucket's share of the rows, in one pass over the key columns.

    Fewer than :func:`salt_bucket_count` keys can qualify, which bounds what the driver collects.
    """
    num_buckets = salt_bucket_count(df.sparkSession)
    totals = Observation()
    top_keys = (
        df.groupBy(xxhash64(*keys).alias("hash"))
        .agg(count("*").alias("size"))
        .observe(totals, F.sum("size").alias("size"))
        .filter(col("size") >= MIN_HOT_ROWS)
        .orderBy(desc("size"))
        .limit(num_buckets)
        .collect()
    )
    return HotKeys(
        tuple(
            key.hash for key in top_keys if key.size * num_buckets > totals.get["size"]
        )
    )


def lookup(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join ``fact_df`` to ``dimension_df``, which must have one row per join key.

    Fact rows with a hot key, including null, are salted by a hash of ``spread_by``, and only the
    dimension rows for those keys are replicated across salt buckets. Spark can still broadcast a
    dimension that it measures to be small. Pass ``hot`` when the hot keys can be computed from a
    cheaper DataFrame than ``fact_df``.
    """
    if hot is None:
        hot = find_hot_keys(fact_df, join_keys)
    if not hot:
        return fact_df.join(dimension_df, list(join_keys), "left")

    num_buckets = salt_bucket_count(fact_df.sparkSession)
    is_hot = hot.matches(join_keys)
    fact_salt = when(is_hot, pmod(F.hash(*spread_by), lit(num_buckets))).otherwise(0)
    dimension_salt = explode(
        sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0))
    )
    # Equal numbers of different widths hash differently, so both sides need the same key types.
    cast_dimension_df = dimension_df.withColumns(
        {key: col(key).cast(fact_df.schema[key].dataType) for key in join_keys}
    )
    salted_df = fact_df.withColumn(_SALT, fact_salt)
    return salted_df.join(
        cast_dimension_df.withColumn(_SALT, dimension_salt), [*join_keys, _SALT], "left"
    ).drop(_SALT)
