"""A single-hash Bloom filter whose fixed size lets it be broadcast regardless of cardinality.

The filter has no false negatives. Its false positive rate grows as it fills, so it is only a
prefilter that saves work before an exact join.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, shiftright, xxhash64

from tallylake.operators.tasks import vectorized_column

FILTER_BITS = 1 << 26


def broadcast_filter(df: DataFrame, hash_col: Column | str, num_bits: int) -> Broadcast:
    """Broadcast ``num_bits`` bits as 64-bit words, setting one bit per 64-bit ``hash_col`` value."""
    if num_bits < 64 or num_bits & (num_bits - 1):
        raise ValueError("A filter's bits must be a power of two from 64")
    bit_index = pmod(hash_col, lit(num_bits))
    nonzero_words = (
        df.select(
            shiftright(bit_index, 6).alias("word"),
            (bit_index % 64).cast("int").alias("bit"),
        )
        .groupBy("word")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(words)


def might_contain(bits: np.ndarray, hashes: np.ndarray | int) -> np.ndarray:
    """Return 1 for each hash that may be in the filter, and 0 for each that definitely is not."""
    return bits[hashes >> 6 & (len(bits) - 1)] >> (hashes & 63) & 1


def prefilter_join_rows(
    left: DataFrame, right: DataFrame, join_key: str, num_bits: int
) -> DataFrame:
    """Drop ``left`` rows that a Bloom filter of ``num_bits`` shows to have no match in ``right``.

    ``join_key`` must have the same type on both sides. ``left`` is not shuffled.
    """
    key_hash = xxhash64(join_key)
    bloom_filter = broadcast_filter(right, key_hash, num_bits)

    def make_predicate() -> Callable[[pa.Array], pa.Array]:
        return lambda hashes: pa.array(
            might_contain(bloom_filter.value, hashes.to_numpy()) == 1
        )

    return left.filter(vectorized_column(make_predicate, "boolean", key_hash))
