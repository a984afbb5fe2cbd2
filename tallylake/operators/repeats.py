"""Separate candidate duplicates from unique rows without shuffling the rows themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum rows (two bigints each) in the filter, regardless of table size. Must be a power of two.
FILTER_WORDS = 1 << 20


def split_possible_repeats(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate duplicates on ``columns`` and rows guaranteed to be unique.

    Only row hashes are shuffled and counted. Each hash that occurs more than once sets a bit in a
    broadcast bitmap filter. Hash and bit collisions cause false positives, which increase as the
    filter fills, so the caller must still compare the candidates.

    Nulls compare equal. ``df`` is read for the filter and for each output, so it must not change
    between reads.
    """
    row_hash = xxhash64(*(df[name] for name in columns))
    duplicate_hashes_df = (
        df.groupBy(row_hash.alias("hash")).count().filter(col("count") > 1)
    )
    bitmap_df = broadcast(
        duplicate_hashes_df.select(
            _word_index("hash").alias("word"), _bit_mask("hash").alias("bit")
        )
        # Hashes in one task rarely share a word, so map-side aggregation would only waste memory.
        .repartition("word")
        .groupBy("word")
        .agg(bit_or("bit").alias("bits"))
    )
    is_bit_set = (bitmap_df["word"] == _word_index(row_hash)) & (
        bitmap_df["bits"].bitwiseAND(_bit_mask(row_hash)) != 0
    )
    return df.join(bitmap_df, is_bit_set, "left_semi"), df.join(
        bitmap_df, is_bit_set, "left_anti"
    )


def _word_index(row_hash: Column | str) -> Column:
    return shiftright(row_hash, 6).bitwiseAND(FILTER_WORDS - 1)


def _bit_mask(row_hash: Column | str) -> Column:
    bit_index = pmod(row_hash, lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
