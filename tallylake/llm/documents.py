"""Document keys and helpers for joining results back to documents without altering their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallylake.session import materialize


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def hash128(value: Column) -> Column:
    """Return a 128-bit hash to shuffle in place of the full value."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def row_key() -> Column:
    """Return a composite key of id and text hash, so rows with null or duplicate ids can differ.

    Only exact duplicates share a key.
    """
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def materialize_for_join(aggregate: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it back to its input on the grouping key.

    Spark can split a skewed join partition across tasks, but not if the other side is still being
    aggregated in the same stage.
    """
    return materialize(aggregate, "lookup")


def bounded_sample(df: DataFrame, size: int, sample_hash: Column) -> DataFrame:
    """Return up to ``size`` rows with the smallest 64-bit ``sample_hash``.

    A plain top-n would send ``size`` rows from every partition to one task. Prefiltering on a
    fraction of the hash range leaves only a small multiple of ``size`` rows to sort.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(size)
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join ``docs`` on ``key`` to the ``key`` column of ``results``.

    Returns the joined DataFrame and the name of the added struct column holding the matched result.
    """
    result_col = unique_column_name(docs, "result")
    result_structs = results.select(struct(*results.columns).alias(result_col))
    return docs.join(result_structs, key == col(result_col)["key"], how), result_col


def without(docs: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the ``key`` column of ``excluded``."""
    return join_results(docs, key, excluded.select("key"), "left_anti")[0]
