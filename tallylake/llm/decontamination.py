"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) fingerprints each window of words by its minimum
k-gram hash. Identical windows have the same fingerprint, so joining documents and benchmark items
on it finds every shared window, while adjacent windows mostly share one fingerprint. Each hit is
then expanded to the windows that produced it, which are verified by an exact match.

A fixed-size bit filter prunes most fingerprints of clean text before the join. It has no false
negatives, so results are correct for a benchmark of any size.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
)

from tallylake.llm.bit_filter import FILTER_BITS, broadcast_filter, might_contain
from tallylake.llm.documents import row_key, text_bytes, without
from tallylake.llm.shingles import runs, hash_shingles, sliding_minimum, hash_words
from tallylake.operators.tasks import computed_column, streamed
from tallylake.session import materialize

# Words are sequences of digits, letters and non-ASCII bytes. Only A-Z is lowercased.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)
_SCAN_SCHEMA = (
    "struct<n_words: long, "
    "hits: array<struct<fingerprint: long, width: int, first: long, passage: binary>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Report the windows of ``benchmark`` (``item_id``, ``text``) that occur in each document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of matched words),
    ``items`` (distinct matched item ids) and a ``contaminated`` flag.

    Null texts have no words. An item with a null id contributes to ``hit_words`` but not to
    ``items``. Duplicate documents each get the same result, texts are never truncated, and empty
    input returns no rows. ``filter_bits`` limits the broadcast size without affecting the result.
    """
    return _compute_contamination(docs, benchmark, window_words, filter_bits).drop(
        "key"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows that contain no benchmark window, unchanged."""
    report = _compute_contamination(docs, benchmark, window_words, FILTER_BITS)
    contaminated_keys = materialize(
        report.filter("contaminated").select("key"), "leaks"
    )
    return without(docs, row_key(), contaminated_keys)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, filter_bits: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("Windows need a word")
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    bits = broadcast_filter(windows, "fingerprint", filter_bits)
    scan = computed_column(
        lambda: _make_scanner(widths, bits.value), _SCAN_SCHEMA, text_bytes()
    )
    scanned = materialize(
        docs.select(row_key().alias("key"), scan.alias("scan")).select("key", "scan.*"),
        "winnowed",
    )

    hits = scanned.select("key", inline("hits")).join(
        windows, "fingerprint", "left_semi"
    )
    words, width = col("words"), col("width")
    candidate_windows = transform(
        sequence(lit(1), size(words) - width + 1),
        lambda start: array_join(F.slice(words, start, width), " "),
    )
    matches = (
        hits.withColumn("words", split(col("passage").cast("string"), " "))
        .select(
            "key",
            "first",
            "width",
            posexplode(candidate_windows).alias("offset", "window"),
        )
        .join(windows.select("window", "item_id"), "window")
    )
    start = col("first") + col("offset")
    matches_per_doc = matches.groupBy("key").agg(
        flatten(collect_set(sequence(start, start + width - 1))).alias("hit_words"),
        collect_set("item_id").alias("items"),
    )
    return scanned.join(matches_per_doc, "key", "left").select(
        "key",
        "key.doc_id",
        "n_words",
        sort_array(array_distinct(coalesce("hit_words", array()))).alias("hit_words"),
        sort_array(coalesce("items", array())).alias("items"),
        col("hit_words").isNotNull().alias("contaminated"),
    )


def _compute_fingerprints(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum k-gram hash of each ``width``-word window, with k = ceil(width / 2)."""
    k = (width + 1) // 2
    return sliding_minimum(hash_shingles(word_hashes, k), width - k + 1).view(np.int64)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_windows(items: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in items:
            words = text.translate(_NORMALIZATION_TABLE).split()
            if width := min(window_words, len(words)):
                fingerprints = _compute_fingerprints(hash_words(words), width).tolist()
                for start, fingerprint in enumerate(fingerprints):
                    yield item_id, fingerprint, width, b" ".join(
                        words[start : start + width]
                    )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, fingerprint long, width int, window binary"
    windows = streamed(
        benchmark.select("item_id", text_bytes()), fingerprint_windows, schema
    )
    return windows.withColumn("window", col("window").cast("string")).distinct()


def _make_scanner(widths: Sequence[int], bits: np.ndarray) -> Callable[[bytes], tuple]:
    """Build a function that returns a text's word count and its bit filter hits, with context."""

    def scan(text: bytes) -> tuple:
        words = text.translate(_NORMALIZATION_TABLE).split()
        hashes, hits = hash_words(words), []
        for width in (width for width in widths if width <= len(words)):
            fingerprints = _compute_fingerprints(hashes, width)
            run_starts, run_ends = runs(fingerprints)
            fingerprints = fingerprints[run_starts]
            for i in np.flatnonzero(might_contain(bits, fingerprints)):
                passage = b" ".join(words[run_starts[i] : run_ends[i] + width])
                hits.append((fingerprints[i], width, run_starts[i], passage))
        return len(words), hits

    return scan
