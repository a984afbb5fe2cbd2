"""Remove long repeated word sequences by compacting a de Bruijn graph of the corpus.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a text is a walk
through the graph, and an edge's *coverage* is its number of occurrences.

1. Prefilter by minimizer, the minimum n-gram hash in a window. Equal windows share a minimizer, so
   only *segments*, runs of windows with a repeated minimizer, can contain repeats, and most edges
   are never built. The ``stretch`` column holds the segment ID.
2. Count the hashed edges and join each repeated edge to its successor. A node is nonbranching if
   all walks enter it by one edge and leave it by one edge. Edges left unmatched by the join start
   or end a maximal nonbranching path, a *unitig*.
3. Join those endpoints back to the segments to get the offsets of every walk along a unitig, then
   verify the words at those offsets once per walk rather than once per window. A mismatch means a
   hash collision, and that unitig falls back to window-by-window comparison.

Counts are aggregated before each shuffle and joined back so that Spark can split skewed partitions,
so a passage may appear in any fraction of the texts. Longer passages need no extra iterations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallylake.llm.documents import (
    hash128,
    materialize_for_join,
    join_results,
    text_bytes,
)
from tallylake.llm.settings import releasing_shuffles
from tallylake.llm.shingles import runs, hash_shingles, sliding_minimum, hash_words
from tallylake.operators.tasks import computed_column, streamed
from tallylake.session import materialize

# Sentinel successor for the last edge of a segment. Edge hashes are never negative.
_NO_SUCCESSOR = -1
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PLACEMENTS_SCHEMA = "key struct<high: long, low: long>, first_word long, words binary"


@dataclass(frozen=True)
class WordGraph:
    """A de Bruijn graph whose edges are ``window_words``-word windows hashed to ``edge_bits`` bits.

    Words are split on ASCII whitespace and compared without normalization. Fewer bits cause more
    hash collisions, which increases runtime but does not change what is removed.
    """

    window_words: int = 35
    edge_bits: int = 63

    def __post_init__(self) -> None:
        if self.window_words < 1 or not 1 <= self.edge_bits <= 63:
            raise ValueError(
                "A window needs at least one word, and an edge from 1 to 63 bits"
            )

    def minimizers(self, text: bytes) -> np.ndarray:
        """Return a text's minimizers, one per position that holds the minimum of some window."""
        ngram_hashes, window_minima = self._grams(text.split())
        if not len(window_minima):
            return window_minima
        pad_width = len(ngram_hashes) - len(window_minima)
        padding = np.full(pad_width, np.iinfo(np.int64).min)
        max_of_minima = ~sliding_minimum(
            ~np.concatenate((padding, window_minima, padding)), pad_width + 1
        )
        return ngram_hashes[ngram_hashes == max_of_minima]

    def stretches(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield ``(key, first_word, words)`` for each run of windows with a repeated minimizer."""
        for key, text, repeated_minimizers in rows:
            words = text.split()
            is_candidate = np.isin(self._grams(words)[1], repeated_minimizers)
            for first, last in zip(*runs(is_candidate)) if is_candidate.any() else ():
                if is_candidate[first]:
                    yield key, first, b" ".join(words[first : last + self.window_words])

    def edges(self, words: bytes) -> np.ndarray:
        window_hashes = hash_shingles(hash_words(words.split()), self.window_words)
        return (window_hashes >> (64 - self.edge_bits)).view(np.int64)

    def spellings(
        self, words: bytes, first_positions: list[int], last_positions: list[int]
    ) -> list[bytes]:
        """Return a digest of each walk's words, given the positions of its first and last edge."""
        spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" "))
        bounds = [-1, *spaces.tolist(), len(words)]
        passages = (
            words[bounds[first] + 1 : bounds[last + self.window_words]]
            for first, last in zip(first_positions, last_positions, strict=True)
        )
        return [
            hashlib.blake2b(passage, digest_size=16).digest() for passage in passages
        ]

    def _grams(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all half-window n-grams and the minimum hash in each window."""
        if len(words) < self.window_words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ngram_size = max(self.window_words // 2, 1)
        ngram_hashes = hash_shingles(hash_words(words), ngram_size).view(np.int64)
        return ngram_hashes, sliding_minimum(
            ngram_hashes, self.window_words - ngram_size + 1
        )


@releasing_shuffles
def find_repeated_passages(
    docs: DataFrame, graph: WordGraph = WordGraph()
) -> DataFrame:
    """Return ``passage``, ``doc_id`` and the word range [``start``, ``end``) of each unitig walk.

    ``passage`` is a digest of the words and appears in at least two rows. Each passage is a maximal
    run of windows that always occur together, so passages overlap where the graph branches.
    Edge cases are handled as in :func:`remove_repeated_passages`.
    """
    texts = _with_text_key(docs)
    placements, segments = _split_into_segments(texts, graph)
    walks = materialize_for_join(
        _collect_walks_by_segment(
            _find_verified_walks(segments, graph), "first", "last", "spelling"
        )
    )
    return (
        texts.select("doc_id", "key")
        .join(placements, "key")
        .join(walks, "stretch")
        .select("doc_id", "first_word", inline("walks"))
        .select(
            F.hex("spelling").alias("passage"),
            "doc_id",
            (col("first_word") + col("first")).alias("start"),
            (col("first_word") + col("last") + graph.window_words).alias("end"),
        )
    )


@releasing_shuffles
def remove_repeated_passages(
    docs: DataFrame, graph: WordGraph = WordGraph()
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as
    half-open word ranges, and the ``kept`` words joined by single spaces. All occurrences are
    removed, including overlapping ones within a text. Repeats are detected on the original input.

    Null, empty and blank texts have no words and produce an empty string. Texts shorter than a
    window keep all their words, and longer texts are searched in full. Duplicate rows count as
    repeats. IDs, including null IDs, and extra columns do not affect matching. Empty input returns
    no rows.
    """
    texts = _with_text_key(docs)
    result_type = (
        f"struct<n_words: long, n_removed: long, spans: {_SPANS_TYPE}, kept: binary>"
    )
    removal_result = computed_column(
        lambda: _remove_word_spans, result_type, col("text"), col("starts"), col("ends")
    )
    return (
        texts.join(_find_repeats(texts, graph), "key", "left")
        .select("doc_id", removal_result.alias("cut"))
        .select("doc_id", "cut.*")
        .withColumn("kept", col("kept").cast("string"))
    )


@releasing_shuffles
def cut_repeated_passages(docs: DataFrame, graph: WordGraph = WordGraph()) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all rows and columns.

    Removes the same words as :func:`remove_repeated_passages`, each with its trailing whitespace.
    All other whitespace is preserved, including line and paragraph breaks. Nulls stay null, and a
    text consisting entirely of repeats becomes blank.
    """
    repeats = _find_repeats(_with_text_key(docs), graph)
    joined, result_col = join_results(docs, hash128(text_bytes()), repeats, "left")
    spans = col(result_col)["starts"], col(result_col)["ends"]
    cleaned_text = computed_column(
        lambda: _remove_spans_preserving_whitespace,
        "binary",
        col("text").cast("binary"),
        *spans,
    )
    return joined.withColumn("text", cleaned_text.cast("string")).drop(result_col)


def _find_repeats(texts: DataFrame, graph: WordGraph) -> DataFrame:
    """Return the start and end word offsets of all repeats, grouped by text ``key``."""
    placements, segments = _split_into_segments(texts, graph)
    walks = materialize_for_join(
        _collect_walks_by_segment(
            _find_verified_walks(segments, graph), "first", "last"
        )
    )

    def collect_word_offsets(field: str, shift: int) -> Column:
        offsets = transform(
            col("walks")[field], lambda pos: pos + col("first_word") + shift
        )
        return flatten(collect_list(offsets))

    repeats = (
        placements.join(walks.hint("merge"), "stretch")
        .groupBy("key")
        .agg(
            collect_word_offsets("first", 0).alias("starts"),
            collect_word_offsets("last", graph.window_words).alias("ends"),
        )
    )
    return materialize(repeats, "passages").hint("merge")


def _with_text_key(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", text_bytes().alias("text"))
    return texts.withColumn("key", hash128(col("text")))


def _split_into_segments(
    texts: DataFrame, graph: WordGraph
) -> tuple[DataFrame, DataFrame]:
    """Return segment positions per text, and distinct segments with ``words`` and ``copies``."""
    # Collisions on this join key are harmless: the texts just receive each other's minimizers too.
    keyed_texts = texts.withColumn("holder", col("key.high"))
    minimizers = computed_column(lambda: graph.minimizers, "array<long>", col("text"))
    text_minimizers = materialize(
        keyed_texts.select("holder", minimizers.alias("all")), "minimizers"
    ).select("holder", explode("all").alias("minimizer"))
    repeated_minimizers = materialize_for_join(
        text_minimizers.groupBy("minimizer").count().filter("count > 1").drop("count")
    )
    repeated_by_text = materialize_for_join(
        text_minimizers.join(
            repeated_minimizers.hint("merge"), "minimizer", "left_semi"
        )
        .groupBy("holder")
        .agg(collect_set("minimizer").alias("repeated"))
    )
    candidates = keyed_texts.join(repeated_by_text.hint("merge"), "holder").select(
        "key", "text", "repeated"
    )
    raw_segments = streamed(candidates, graph.stretches, _PLACEMENTS_SCHEMA)
    occurrences = materialize(
        raw_segments.withColumn("digest", hash128(col("words"))), "placements"
    )
    segments = materialize(
        occurrences.groupBy("digest")
        .agg(F.first("words").alias("words"), count("*").alias("copies"))
        .withColumn("stretch", monotonically_increasing_id()),
        "stretches",
    )
    segment_ids = segments.select("digest", "stretch").hint("merge")
    placements = occurrences.drop("words").distinct().join(segment_ids, "digest")
    return placements.select("stretch", "key", "first_word"), segments.drop("digest")


def _build_edges(segments: DataFrame, graph: WordGraph) -> DataFrame:
    """Explode segments into one row per ``edge``, with its ``position`` and ``next`` edge."""
    edges = computed_column(lambda: graph.edges, "array<long>", col("words"))
    return (
        # Explode a single-element array so Catalyst does not rehash the words for a filter.
        segments.select("stretch", "copies", explode(array(edges)).alias("edges"))
        .select("*", posexplode("edges").alias("position", "edge"))
        .withColumn(
            "next", coalesce(get("edges", col("position") + 1), lit(_NO_SUCCESSOR))
        )
        .drop("edges")
    )


def _find_unitig_ends(segment_edges: DataFrame) -> DataFrame:
    """Return the first and last ``edge`` of every unitig, distinguished by ``is_first``.

    If an edge always has the same successor and both have equal coverage, then it is also that
    successor's only predecessor, so the node between them is internal to a unitig.
    """
    unique_successor = when(F.min("next") == F.max("next"), F.min("next"))
    edges = materialize(
        segment_edges.groupBy("edge")
        .agg(F.sum("copies").alias("coverage"), unique_successor.alias("next"))
        .filter(col("coverage") > 1),
        "edges",
    )
    has_unique_successor = coalesce(col("next") != _NO_SUCCESSOR, lit(False))
    incoming = edges.filter(has_unique_successor).select(
        "next", "coverage", col("edge").alias("entering")
    )
    outgoing = edges.select(
        col("edge").alias("next"), "coverage", col("edge").alias("leaving")
    )
    nodes = incoming.join(outgoing, ["next", "coverage"], "full")
    unmatched = nodes.filter(col("entering").isNull() | col("leaving").isNull()).select(
        coalesce("entering", "leaving").alias("edge"),
        col("entering").isNull().alias("is_first"),
    )
    return materialize_for_join(
        unmatched.union(edges.filter(~has_unique_successor).select("edge", lit(False)))
    )


def _find_verified_walks(segments: DataFrame, graph: WordGraph) -> DataFrame:
    """Return ``stretch``, ``first``, ``last`` and ``spelling`` for walks verified to repeat."""
    segment_edges = _build_edges(segments, graph)
    is_first = col("is_first")
    # Unitigs are edge-disjoint, so a segment's n-th first edge pairs with its n-th last edge.
    boundaries = (
        segment_edges.join(_find_unitig_ends(segment_edges).hint("merge"), "edge")
        .groupBy("stretch")
        .agg(
            _collect_sorted(when(is_first, struct("position", "edge"))).alias(
                "entries"
            ),
            _collect_sorted(when(~is_first, col("position"))).alias("last"),
        )
        .withColumns({"first": col("entries.position"), "unitig": col("entries.edge")})
    )
    walks = _reconstruct_walks(boundaries, segments, graph)
    digest_counts = (
        walks.select("unitig", "spelling").distinct().groupBy("unitig").count()
    )
    collisions = materialize_for_join(digest_counts.filter("count > 1").drop("count"))
    if collisions.isEmpty():
        return walks

    windows = (
        walks.join(collisions, "unitig", "left_semi")
        .groupBy("stretch")
        .agg(flatten(collect_list(sequence("first", "last"))).alias("first"))
        .withColumns({"last": col("first"), "unitig": array().cast("array<long>")})
    )
    single_edge_walks = _reconstruct_walks(windows, segments, graph)
    counts = single_edge_walks.groupBy("spelling").agg(
        F.sum("copies").alias("coverage")
    )
    verified = single_edge_walks.join(
        materialize_for_join(counts.filter("coverage > 1")), "spelling", "left_semi"
    )
    return walks.join(collisions, "unitig", "left_anti").unionByName(verified)


def _reconstruct_walks(
    boundaries: DataFrame, segments: DataFrame, graph: WordGraph
) -> DataFrame:
    """Explode the ``unitig``, ``first`` and ``last`` arrays into walks with content digests."""
    input_cols = (col(name) for name in ("words", "first", "last"))
    digests = computed_column(lambda: graph.spellings, "array<binary>", *input_cols)
    with_digests = segments.join(boundaries.hint("merge"), "stretch").withColumn(
        "spelling", digests
    )
    walk = inline(arrays_zip("unitig", "first", "last", "spelling"))
    return materialize(with_digests.select("stretch", "copies", walk), "walks")


def _collect_walks_by_segment(walks: DataFrame, *columns: str) -> DataFrame:
    return walks.groupBy("stretch").agg(collect_list(struct(*columns)).alias("walks"))


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))


def _remove_word_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    words = text.split()
    if not starts:
        return len(words), 0, [], b" ".join(words)
    starts, ends = _merge_spans(starts, ends)
    kept_words = [
        word
        for end, start in zip([0, *ends], [*starts, None])
        for word in words[end:start]
    ]
    return (
        len(words),
        len(words) - len(kept_words),
        list(zip(starts, ends)),
        b" ".join(kept_words),
    )


def _remove_spans_preserving_whitespace(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> bytes | None:
    if not starts:
        return text
    offsets = np.fromiter(
        (match.start() for match in re.finditer(rb"\S+", text)), np.int64
    )
    starts, ends = (
        np.append(offsets, len(text))[indices] for indices in _merge_spans(starts, ends)
    )
    return b"".join(text[end:start] for end, start in zip([0, *ends], [*starts, None]))


def _merge_spans(starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
