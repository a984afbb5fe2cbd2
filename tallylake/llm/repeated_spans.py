"""Remove long repeated byte strings from a corpus using distributed prefix doubling.

Ranking every suffix would shuffle hundreds of bytes per byte of text. Instead, each window selects
one suffix, its *anchor*, based only on its content. Equal windows select anchors at the same
offset, and neighbouring windows usually share one, so only about 1% of suffixes are ranked and no
repeat is missed:

1. Filter out anchors whose first piece (one eighth of the span length) is unique.
2. Rank the pieces of the remaining anchors, then pairs of ranks at doubling offsets, dropping
   unique prefixes each round, until ranks cover half the span length: the anchor's *core*.
3. Extend the comparison to the full span length by pairing the core's rank with each window's
   *margins*, the bytes on either side of the core. The core's bytes are not compared again.

Ranks from the previous round detect shorter repeats in the same way; these are reported but not
removed. Texts and *contexts* (all the windows of an anchor) are deduplicated before ranking.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tallylake.llm.documents import hash128, materialize_for_join, text_bytes
from tallylake.llm.settings import releasing_shuffles
from tallylake.llm.shingles import GOLDEN_RATIO_64, runs, sliding_minimum
from tallylake.operators.tasks import computed_column, transform_groups, streamed
from tallylake.session import materialize

_PIECES_PER_CORE = 4
_WINDOWS_PER_STEP = 1 << 18
# Contexts overlap, and zstd exploits that redundancy while the default Parquet codec does not.
_COMPRESSION_CODEC = "zstd"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _WindowLevel:
    """Windows of ``length`` bytes, each containing ``core`` bytes that start at its anchor."""

    length: int
    core: int

    def margins(self) -> Column:
        """Return the context with its core bytes removed."""
        return overlay("context", lit(b""), col("lead") + 1, self.core)

    def repeated(self, _: tuple, contexts: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the spans of windows whose margins match across contexts of the same rank."""
        margin_bytes = self.length - self.core
        by_distance = defaultdict(list)
        repeat_offsets = defaultdict(list)
        for context in contexts:
            _, anchor_offset, margins, n_windows = context
            for distance in range(anchor_offset - n_windows + 1, anchor_offset + 1):
                by_distance[distance].append(context)
        for distance, candidates in by_distance.items():
            if len(candidates) > 1:
                by_margins = defaultdict(list)
                for context_id, anchor_offset, margins, _ in candidates:
                    offset = anchor_offset - distance
                    by_margins[margins[offset : offset + margin_bytes]].append(
                        (context_id, offset)
                    )
                for matches in by_margins.values():
                    for context_id, offset in matches if len(matches) > 1 else ():
                        repeat_offsets[context_id].append(offset)
        # All windows of a context overlap at its core, so they merge into a single span.
        for context_id, offsets in repeat_offsets.items():
            yield context_id, min(offsets), max(offsets) + self.length


@dataclass(frozen=True)
class _AnchorSampling:
    """Anchor selection for windows of ``span`` bytes, based on their first ``shortest`` bytes."""

    span: int
    shortest: int

    @property
    def piece(self) -> int:
        return self.span // (2 * _PIECES_PER_CORE)

    @property
    def levels(self) -> dict[int, _WindowLevel]:
        """The window levels to compare, keyed by the number of pieces their ranks cover."""
        lengths = {_PIECES_PER_CORE: self.span}
        if self.shortest < self.span:
            lengths[_PIECES_PER_CORE // 2] = self.shortest
        return {
            n_pieces: _WindowLevel(size, n_pieces * self.piece)
            for n_pieces, size in lengths.items()
        }

    def anchors(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield each anchor with the start offsets of the first and last window that selected it.

        A window selects the offset with the smallest hash among those that leave room for a core.
        """
        n_candidates = (
            min(level.length - level.core for level in self.levels.values()) + 1
        )
        n_windows = len(text) - self.shortest + 1
        padded = text + bytes(8)
        byte_mask = np.uint64(256 ** min(2 * self.piece, 8) - 1)
        for batch_start in range(0, n_windows, _WINDOWS_PER_STEP):
            count = min(_WINDOWS_PER_STEP, n_windows - batch_start) + n_candidates - 1
            ngrams = (
                np.ndarray(count, "<u8", padded, batch_start, strides=(1,)) & byte_mask
            )
            sort_keys = (ngrams + 1) * GOLDEN_RATIO_64 >> 20 << 20 | np.arange(
                count, dtype=np.uint64
            )
            minimizers = sliding_minimum(sort_keys, n_candidates)
            first, last = runs(minimizers)
            offsets = (
                np.stack([minimizers[first].view(np.int64) & (2**20 - 1), first, last])
                + batch_start
            )
            yield from zip(*offsets.tolist())

    def head(self, text: bytes, anchor: int) -> int:
        """Return the hash of an anchor's first piece."""
        return xxhash.xxh3_64_intdigest(text[anchor : anchor + self.piece]) >> 1

    def heads(self, text: bytes) -> list[int]:
        return [self.head(text, anchor) for anchor, _, _ in self.anchors(text)]

    def contexts(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the contexts of anchors with a repeated head hash, and their start offsets."""
        for digest, text, repeated_heads in rows:
            repeated_head_set, starts_by_context = set(repeated_heads), defaultdict(
                list
            )
            for anchor, first, last in self.anchors(text):
                if self.head(text, anchor) in repeated_head_set:
                    context = (
                        text[first : last + self.span],
                        anchor - first,
                        last - first + 1,
                    )
                    starts_by_context[context].append(first)
            yield from (
                (digest, starts, *context)
                for context, starts in starts_by_context.items()
            )


@releasing_shuffles
def remove_repeated_spans(
    docs: DataFrame,
    span_bytes: int = 400,
    *,
    report_bytes: int | None = None,
    contexts_per_task: int = 10_000,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``span_bytes`` that occurs more than once.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open byte
    ranges, and the ``kept`` bytes. All occurrences are removed, including overlapping ones within a
    text, and a span boundary may split a multibyte character. ``n_repeated`` counts the bytes in
    repeats of at least ``report_bytes`` (default: ``span_bytes``), which can be used to detect
    passages just below the removal threshold.

    Nulls are treated as empty text, and texts of any length are searched in full. Duplicate rows
    count as repeats, IDs do not affect matching, and empty input returns no rows. A skewed core,
    one with more than ``contexts_per_task`` distinct contexts, is compared across multiple tasks
    with the same result.
    """
    sampling = _AnchorSampling(span_bytes, report_bytes or span_bytes)
    if span_bytes < 2 * _PIECES_PER_CORE:
        raise ValueError(f"Spans must have at least {2 * _PIECES_PER_CORE} bytes")
    if not span_bytes / 2 <= sampling.shortest <= span_bytes:
        raise ValueError("Reported repeats must have from half a span to a whole one")
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumns(
        {"digest": hash128(col("text")), "row": xxhash64("doc_id", "text")}
    )
    distinct_texts = materialize(_distinct_texts(texts, sampling), "anchors")
    occurrences = materialize(
        _extract_anchor_contexts(texts, distinct_texts, sampling),
        "occurrences",
        compression=_COMPRESSION_CODEC,
    )
    contexts = materialize(
        occurrences.groupBy("context_digest")
        .agg(
            *(F.first(name).alias(name) for name in ("context", "lead", "windows")),
            F.sum(F.size("starts")).alias("copies"),
        )
        .withColumn("number", monotonically_increasing_id()),
        "contexts",
        compression=_COMPRESSION_CODEC,
    )
    context_spans = _find_spans_in_contexts(contexts, sampling, contexts_per_task)
    base = col("base")
    partial_spans = (
        occurrences.select("digest", "starts", "context_digest")
        .join(context_spans, "context_digest")
        .withColumn("base", explode("starts"))
        .select("digest", _span(col("length"), base + col("start"), base + col("end")))
    )
    full_text_spans = distinct_texts.filter(col("copies") > 1).select(
        "digest", _span(col("size"), lit(0), col("size"))
    )
    spans_by_text = (
        partial_spans.union(full_text_spans)
        .groupBy("digest")
        .agg(flatten(collect_list("span")))
    )

    result_type = f"struct<spans: {_SPANS_TYPE}, kept: binary, n_repeated: long>"
    text_with_repeats = when(col("found").isNotNull(), col("text"))
    removal_result = computed_column(
        lambda: _remove_spans,
        result_type,
        text_with_repeats,
        col("found"),
        lit(span_bytes),
    )
    return (
        texts.join(
            materialize(spans_by_text.toDF("digest", "found"), "spans"),
            "digest",
            "left",
        )
        .withColumn("cut", removal_result)
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "cut.spans",
            coalesce("cut.kept", "text").alias("kept"),
            "cut.n_repeated",
        )
    )


def _distinct_texts(texts: DataFrame, sampling: _AnchorSampling) -> DataFrame:
    """Deduplicate texts that are at least one window long.

    Each has a representative ``row``, an occurrence count (``copies``) and its anchors' ``heads``.
    """
    heads = computed_column(lambda: sampling.heads, "array<long>", col("text"))
    return (
        texts.filter(F.length("text") >= sampling.shortest)
        .select("digest", "row", F.length("text").alias("size"), heads.alias("heads"))
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("row"),
            F.count("*").alias("copies"),
            F.first("heads").alias("heads"),
        )
    )


def _extract_anchor_contexts(
    texts: DataFrame, distinct_texts: DataFrame, sampling: _AnchorSampling
) -> DataFrame:
    """Extract the context of every anchor whose first piece is not unique."""
    anchors = distinct_texts.select("row", explode("heads").alias("head"))
    repeated_heads = materialize_for_join(
        anchors.groupBy("head").count().filter(col("count") > 1).drop("count")
    )
    repeated_by_text = (
        anchors.join(repeated_heads, "head", "left_semi")
        .groupBy("row")
        .agg(collect_set("head"))
    )
    candidates = (
        texts.select("row", "digest", "text").join(repeated_by_text, "row").drop("row")
    )
    schema = (
        "digest struct<high: long, low: long>, starts array<long>, "
        "context binary, lead int, windows int"
    )
    # Contexts are truncated at the end of a text, so their bytes do not determine the window count.
    context_digest = hash128(struct("context", "windows"))
    return streamed(candidates, sampling.contexts, schema).withColumn(
        "context_digest", context_digest
    )


def _rank_by_prefix_doubling(
    contexts: DataFrame, sampling: _AnchorSampling
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each round's piece count and its tied anchors (``number``, ``rank``, ``ties``)."""
    piece = col("piece")
    position = col("position")
    first_byte = col("lead") + piece * sampling.piece + 1
    prefixes = contexts.select(
        "*", explode(sequence(lit(0), lit(_PIECES_PER_CORE - 1))).alias("piece")
    ).select(
        (col("number") * _PIECES_PER_CORE + piece).alias("position"),
        hash128(substring("context", first_byte, sampling.piece)).alias("digest"),
    )
    ranks = _rerank(prefixes.select("position", "digest.*"))
    offset = 1
    context_id = expr(f"position div {_PIECES_PER_CORE}").alias("number")
    while offset < _PIECES_PER_CORE:
        right_ranks = ranks.filter(position % (2 * offset) == offset).select(
            position - offset, "rank"
        )
        left_ranks = ranks.filter(position % (2 * offset) == 0).select(
            "position", "rank"
        )
        pairs = left_ranks.toDF("position", "high").join(
            right_ranks.toDF("position", "low"), "position"
        )
        ranks, offset = _rerank(pairs), 2 * offset
        yield offset, ranks.filter(position % _PIECES_PER_CORE == 0).select(
            context_id, "rank", "ties"
        )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Rank each (``high``, ``low``) group by its minimum position and drop unique pairs.

    Groups are aggregated before the shuffle and joined back with a sort-merge join whose skewed
    partitions Spark can split, so a prefix may occur at any fraction of all positions.
    """
    group_ranks = materialize_for_join(
        pairs.groupBy("high", "low")
        .agg(F.min("position").alias("rank"), F.count("*").alias("ties"))
        .filter(col("ties") > 1)
    )
    ranked = pairs.join(group_ranks.hint("merge"), ["high", "low"])
    return materialize(ranked.select("position", "rank", "ties"), "ranks")


def _find_spans_in_contexts(
    contexts: DataFrame, sampling: _AnchorSampling, contexts_per_task: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of repeats per ``context_digest`` and window ``length``."""
    level_spans = []
    for n_pieces, ranks in _rank_by_prefix_doubling(contexts, sampling):
        if level := sampling.levels.get(n_pieces):
            spans = _find_repeated_windows(contexts, ranks, level, contexts_per_task)
            level_spans.append(
                materialize(spans.withColumn("length", lit(level.length)), "windows")
            )
    return reduce(DataFrame.union, level_spans)


def _find_repeated_windows(
    contexts: DataFrame, ranks: DataFrame, level: _WindowLevel, contexts_per_task: int
) -> DataFrame:
    n_windows = col("windows")
    contexts = contexts.withColumn(
        "windows", least(n_windows, F.length("context") - level.length + 1)
    ).filter(n_windows > 0)
    margins = substring(level.margins(), 1, n_windows + (level.length - level.core - 1))
    context_margins = contexts.select(
        "number", "lead", margins.alias("margins"), "windows"
    )
    candidates = context_margins.join(ranks, "number")
    fits_in_task = col("ties") <= contexts_per_task
    if has_skew := not ranks.filter(~fits_in_task).isEmpty():
        candidates = materialize(
            candidates, "tied-contexts", compression=_COMPRESSION_CODEC
        )
    schema = "number long, start long, end long"
    spans = transform_groups(
        candidates.filter(fits_in_task).drop("ties"), ["rank"], level.repeated, schema
    )
    if has_skew:
        spans = spans.union(
            _find_repeats_across_tasks(candidates.filter(~fits_in_task), level)
        )
    unique_contexts = contexts.filter(col("copies") == 1).select(
        "number", "context_digest"
    )
    full_context_spans = contexts.filter(col("copies") > 1).select(
        "context_digest", lit(0), n_windows + (level.length - 1)
    )
    return (
        spans.join(unique_contexts, "number")
        .select("context_digest", "start", "end")
        .union(full_context_spans)
    )


def _find_repeats_across_tasks(
    skewed_contexts: DataFrame, level: _WindowLevel
) -> DataFrame:
    start = col("start")
    join_keys = ["rank", "distance", "margins"]
    windows = skewed_contexts.withColumn(
        "start", explode(sequence(lit(0), col("windows") - 1))
    )
    keyed_windows = windows.select(
        "number",
        "start",
        "rank",
        (col("lead") - start).alias("distance"),
        hash128(substring("margins", start + 1, level.length - level.core)).alias(
            "margins"
        ),
    )
    repeated_keys = materialize_for_join(
        keyed_windows.groupBy(join_keys).count().filter(col("count") > 1)
    )
    repeats_by_context = keyed_windows.join(
        repeated_keys.hint("merge"), join_keys, "left_semi"
    ).groupBy("number")
    return repeats_by_context.agg(F.min(start), F.max(start) + level.length)


def _span(length: Column, start: Column, end: Column) -> Column:
    """Encode a byte range covered by repeats of at least ``length`` as ``[length, start, end]``."""
    return array(length, start, end).cast("array<long>").alias("span")


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes | None, found: list[int] | None, span: int) -> tuple:
    if not found:
        return [], None, 0
    repeats = list(zip(found[1::3], found[2::3]))
    spans = _merge_spans(
        repeat for length, repeat in zip(found[::3], repeats) if length >= span
    )
    bounds = [0, *(offset for byte_range in spans for offset in byte_range), len(text)]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return spans, cleaned_text, sum(end - start for start, end in _merge_spans(repeats))
