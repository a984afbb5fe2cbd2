"""Locate records in very large JSON documents using a distributed prefix scan over byte chunks.

The meaning of a comma or bracket depends on the preceding text, but only through a small state:
whether a string is open, the nesting depth, and the depth of the outermost open array.

1. Each chunk computes two state transitions, for starting inside and outside a string.
2. A prefix scan over these transitions, a few numbers per chunk, gives each chunk's start state.
3. Each chunk can then find the elements of the outermost array that it fully contains. It validates
   and counts each such *run* of elements, and replaces it with a placeholder.
4. The remaining text is the envelope plus one element per chunk boundary. It is valid JSON if and
   only if the original is, and it determines which runs belong to which array.

The result is an *outline* to evaluate rules against, and the records' byte ranges, or *pages*.
The scan never reserializes records, so their source text is preserved.
"""

from __future__ import annotations

import json
import sys
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    substring,
    xxhash64,
)

from tallylake.functions.json_source import (
    members,
    parse_strict_json,
    replace_lone_surrogates,
)
from tallylake.functions.json_values import LONG_TEXT_BYTES, estimate_normalized_bytes
from tallylake.functions.text import MAX_MESSAGE_LENGTH
from tallylake.operators.tasks import computed_column, transform_groups, streamed
from tallylake.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTLINE, PLACES = "_outline", "_places"

_PLACES_TYPE = (
    "array<struct<keys: array<string>, values: int, records: int, fields: array<string>, "
    "pages: array<struct<start: int, end: int, first: int>>>>"
)
_SEGMENT_TYPE = (
    "start int, end int, text binary, values int, records int, fields array<string>"
)
_BODY_NUMBER = "_body_number"
_PLACEHOLDER, _BROKEN = b"NaN", b"!"
_QUOTE, _COMMA, _LIST = b'",['
_IS_STRUCTURAL = np.isin(np.arange(256), list(b'",[]{}'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)

# (in-string flag, nesting depth, depth inside the outermost open array or 0 if there is none)
ScanState = tuple[int, int, int]
_INITIAL_STATE: ScanState = (0, 0, 0)


@dataclass(frozen=True)
class ScanConfig:
    """Settings for scanning bodies of at least ``long_bytes`` in chunks of ``chunk_bytes``.

    Neither setting affects results. Body size includes expanded numbers, so a short body with
    large exponents can also reach the threshold.
    """

    long_bytes: int = LONG_TEXT_BYTES
    chunk_bytes: int = 4 << 20

    @property
    def applies(self) -> Column:
        is_long = octet_length("body") >= self.long_bytes
        return coalesce(
            is_long | (estimate_normalized_bytes(col("body")) >= self.long_bytes),
            lit(False),
        )

    def if_needed(self, responses_df: DataFrame) -> ScanConfig | None:
        """Return this config, or ``None`` if no ``body`` is large. Streams always need the scan."""
        return (
            self
            if responses_df.isStreaming or responses_df.filter(self.applies).count()
            else None
        )

    def outlined(self, responses_df: DataFrame, keys: Collection[str]) -> DataFrame:
        """Add ``OUTLINE`` and ``PLACES`` for each ``body``, traversing objects along ``keys``.

        The outline is a short JSON string, or null if the body is not strict JSON. Objects are
        pruned to those keys, arrays to their first element, and strings to ``MAX_MESSAGE_LENGTH``.
        Empty values stay empty and non-empty values stay non-empty. ``PLACES`` has one location per
        object or array in the outline: its path (``keys``), its counts of ``values`` and
        ``records``, and the records' ``fields``.

        A stream cannot be shuffled twice, so in streaming one task runs all the steps for a body.
        """
        chunk_size, keys = self.chunk_bytes, frozenset(keys)
        body = col("body").cast("binary")
        result_schema = f"{OUTLINE} string, {PLACES} {_PLACES_TYPE}"
        if responses_df.isStreaming:
            scan_result = computed_column(
                lambda: lambda text: _outline(
                    _scan_sequentially(text, chunk_size), keys
                ),
                result_schema,
                body,
            )
            return responses_df.withColumn(_BODY_NUMBER, scan_result).select(
                *responses_df.columns, f"{_BODY_NUMBER}.*"
            )

        def split_bodies(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (body_id, *chunk)
                for body_id, text in rows
                for chunk in _split_chunks(text, chunk_size)
            )

        def compute_start_states(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
            state = _INITIAL_STATE
            for start, transitions in rows:
                yield *key, start, state
                state = _after(state, transitions)

        def segment_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (body_id, *segment)
                for body_id, *chunk in rows
                for segment in _segment_chunk(*chunk)
            )

        bodies_df = materialize(
            responses_df.withColumn(_BODY_NUMBER, monotonically_increasing_id()),
            "bodies",
        )
        chunks_df = streamed(
            bodies_df.select(_BODY_NUMBER, body),
            split_bodies,
            f"{_BODY_NUMBER} long, start int, chunk binary",
        )
        chunks_df = materialize(
            _repartition_heavy_rows(chunks_df, _BODY_NUMBER, "start"), "chunks"
        )
        transitions = computed_column(
            lambda: _state_transitions, "array<array<int>>", col("chunk")
        )
        states_df = transform_groups(
            chunks_df.select(_BODY_NUMBER, "start", transitions.alias("effects")),
            [_BODY_NUMBER],
            compute_start_states,
            f"{_BODY_NUMBER} long, start int, state array<int>",
            order=["start"],
        )
        # Hint a shuffle join: bodies compress so well that they may look small enough to broadcast.
        chunk_states_df = chunks_df.join(
            states_df.hint("shuffle_hash"), [_BODY_NUMBER, "start"]
        )
        outlines_df = transform_groups(
            streamed(
                _repartition_heavy_rows(chunk_states_df, _BODY_NUMBER, "start"),
                segment_chunks,
                f"{_BODY_NUMBER} long, {_SEGMENT_TYPE}",
            ),
            [_BODY_NUMBER],
            lambda key, segments: [(*key, *_outline(list(segments), keys))],
            f"{_BODY_NUMBER} long, {result_schema}",
            order=["start"],
        )
        outlines_df = materialize(outlines_df, "outlines").hint("shuffle_hash")
        return bodies_df.join(outlines_df, _BODY_NUMBER).drop(_BODY_NUMBER)


def location_at(keys: Column) -> Column:
    """Return the location at the path ``keys`` in an outlined body, or null if there is none."""
    return get(F.filter(PLACES, lambda location: location["keys"] == keys), 0)


def extract_source_records(
    outlined_df: DataFrame, location: Column, transform: Callable[[str], str]
) -> DataFrame:
    """Extract the objects at ``location`` as ``record_pos``, ``field_count`` and ``record``.

    Pages are distributed across tasks, which apply ``transform`` to each record's source text.
    """

    def parse_page(page: bytes) -> list[tuple[int, str]]:
        text = f"[{page.decode(errors='replace')}]"
        objects = (
            text[start:end] for _, start, end in members(text) if text[start] == "{"
        )
        return [
            (len(parse_strict_json(record)), transform(record)) for record in objects
        ]

    passthrough_columns = [
        name for name in outlined_df.columns if name not in ("body", OUTLINE, PLACES)
    ]
    start = col("_page.start")
    end = col("_page.end")
    pages_df = (
        # Explode a single-element array to avoid copying the body for every page.
        outlined_df.withColumn("_bytes", explode(array(col("body").cast("binary"))))
        .withColumn("_page", explode(location["pages"]))
        .select(
            *passthrough_columns,
            "_page",
            substring("_bytes", start + 1, end - start).alias("_bytes"),
        )
    )
    record_type = "array<struct<field_count: int, record: string>>"
    records = posexplode(
        computed_column(lambda: parse_page, record_type, col("_bytes"))
    )
    return (
        _repartition_heavy_rows(pages_df, "_page", xxhash64("_bytes"))
        .select(*passthrough_columns, "_page", records.alias("_at", "_read"))
        .select(
            *passthrough_columns,
            (col("_page.first") + col("_at")).alias("record_pos"),
            "_read.*",
        )
    )


def _repartition_heavy_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Set the partition count so Spark does not coalesce expensive rows by compressed size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _split_chunks(text: bytes, chunk_size: int) -> Iterator[tuple[int, bytes]]:
    """Split text into one or more chunks, never between a backslash and the byte it escapes."""
    start = 0
    while start < max(len(text), 1):
        chunk = text[start : start + chunk_size]
        end = start + chunk_size + (len(chunk) - len(chunk.rstrip(b"\\"))) % 2
        yield start, text[start:end]
        start = end


def _find_structural_chars(
    chunk: bytes, in_string: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Find the commas and brackets outside strings.

    Return their offsets, their byte values, the relative depth after each, and whether the chunk
    ends inside a string.
    """
    codes = np.frombuffer(
        chunk.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL[codes])
    is_quote = codes[offsets] == _QUOTE
    offsets = offsets[~is_quote & ((np.cumsum(is_quote) + in_string) % 2 == 0)]
    depths = np.cumsum(_DEPTH_DELTA[codes[offsets]], dtype=np.int64)
    return offsets, codes[offsets], depths, int(is_quote.sum() + in_string) % 2


def _find_unclosed_list(symbols: np.ndarray, depths: np.ndarray) -> int | None:
    """Return the index of the first ``[`` that is not closed within the chunk, if any."""
    stays_open = depths == np.minimum.accumulate(depths[::-1])[::-1]
    return next(iter(np.flatnonzero(stays_open & (symbols == _LIST))), None)


def _state_transitions(chunk: bytes) -> list[list[int | None]]:
    """Compute a chunk's state transitions for starting outside and inside a string.

    Each holds the final in-string flag and the minimum, final and unclosed-array relative depths.
    """
    transitions = []
    for in_string in (0, 1):
        _, symbols, depths, ends_in_string = _find_structural_chars(chunk, in_string)
        open_index = _find_unclosed_list(symbols, depths)
        min_depth = int(depths.min(initial=0))
        end_depth = int(depths[-1:].sum())
        transitions.append(
            [
                ends_in_string,
                min_depth,
                end_depth,
                None if open_index is None else depths[open_index],
            ]
        )
    return transitions


def _after(state: ScanState, transitions: list[list[int | None]]) -> ScanState:
    in_string, depth, array_depth = state
    in_string, min_depth, end_depth, open_depth = transitions[in_string]
    if not 0 < array_depth <= depth + min_depth:
        array_depth = 0 if open_depth is None else depth + open_depth
    return in_string, depth + end_depth, array_depth


def _find_element_spans(chunk: bytes, state: ScanState) -> Iterator[tuple[int, int]]:
    """Yield spans of complete elements in the outermost arrays that cross a chunk boundary."""
    in_string, depth, array_depth = state
    offsets, symbols, depths, _ = _find_structural_chars(chunk, in_string)
    arrays, close_index = [], 0
    if array_depth > 0:
        close_index = next(
            iter(np.flatnonzero(depth + depths < array_depth)), len(offsets)
        )
        arrays.append((slice(close_index), array_depth - depth))
    if (
        close_index < len(offsets)
        and (open_index := _find_unclosed_list(symbols, depths)) is not None
    ):
        arrays.append((slice(open_index, None), depths[open_index]))
    for array_slice, level in arrays:
        commas = offsets[array_slice][
            (symbols[array_slice] == _COMMA) & (depths[array_slice] == level)
        ]
        if len(commas) > 1:
            yield int(commas[0]) + 1, int(commas[-1])


def _segment_chunk(offset: int, chunk: bytes, state: ScanState) -> Iterator[tuple]:
    """Split a chunk into segments, replacing each run with a placeholder and its counts.

    An invalid run is replaced with a marker that is itself invalid JSON.
    """
    pos = 0
    for start, end in _find_element_spans(chunk, state):
        yield offset + pos, offset + start, chunk[pos:start], None, None, None
        try:
            values = parse_strict_json(f"[{chunk[start:end].decode(errors='replace')}]")
        except ValueError:
            values = []
        yield offset + start, offset + end, (
            _PLACEHOLDER if values else _BROKEN
        ), *_summarize_values(values)
        pos = end
    yield offset + pos, offset + len(chunk), chunk[pos:], None, None, None


def _scan_sequentially(text: bytes, chunk_size: int) -> list[tuple]:
    state, segments = _INITIAL_STATE, []
    for start, chunk in _split_chunks(text, chunk_size):
        segments += _segment_chunk(start, chunk, state)
        state = _after(state, _state_transitions(chunk))
    return segments


def _summarize_values(values: list) -> tuple[int, int, list[str]]:
    """Return the value count, the object count and the distinct keys of those objects."""
    records = [value for value in values if isinstance(value, dict)]
    return (
        len(values),
        len(records),
        [replace_lone_surrogates(key) for key in set().union(*records)],
    )


def _outline(
    segments: list[tuple], keys: frozenset[str]
) -> tuple[str | None, list[tuple]]:
    # Latin-1 maps each byte to one character, so string offsets equal byte offsets.
    text = b"".join(segment[2] for segment in segments).decode("latin-1")
    offsets = [0, *accumulate(len(segment[2]) for segment in segments[:-1])]
    runs = {
        pos: segment[3:]
        for pos, segment in zip(offsets, segments)
        if segment[3] is not None
    }
    try:
        parse_strict_json(text, len(runs))
    except ValueError:
        return None, []
    locations = []

    def decode_span(start: int, end: int) -> str:
        return text[start:end].encode("latin-1").decode(errors="replace")

    def to_body_offset(pos: int) -> int:
        segment_index = bisect_right(offsets, pos) - 1
        return segments[segment_index][0] + pos - offsets[segment_index]

    def outline_array(start: int, path: list[str]) -> str:
        value_count = 0
        record_count = 0
        fields = set()
        pages = []
        first_element = ""
        for _, begin, end in members(text, start):
            first_element = first_element or (
                outline_value(begin, end, path) if text[begin] not in "[{" else "null"
            )
            summary = runs.get(begin) or _summarize_values(
                [parse_strict_json(decode_span(begin, end))]
            )
            if begin in runs or not pages or end - begin > MAX_MESSAGE_LENGTH:
                pages.append((to_body_offset(begin), None, record_count))
            pages[-1] = pages[-1][0], to_body_offset(end), pages[-1][2]
            value_count = value_count + summary[0]
            record_count = record_count + summary[1]
            fields.update(summary[2])
        locations.append((path, value_count, record_count, sorted(fields), pages))
        return f"[{first_element}]"

    def outline_object(start: int, end: int, path: list[str]) -> str:
        spans = {
            replace_lone_surrogates(
                json.loads(key.encode("latin-1").decode(errors="replace"))
            ): span
            for key, *span in members(text, start)
        }
        locations.append(
            (
                path,
                1,
                1,
                sorted(spans),
                [(to_body_offset(start), to_body_offset(end), 0)],
            )
        )
        selected = {
            key: outline_value(*spans[key], [*path, key]) for key in spans.keys() & keys
        }
        selected = selected or dict.fromkeys(list(spans)[:1], "null")
        return (
            "{"
            + ",".join(f"{json.dumps(key)}:{value}" for key, value in selected.items())
            + "}"
        )

    def outline_value(start: int, end: int, path: list[str]) -> str:
        if text[start] == "[":
            return outline_array(start, path)
        if text[start] == "{":
            return outline_object(start, end, path)
        scalar = decode_span(start, end)
        return (
            json.dumps(json.loads(scalar)[:MAX_MESSAGE_LENGTH])
            if text[start] == '"'
            else scalar
        )

    return (
        outline_value(len(text) - len(text.lstrip()), len(text.rstrip()), []),
        locations,
    )
