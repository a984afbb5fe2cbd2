from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm.packing import WeightedRoundRobin, assemble_sequences, pack_documents
from tallylake.llm.queries import PACKING_TOKENIZER, packed_pieces
from tallylake.llm.tokenizing import make_batch_encoder, tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support.rows import collect_sorted_tuples

TOKENIZER_FILE = tokenizer_path(PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODE = make_batch_encoder(Path(TOKENIZER_FILE).read_text(encoding="utf-8"), "I")


def encode_document(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def run_packing(spark, rows, **options):
    return pack_documents(documents(spark, rows), TOKENIZER_FILE, end_id=2, **options)


def assert_gapless(placements, sequence_length):
    """Assert that (sequence, offset, length) pieces are contiguous and fill all but the last sequence."""
    position = 0
    for sequence_id, offset, size in sorted(placements):
        assert (sequence_id, offset) == divmod(
            position, sequence_length
        ) and 0 < size <= sequence_length - offset
        position += size


def test_every_token_is_in_exactly_one_piece(spark):
    rows = [(n, prose(n, 20 * n), f"s{n % 4}") for n in range(40)] + edge_case_rows()
    pieces = run_packing(spark, rows, length=256, max_queues=3).collect()
    assert_gapless(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 256
    )
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded_docs = [(row[0], encode_document(row[1])) for row in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )


def test_sequences_match_target_shares_until_source_is_exhausted(spark):
    rows = [(n, prose(n, 100), "abc"[n % 3]) for n in range(90)]
    pieces = run_packing(spark, rows, length=100, shares={"a": 0.505, "b": 0.33})
    mixture = defaultdict(Counter)
    for sequence_id, source, length in collect_sorted_tuples(
        pieces, "sequence_id", "source", "length"
    ):
        mixture[sequence_id][source] += length
    last_full_mixture_id = (
        max(
            sequence_id
            for sequence_id, token_counts in mixture.items()
            if token_counts["a"]
        )
        - 1
    )
    cumulative_tokens = Counter()
    for sequence_id in range(last_full_mixture_id):
        cumulative_tokens += mixture[sequence_id]
        for source, share in {"a": 50.5, "b": 33, "c": 16.5}.items():
            assert abs(mixture[sequence_id][source] - share) <= 3
            assert abs(cumulative_tokens[source] - share * (sequence_id + 1)) <= 3
    assert abs(mixture[last_full_mixture_id + 5]["b"] - 66.7) <= 3


def test_tiny_share_accumulates_instead_of_rounding_up(spark):
    rows = [(n, prose(n, 1000), "large") for n in range(40)] + [
        (40, prose(40, 100), "tiny")
    ]
    pieces = run_packing(spark, rows, length=1024, shares={"tiny": 0.0005}).collect()
    assert_gapless(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 1024
    )
    tiny_source_pieces = [piece for piece in pieces if piece.source == "tiny"]
    for num_sequences in (10, 20, 40):
        emitted_tokens = sum(
            piece.length
            for piece in tiny_source_pieces
            if piece.sequence_id < num_sequences
        )
        assert abs(emitted_tokens - 0.0005 * 1024 * num_sequences) <= 4


def test_sources_in_shared_queue_are_interleaved_evenly(spark):
    text = prose(1, 10)
    sources = ["a", "b", "c", None]
    rows = [(n, text, sources[n % 4]) for n in range(400)]
    pieces = run_packing(spark, rows, length=256, max_queues=1).filter(
        "source is distinct from 'a'"
    )
    emitted_tokens = dict.fromkeys(sources[1:], 0)
    for _, _, source, length in collect_sorted_tuples(
        pieces, "sequence_id", "offset", "source", "length"
    ):
        emitted_tokens[source] += length
        assert max(emitted_tokens.values()) - min(emitted_tokens.values()) <= len(
            encode_document(text)
        )


@given(
    st.lists(
        st.tuples(st.integers(0, 3000), st.integers(0, 18)), min_size=1, max_size=6
    )
)
@settings(deadline=None)
def test_schedule_with_tiny_shares_has_no_gaps_or_overlaps(queues):
    schedule = WeightedRoundRobin(
        [size for size, _ in queues], [0.1**power for _, power in queues], 1024
    )
    positions = [
        position + n
        for queue, (size, _) in enumerate(queues)
        for start in range(0, size, 97)
        for _, count, position in schedule.turns(queue, start, min(97, size - start))
        for n in range(count)
    ]
    assert sorted(positions) == list(range(sum(size for size, _ in queues)))


def test_layout_is_independent_of_input_partitioning(spark):
    docs = documents(spark, [(n, prose(n, 60), f"s{n % 3}") for n in range(50)])
    baseline_pieces, repartitioned_pieces = (
        pack_documents(df, TOKENIZER_FILE, end_id=2, length=64)
        for df in (docs, docs.repartition(7))
    )
    assert collect_sorted_tuples(baseline_pieces) == collect_sorted_tuples(
        repartitioned_pieces
    )


def test_pieces_are_assembled_in_order(spark):
    text = prose(1, 200)
    sequences = collect_sorted_tuples(
        assemble_sequences(run_packing(spark, [(7, text)], length=128))
    )
    assert np.frombuffer(
        b"".join(row[1] for row in sequences), "<u4"
    ).tolist() == encode_document(text)
    assert all(row[2:] == ([0], [7]) for row in sequences)


def test_empty_input_returns_no_pieces(spark):
    assert collect_sorted_tuples(run_packing(spark, [])) == []


def test_packed_export_matches_tokenizer_output(spark, export_folder):
    folder = export_folder("sf0.001")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
    )
    token_ids_by_doc = {
        doc_id: np.array(encode_document(text), "<u4") for doc_id, text in rows
    }
    pieces = collect_sorted_tuples(packed_pieces(spark, folder))
    assert_gapless([(piece[5], piece[6], piece[2]) for piece in pieces], 4096)
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids_by_doc.values()))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(token_ids_by_doc[doc_id][start : start + length])


@given(
    st.lists(
        st.tuples(st.integers(0, 3000), st.floats(0.004, 1)), min_size=1, max_size=6
    )
)
@settings(deadline=None)
def test_schedule_has_no_gaps_or_overlaps(queues):
    sizes, shares = zip(*queues)
    schedule = WeightedRoundRobin(sizes, shares, 64)
    positions = [
        position + n
        for queue, size in enumerate(sizes)
        for start in range(0, size, 97)
        for _, count, position in schedule.turns(queue, start, min(97, size - start))
        for n in range(count)
    ]
    assert sorted(positions) == list(range(sum(sizes)))


@given(
    st.lists(st.text("aBéÉßÿ.,!'s \n\x0b ́Σ9字", max_size=8) | st.just("<|endoftext|>"))
)
@settings(deadline=None, max_examples=500)
def test_word_cache_encoding_matches_tokenizer_output(parts):
    text = "".join(parts)
    assert (
        np.frombuffer(ENCODE(pa.array(["", text]))[1].as_py(), "<u4").tolist()
        == encode_document(text)[:-1]
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\nand a line"
    encode = make_batch_encoder(Path(tokenizer_file).read_text(encoding="utf-8"), "I")
    expected = (
        Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids
    )
    assert (
        np.frombuffer(encode(pa.array([text]))[0].as_py(), "<u4").tolist() == expected
    )


def test_rejects_shares_summing_above_one(spark):
    with pytest.raises(ValueError, match="shares"):
        run_packing(spark, [], shares={"a": 0.7, "b": 0.7})


def test_tracks_deficit_per_source_with_many_sources(spark):
    docs = documents(spark, [(n, prose(n, 200), f"source {n}") for n in range(100)])
    pieces = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), end_id=2)
    piece_rows = collect_sorted_tuples(
        pieces, "sequence_id", "start", "length", "doc_tokens"
    )
    total_tokens = sum(length for _, _, length, _ in piece_rows)
    assert total_tokens > 8 * 4096
    # Each source's progress through its only document matches the stream's, within about one sequence.
    for sequence_id, start, length, doc_tokens in piece_rows:
        assert (
            length <= 4096 * doc_tokens / total_tokens + 1
            and abs(start / doc_tokens * total_tokens / 4096 - sequence_id) < 2
        )
