from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallylake.llm.queries import COUNTING_VOCABULARY, unigram_token_counts
from tallylake.llm.token_counts import UnigramVocabulary, count_tokens
from tallylake.llm.tokenizing import tokenizer_path
from tests.llm.corpus import documents, sort_rows, edge_case_rows
from tests.support.rows import collect_sorted_tuples


def make_reference_token_counter(vocabulary: UnigramVocabulary):
    """Return a function that counts tokens by encoding text with the ``tokenizers`` library."""
    min_score = min(score for _, score in vocabulary.pieces)
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, min_score) for piece in special_tokens), *vocabulary.pieces]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return lambda text: len(tokenizer.encode(text or "").ids)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_path(COUNTING_VOCABULARY))


# Use integer scores to produce frequent ties between segmentations.
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.booleans(),
    st.lists(st.text("aabb é▁字\n", max_size=14), min_size=5),
)
@settings(deadline=None, max_examples=300)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    vocabulary = UnigramVocabulary(
        tuple((p, float(s)) for p, s in scores.items()), byte_fallback
    )
    counter = vocabulary.counter()
    reference_counter = make_reference_token_counter(vocabulary)
    assert [counter(text.encode()) for text in texts] == [
        reference_counter(text) for text in texts
    ]


def test_counts_tokens_in_edge_case_rows(spark, vocabulary):
    rows = [*edge_case_rows(), (1, "x" * 50_000)]
    reference_counter = make_reference_token_counter(vocabulary)
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == sort_rows(
        (doc_id, reference_counter(text)) for doc_id, text in rows
    )
    assert collect_sorted_tuples(count_tokens(documents(spark, []), vocabulary)) == []


def test_token_count_query_matches_reference_on_export(
    spark, export_folder, vocabulary
):
    data_dir = export_folder("sf0.001")
    reference_counter = make_reference_token_counter(vocabulary)
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    actual = collect_sorted_tuples(
        unigram_token_counts(spark, data_dir), "doc_id", "n_tokens"
    )
    assert actual == [(doc_id, reference_counter(text)) for doc_id, text in rows]
