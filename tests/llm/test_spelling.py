from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallylake.llm.spelling import (
    group_spellings,
    normalize_spellings,
    rotations,
    extract_word_occurrences,
)
from tallylake.session import create_local_dataframe
from tests.llm.corpus import documents, sort_rows, edge_case_rows
from tests.support.rows import collect_sorted_tuples, values


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) - len(shorter) > 1:
        return False
    edit_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[edit_index + (len(shorter) == len(longer)) :]
        == longer[edit_index + 1 :]
    )


def brute_force(words, min_length=5, min_count=3):
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = best if counts.get(best, 0) >= 2 * counts[word] else None

    def find_root(word):
        return word if parents[word] is None else find_root(parents[word])

    return sorted(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    )


def run_spelling_grouping(spark, words, **options):
    words_df = create_local_dataframe(spark, [(word,) for word in words], "word string")
    conflicting_columns_df = words_df.withColumns(
        {name: lit("other") for name in ("n", "number", "root")}
    )
    return collect_sorted_tuples(group_spellings(conflicting_columns_df, **options))


def test_variants_resolve_to_most_frequent_spelling_with_lexicographic_tiebreak(spark):
    counts = {"letter": 24, "latter": 24, "leter": 12, "lettr": 6, "lutter": 3}
    counts |= {"leterr": 6, "leterz": 3, "xeterr": 3, "rarely": 2, "lete": 99, None: 9}
    assert run_spelling_grouping(spark, Counter(counts).elements()) == [
        ("latter", None, "latter", 24, 2, None),
        ("leter", "letter", "letter", 12, 4, 24),
        ("leterr", "leter", "letter", 6, 3, 12),
        ("leterz", "leter", "letter", 3, 2, 12),
        ("letter", None, "letter", 24, 4, None),
        ("lettr", "letter", "letter", 6, 2, 24),
        ("lutter", "latter", "latter", 3, 2, 24),
        ("xeterr", "leterr", "letter", 3, 1, 6),
    ]


def test_dense_vocabulary_matches_brute_force(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("aaab$é𝔷", k=rng.randint(0, 6))) for _ in range(4000)]
    assert run_spelling_grouping(
        spark, words, min_length=0, min_count=1
    ) == brute_force(words, 0, 1)


def test_long_variant_chain_resolves_to_root(spark):
    words = [word for n in range(12) for word in ["start" + "x" * n] * (3 << n)]
    assert {row[2] for row in run_spelling_grouping(spark, words)} == {
        "start" + "x" * 11
    }


def test_very_long_words_match_brute_force_with_linear_index_size(spark):
    word = "".join(random.Random(2).choices("ab", k=20_000))
    variants = [
        word[:i] + replacement + word[i + 1 :]
        for i in (0, 63, 64, 19_999)
        for replacement in ("", "c")
    ]
    words = [word] * 6 + variants * 3
    assert run_spelling_grouping(spark, words) == brute_force(words)
    assert max(len(prefix) for prefix, _, _ in rotations(word)) < 200


def test_lowercases_only_ascii_and_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [(1, "Ärger ÜBER x×y, don't 42 字Word"), (2, None), (None, "Id")]
    )
    assert collect_sorted_tuples(extract_word_occurrences(docs_df)) == [
        (None, "id"),
        *((1, word) for word in ("don", "t", "word", "x×y", "Ärger", "Über")),
    ]
    occurrences_df = extract_word_occurrences(documents(spark, edge_case_rows()))
    assert collect_sorted_tuples(group_spellings(occurrences_df)) == brute_force(
        values(occurrences_df, "word")
    )


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    assert (
        collect_sorted_tuples(
            group_spellings(extract_word_occurrences(documents(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError):
        run_spelling_grouping(spark, [], dominance=1)


def test_normalization_replaces_only_variants_and_preserves_case(spark):
    # The misspellings are intentional test data.
    rows = [
        (1, "letter " * 12),
        (2, "Leter, LETER;\nleter leters"),
        *[(None, "leter")] * 2,
    ]
    spellings_df = group_spellings(extract_word_occurrences(documents(spark, rows)))
    docs_df = documents(spark, rows + edge_case_rows())
    normalized_df = normalize_spellings(docs_df, spellings_df)
    assert normalized_df.columns == docs_df.columns
    assert collect_sorted_tuples(normalized_df, "doc_id", "text") == sort_rows(
        [
            rows[0],
            (2, "Letter, LETTER;\nletter leters"),
            *[(None, "letter")] * 2,
            *edge_case_rows(),
        ]
    )
    assert (
        collect_sorted_tuples(normalize_spellings(documents(spark, []), spellings_df))
        == []
    )


def test_word_with_multiple_roots_uses_lexicographically_smallest(spark):
    pairs = [
        ("colr", "colour"),
        ("colr", "color"),
        ("colr", None),
        ("hue", None),
        (None, "x"),
    ]
    spellings_df = create_local_dataframe(spark, pairs, "word string, root string")
    assert values(
        normalize_spellings(documents(spark, [(1, "colr hue")]), spellings_df), "text"
    ) == ["color hue"]
