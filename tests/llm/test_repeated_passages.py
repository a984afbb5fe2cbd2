from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tallylake.llm.queries import repeated_passage_removal
from tallylake.llm.repeated_passages import (
    WordGraph,
    cut_repeated_passages,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    prose,
)
from tests.support.rows import collect_sorted_tuples


def brute_force(rows, k):
    tokenized_docs = [
        (doc_id, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in rows
    ]
    ngram_counts = Counter(
        words[n : n + k]
        for _, words in tokenized_docs
        for n in range(len(words) - k + 1)
    )
    for doc_id, words in tokenized_docs:
        removal_mask = bytearray(len(words))
        for n in range(len(words) - k + 1):
            if ngram_counts[words[n : n + k]] > 1:
                removal_mask[n : n + k] = b"\1" * k
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        cleaned_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        yield doc_id, len(words), sum(removal_mask), spans, cleaned_text


def run_passage_removal(spark, rows, graph):
    results = remove_repeated_passages(documents(spark, rows), graph).collect()
    return sort_rows(
        (*row[:3], [tuple(span) for span in row.spans], row.kept) for row in results
    )


def test_removes_long_repeats_at_exact_word_boundaries(spark):
    passage = prose(1, 200).split()
    original = prose(2, 900)
    texts = [
        *(
            " ".join([prose(n, n), *passage[n : 150 - n], prose(n + 50, 30)])
            for n in range(10, 25)
        ),
        *(replace_random_words(original, n, 8) for n in range(4)),
        *(
            f"{marker}\t{prose(4, 35)}\r\n{marker}".replace(" ", separator)
            for marker, separator in ("X ", "Y\f")
        ),
        *(f"{marker} {prose(5, 34)} {marker}" for marker in "xy"),
        *[prose(6, 40), prose(6, 40).upper(), prose(6, 40).replace(" ", " ", 20)],
        *[
            f"{prose(3, 100)} and again {prose(3, 100)}",
            "z " * 36,
            "y " * 35,
            "a b " * 20_000,
        ],
        *["short copy"] * 2,
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    assert run_passage_removal(spark, rows, WordGraph()) == sort_rows(
        brute_force(rows, 35)
    )


@pytest.mark.parametrize(
    "graph", [WordGraph(12), WordGraph(12, edge_bits=10), WordGraph(1)]
)
def test_dense_graph_matches_brute_force_despite_edge_hash_collisions(spark, graph):
    rng = random.Random(7)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(40)]
    rows.append((40, "once a b"))
    assert run_passage_removal(spark, rows, graph) == list(
        brute_force(rows, graph.window_words)
    )


def test_paths_are_compacted_up_to_branch_points(spark):
    article = [f"w{n}" for n in range(5000)]
    rows = [
        (1, article),
        (2, ["new", *article]),
        (3, article[1000:1100]),
        (4, article[:20]),
    ]
    docs = documents(spark, [(n, " ".join(words)) for n, words in rows])
    occurrences_by_passage = defaultdict(list)
    for passage, *occurrence in collect_sorted_tuples(find_repeated_passages(docs)):
        occurrences_by_passage[passage].append(tuple(occurrence))
    assert sorted(occurrences_by_passage.values()) == [
        [(1, 0, 1034), (2, 1, 1035)],
        [(1, 1000, 1100), (2, 1001, 1101), (3, 0, 100)],
        [(1, 1066, 5000), (2, 1067, 5001)],
    ]


def test_cutting_passages_preserves_whitespace_and_other_columns(spark):
    shared_passage = prose(1, 40)
    rows = [
        (1, f" Title\n\n{shared_passage}\nEnd  of\tone\n"),
        (2, f"{shared_passage} é\n{shared_passage}"),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    cleaned_df = cut_repeated_passages(docs)
    results = collect_sorted_tuples(cleaned_df, "doc_id", "text", "result")
    assert cleaned_df.columns == docs.columns and {row[2] for row in results} == {
        "other"
    }
    assert {
        (1, " Title\n\nEnd  of\tone\n"),
        (2, "é\n"),
        (9000, None),
        (9002, " \n\t"),
    } < {row[:2] for row in results}
    normalized_rows = sort_rows(
        (doc_id, " ".join((text or "").split())) for doc_id, text, _ in results
    )
    assert normalized_rows == sort_rows(
        (row[0], row[-1]) for row in brute_force(rows, 35)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_passage_removal(spark, [], WordGraph()) == []
    assert collect_sorted_tuples(cut_repeated_passages(documents(spark, []))) == []


def test_export_passage_removal_matches_brute_force(spark, export_folder):
    folder = export_folder("sf0.01")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(repeated_passage_removal(spark, folder)) == [
        (
            doc_id,
            word_count,
            removed_count,
            hashlib.sha256(cleaned_text.encode()).hexdigest(),
            removed_count > 0,
        )
        for doc_id, word_count, removed_count, _, cleaned_text in brute_force(rows, 35)
    ]
