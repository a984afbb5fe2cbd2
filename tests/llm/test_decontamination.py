from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallylake.llm.decontamination import drop_contaminated, find_contamination
from tallylake.llm.queries import benchmark_contamination
from tallylake.session import create_local_dataframe
from tests.llm.corpus import documents, sort_rows, edge_case_rows, prose
from tests.support.rows import collect_sorted_tuples


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.update(item_ids - {None})
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions)


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize("filter_bits", [64, 1 << 26])
def test_finds_all_shared_ngrams_regardless_of_filter_saturation(spark, filter_bits):
    question = prose(1, 30).split()
    rng = random.Random(1)
    binary_texts = [
        " ".join(rng.choices("ab", k=size)) for size in (7, 12, 14, 200, 300)
    ]
    items = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (2, "Short_one!"),
        (3, None),
        (4, "?"),
    ]
    items += [
        (None, prose(2, 12)),
        (10, prose(902, 15)),
        (11, "la " * 12),
        *enumerate(binary_texts[:3], 20),
    ]
    texts = [
        *(
            f"{prose(n, n)} {', '.join(question[n : n + size])}."
            for n in range(9)
            for size in (9, 10)
        ),
        *[
            "a SHORT one",
            "short, not one",
            prose(2, 12),
            "la " * 500,
            *binary_texts[3:],
        ],
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    contamination_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), filter_bits=filter_bits
    )
    assert collect_sorted_tuples(contamination_df) == sort_rows(
        brute_force(rows, items)
    )


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, prose(5, 40)), *edge_case_rows()]
    docs = documents(spark, [(1, prose(1, 40)), (None, prose(1, 20)), *clean_rows])
    decontaminated_df = drop_contaminated(docs, benchmark(spark, [(7, prose(1, 12))]))
    assert collect_sorted_tuples(decontaminated_df) == collect_sorted_tuples(
        documents(spark, clean_rows)
    )


def test_empty_tables(spark):
    assert (
        collect_sorted_tuples(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "a b")]))
        )
        == []
    )
    contamination_df = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert collect_sorted_tuples(contamination_df) == [(1, 2, [], [], False)]


def test_export_contamination_matches_brute_force(spark, export_folder):
    folder = export_folder("sf0.01")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
    )
    items = collect_sorted_tuples(spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert collect_sorted_tuples(benchmark_contamination(spark, folder)) == [
        (
            doc_id,
            word_count,
            len(matched_positions),
            len(matched_item_ids),
            hashlib.sha256(
                ",".join(sorted(map(str, matched_item_ids))).encode()
            ).hexdigest(),
            is_contaminated,
        )
        for doc_id, word_count, matched_positions, matched_item_ids, is_contaminated in brute_force(
            rows, items
        )
    ]
