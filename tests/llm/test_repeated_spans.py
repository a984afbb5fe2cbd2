from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from tallylake.llm.queries import repeated_span_removal
from tallylake.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    prose,
)
from tests.support.rows import collect_sorted_tuples


def brute_force(rows, span_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + span_bytes]
        for _, text in texts
        for i in range(len(text) - span_bytes + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - span_bytes + 1):
            if counts[text[i : i + span_bytes]] > 1:
                mask[i : i + span_bytes] = b"\1" * span_bytes
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


def run_span_removal(spark, rows, span_bytes, **options):
    result_rows = remove_repeated_spans(
        documents(spark, rows), span_bytes, **options
    ).collect()
    return sort_rows(
        (*row[:2], [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result_rows
    )


def test_removes_long_repeated_spans_at_exact_byte_offsets(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=1000))
    original = prose(2, 900)
    texts = [
        *(
            f"{prose(n, n)}<{n}{passage[n : 900 - n]}{n}>{prose(n + 50, 30)}"
            for n in range(10, 25)
        ),
        *(replace_random_words(original, n, 8) for n in range(4)),
        *(f"{delimiter}{passage[::-1][:400]}{delimiter}" for delimiter in "XY"),
        *(f"{delimiter}{passage.upper()[:399]}{delimiter}" for delimiter in "xy"),
        *[
            f"{prose(3, 100)} and again {prose(3, 100)}",
            "z" * 401,
            "y" * 400,
            "ab" * 150_000,
        ],
        *["short copy"] * 2,
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    assert run_span_removal(spark, rows, 400) == sort_rows(brute_force(rows, 400))


@pytest.mark.parametrize(("span", "per_task"), [(17, 50_000), (16, 2)])
def test_dense_repeats_match_brute_force_within_and_across_tasks(spark, span, per_task):
    rng = random.Random(span)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 300)))) for n in range(60)]
    assert run_span_removal(spark, rows, span, contexts_per_task=per_task) == list(
        brute_force(rows, span)
    )


@pytest.mark.parametrize(("shortest", "per_task"), [(12, 10_000), (15, 20)])
def test_repeats_below_removal_threshold_are_counted_and_retained(
    spark, shortest, per_task
):
    rng = random.Random(shortest)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 150)))) for n in range(60)]
    rows += [(n, "a copy too short"[:shortest]) for n in (60, 61)]
    result_df = remove_repeated_spans(
        documents(spark, rows), 16, report_bytes=shortest, contexts_per_task=per_task
    )
    reference_pairs = zip(brute_force(rows, 16), brute_force(rows, shortest))
    assert collect_sorted_tuples(result_df, "doc_id", "kept", "n_repeated") == [
        (doc_id, kept, size - len(report_row[-1]))
        for (doc_id, size, _, kept), report_row in reference_pairs
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_span_removal(spark, [], 400) == []


def test_span_removal_query_matches_brute_force_on_export(spark, export_folder):
    data_dir = export_folder("sf0.001")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    repeated_byte_counts = [
        size - len(kept) for _, size, _, kept in brute_force(rows, 250)
    ]
    assert collect_sorted_tuples(repeated_span_removal(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
            n,
            n > 0,
        )
        for (doc_id, size, spans, kept), n in zip(
            brute_force(rows, 400), repeated_byte_counts
        )
    ]
