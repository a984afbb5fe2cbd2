from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from tallylake.llm import near_duplicates
from tallylake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    fast_sketch,
    cluster_near_duplicates,
)
from tallylake.llm.queries import near_duplicate_components
from tallylake.llm.shingles import mix64
from tallylake.session import changed_settings, materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    prose,
)
from tests.support.rows import collect_sorted_tuples
from tests.support.shuffles import count_shuffled_rows

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def brute_force(rows):
    def extract_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        return {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, 1))} - {()}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        overlap = len(left_shingles & right_shingles)
        is_similar = overlap and 100 * overlap >= 85 * (
            len(left_shingles) + len(right_shingles) - overlap
        )
        if is_similar and None not in (left_id, right_id):
            min_label, max_label = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sort_rows(
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def make_near_duplicate_rows():
    original = prose(1, 200)
    passage = prose(2, 100)
    edit_chain = [prose(3, 150)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    unique_words = [f"w{n}" for n in range(22)]
    texts = [
        *(replace_random_words(original, n, n % 7) for n in range(60)),
        *(f"{passage} {prose(n, 4 + n % 12)}" for n in range(100, 140)),
        *reversed(edit_chain),
        *(" ".join(unique_words[:size]) for size in (22, 19)),
        *(" ".join(unique_words[::-1][:size]) for size in (22, 18)),
        *["Two Words", "two\x0bwords", "É one", "é one", "single"],
    ]
    return list(enumerate(texts)) + edge_case_rows() + [(9100, prose(903, 90))]


@pytest.mark.parametrize("block_shingles", [400_000, 900])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rows = make_near_duplicate_rows()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), STRICT_SIMILARITY, block_shingles=block_shingles
    )
    assert collect_sorted_tuples(clusters_df) == brute_force(rows)


def test_saturated_filters_do_not_change_clusters(spark):
    rows = make_near_duplicate_rows()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), STRICT_SIMILARITY, filter_bits=64
    )
    assert collect_sorted_tuples(clusters_df) == brute_force(rows)


@pytest.fixture
def steps(spark, monkeypatch):
    """Capture materialized DataFrames by label, with automatic broadcast joins disabled."""
    dfs_by_label = {}

    def record_and_materialize(rows, label):
        dfs_by_label[label] = rows
        return materialize(rows, label)

    monkeypatch.setattr(near_duplicates, "materialize", record_and_materialize)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield dfs_by_label


def test_unmatched_texts_and_singleton_buckets_are_filtered_before_joins(spark, steps):
    rows = [
        *((n, prose(n, 200)) for n in range(100)),
        (100, replace_random_words(prose(0, 200), 1, 1)),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows), STRICT_SIMILARITY)
    assert collect_sorted_tuples(
        clusters_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(100, 0)]
    assert count_shuffled_rows(steps["candidate-texts"], "text") == 2
    assert (
        0
        < count_shuffled_rows(steps["members"], "bucket")
        <= 3 * STRICT_SIMILARITY.bands
    )


def test_small_group_texts_are_shuffled_once_and_skip_large_group_steps(spark, steps):
    paired_texts = [
        f"{prose(n, 60)} {suffix}" for n in range(100) for suffix in ("one", "two")
    ]
    large_group_texts = [f"{prose(100, 200)} end{n}" for n in range(6)]
    rows = list(enumerate(paired_texts + large_group_texts))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), STRICT_SIMILARITY, block_shingles=900
    )
    assert collect_sorted_tuples(clusters_df) == brute_force(rows)
    assert (
        len(paired_texts)
        <= count_shuffled_rows(steps["links"], "text")
        < 2 * len(paired_texts)
    )
    assert (
        0 < count_shuffled_rows(steps["large-groups"], "text") <= len(large_group_texts)
    )


def test_export_clusters_match_brute_force(spark, export_folder):
    folder = export_folder("sf0.001")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        near_duplicate_components(spark, folder)
    ) == brute_force(rows)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = prose(1, 300)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 2)),
        (2, replace_random_words(text, 1, 2)),
        (4, ""),
        (5, ""),
        (None, text),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_tuples(cluster_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("size", [1, 10, 5000])
def test_sketches_fill_every_bin_and_estimate_similarity(size):
    elements = mix64(np.arange(1, 4 * size + 1, dtype=np.uint64))
    left_sketch = fast_sketch(elements[: 3 * size], 512)
    right_sketch = fast_sketch(elements[size:], 512)
    assert left_sketch.max() < 2**63 and len(set(left_sketch)) == 512
    assert (left_sketch == right_sketch).mean() == pytest.approx(0.5, abs=0.08)
