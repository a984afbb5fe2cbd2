from __future__ import annotations

import math

import numpy as np
import pytest

from tallylake.llm.neighbours import (
    CollisionIndexConfig,
    _Shard,
    find_nearest_neighbours,
)
from tallylake.llm.queries import embedding_neighbours
from tallylake.session import create_local_dataframe
from tests.support.rows import collect_sorted_tuples


def embeddings(spark, rows):
    padded_rows = [(*row, "other", "other") for row in rows]
    return create_local_dataframe(
        spark,
        padded_rows,
        "vec_id long, embedding array<double>, shard string, score string",
    )


def recall(rows, results, query_ids, k=5):
    """Return recall@k against the true neighbours, asserting that every score is exact."""
    ids, vectors = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = dict(
            zip(ids.tolist(), unit_vectors @ unit_vectors[ids == query_id][0])
        )
        del similarities[query_id]
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, k + 1))
        assert [row[3] for row in neighbours] == pytest.approx(
            [similarities[row[2]] for row in neighbours], abs=1e-12
        )
        hits += len(
            {row[2] for row in neighbours}
            & set(sorted(similarities, key=similarities.get)[-k:])
        )
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("layout", [{}, {"shard_rows": 700, "block_rows": 16}])
def test_recall_on_unclustered_vectors(spark, layout):
    rows = list(
        enumerate(np.random.default_rng(1).standard_normal((4000, 48)).tolist())
    )
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows[::80]), **layout
    )
    assert (
        recall(rows, collect_sorted_tuples(neighbours_df), range(0, 4000, 80)) >= 0.95
    )


def test_recall_on_export(spark, export_folder):
    folder = export_folder("sf0.1")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding"
    )
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    assert (
        recall(
            rows, collect_sorted_tuples(embedding_neighbours(spark, folder)), query_ids
        )
        >= 0.95
    )


@pytest.mark.parametrize("size", [1000, 8000])
def test_search_on_clustered_data_visits_few_entries_and_verifies_few_vectors(size):
    rng = np.random.default_rng(2)
    config = CollisionIndexConfig()
    centres = np.repeat(rng.standard_normal((size // 10, 48)), 10, axis=0)
    vectors = centres + 0.1 * rng.standard_normal((size, 48))
    shard = _Shard(np.arange(size), vectors, config)
    query_ids = range(0, 500, 10)
    for query_id in query_ids:
        assert set(shard.search(query_id, vectors[query_id], 5)[0] // 10) == {
            query_id // 10
        }
    assert shard.visited < 0.25 * len(query_ids) * config.projections * size
    assert shard.verified <= 10 * len(query_ids)


def test_breaks_ties_by_smallest_id_across_shards(spark):
    rows = [(n, [0.3, 0.7, 0.1]) for n in range(40)]
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows[2:3]), 3, shard_rows=8
    )
    assert collect_sorted_tuples(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    results = collect_sorted_tuples(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
        )
    )
    assert results == [(1, 1, 2, pytest.approx(math.sqrt(0.5))), (1, 2, 3, -1.0)]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        collect_sorted_tuples(
            find_nearest_neighbours(embeddings(spark, []), embeddings(spark, []))
        )
        == []
    )


@pytest.mark.parametrize("size", [1, 7, 128, 129, 1001])
def test_window_covers_in_range_vectors_and_overreads_less_than_one_page_per_side(size):
    rng = np.random.default_rng(size)
    config = CollisionIndexConfig(projections=20)
    vectors = rng.standard_normal((size, 6))
    centres = rng.standard_normal(20)
    shard = _Shard(np.arange(size), vectors, config)
    projected = (
        shard.directions @ (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
    )
    for radius in (0.01, 0.5, 100):
        in_range = abs(projected - centres[:, None]) <= config.window * radius
        window_mask = np.unpackbits(
            shard.windows(centres, radius), axis=1, count=size
        ).astype(bool)
        assert window_mask[in_range].all()
        assert (window_mask & ~in_range).sum(axis=1).max() <= 2 * (shard.page_rows - 1)


def test_min_similarity_limits_window_growth_when_no_vector_is_close():
    vectors = np.random.default_rng(3).standard_normal((2001, 48))
    config = CollisionIndexConfig()
    shard = _Shard(np.arange(2000), vectors[:2000], config)
    assert len(shard.search(2000, vectors[2000], 5, floor=0.98)[0]) == 0
    assert shard.verified == 0 and shard.visited < 0.3 * config.projections * 2000


def test_full_recall_when_cells_are_smaller_than_k(spark):
    rng = np.random.default_rng(4)
    rows = list(enumerate(rng.standard_normal((60, 3)).tolist()))
    other_dimension_rows = [
        (100 + n, vector) for n, vector in enumerate(np.eye(7).tolist())
    ]
    embeddings_df = embeddings(spark, rows + other_dimension_rows)
    results = collect_sorted_tuples(
        find_nearest_neighbours(
            embeddings_df,
            embeddings_df,
            5,
            CollisionIndexConfig(margin=6),
            shard_rows=3,
        )
    )
    assert recall(rows, results, range(60)) == 1
    assert [row[2] for row in results if row[0] == 102] == [100, 101, 103, 104, 105]


def test_handles_skew_from_duplicate_vectors(spark):
    distinct_vectors = np.random.default_rng(5).standard_normal((900, 16)).tolist()
    rows = [(n, distinct_vectors[n if n % 3 else 0]) for n in range(900)]
    embeddings_df = embeddings(spark, rows)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 3 = 0"), shard_rows=200
    )
    assert collect_sorted_tuples(neighbours_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id in range(0, 900, 3)
        for rank, vec_id in enumerate(
            [n for n in range(0, 18, 3) if n != query_id][:5], 1
        )
    ]
