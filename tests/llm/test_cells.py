from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm.cells import KMeansPartitioner


def routes(partitioner, vectors, min_similarities):
    """Return each vector's assigned cell and the additional cells it probes."""
    embeddings = pa.array(vectors)
    assigned_cells = partitioner.homes(embeddings)
    queries = pa.StructArray.from_arrays(
        [embeddings, assigned_cells, pa.array(min_similarities)], ["v", "h", "f"]
    )
    return assigned_cells.to_numpy(), partitioner.reached(queries).to_pylist()


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimension", [1, 2, 3, 8, 64])
@pytest.mark.parametrize("on_a_grid", [False, True])
def test_routing_covers_all_vectors_meeting_min_similarity(dimension, on_a_grid):
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_normal((400, dimension))
    if on_a_grid:
        vectors = np.sign(vectors)
    similarities = cosine_similarity_matrix(vectors)
    min_similarities = np.sort(similarities)[
        np.arange(400), -rng.choice([1, 2, 6, 50, 400], 400)
    ]
    assigned_cells, probed_cells = routes(
        KMeansPartitioner(pa.array(vectors[:200].tolist()), 20),
        vectors.tolist(),
        min_similarities,
    )
    for cell, probed, scores, min_similarity in zip(
        assigned_cells, probed_cells, similarities, min_similarities
    ):
        assert cell not in probed and set(assigned_cells[scores >= min_similarity]) <= {
            cell,
            *probed,
        }


@pytest.mark.parametrize("count", [10, 80])
def test_clustered_queries_probe_few_cells_regardless_of_cell_count(count):
    rng = np.random.default_rng(count)
    centres = np.repeat(rng.standard_normal((count, 48)), 40, axis=0)
    vectors = rng.permutation(centres + 0.1 * rng.standard_normal(centres.shape))
    partitioner = KMeansPartitioner(pa.array(vectors[: 16 * count].tolist()), count)
    _, probed_cells = routes(
        partitioner, vectors.tolist(), np.sort(cosine_similarity_matrix(vectors))[:, -6]
    )
    assert np.mean([len(probed) for probed in probed_cells]) < 1.5


def test_query_without_min_similarity_probes_all_other_cells():
    partitioner = KMeansPartitioner(pa.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0]]), 3)
    assigned_cells, probed_cells = routes(
        partitioner, [[5.0, 0.0], [1.0, 2.0, 3.0]], [-math.inf] * 2
    )
    assert assigned_cells.tolist() == [0, 0] and probed_cells == [[1, 2], []]


@pytest.mark.parametrize("sample", [[], [[1.0, 0.0], [-1.0, 0.0]]])
def test_empty_or_zero_mean_sample_yields_single_cell(sample):
    partitioner = KMeansPartitioner(pa.array(sample, pa.list_(pa.float64())), 1)
    assigned_cells, probed_cells = routes(
        partitioner, [[1e300, 1e300], [-1e-300, 0.0]], [0.5, 0.5]
    )
    assert assigned_cells.tolist() == [0, 0] and probed_cells == [[], []]
