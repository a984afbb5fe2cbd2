"""Approximate nearest neighbour search by collision counting (QALSH; Huang et al., 2015).

Vectors are L2-normalized and sorted along each of many random projections. A vector collides with
a query in a projection if it lies in a window centred on the query. Vectors that reach the
collision threshold are verified exactly. Widening the windows searches a larger radius without
rebuilding the index (virtual rehashing). Windows grow by whole pages of the sorted arrays, and
collision counts are updated incrementally from the newly covered entries.

Spark partitions the vectors into cells by direction. Each query probes its own cell first. The
neighbours found there bound its search radius, and it then probes only the cells within that
radius. A cell's vectors are hash-partitioned into shards and its queries into blocks, so a task
holds one shard and one block regardless of skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallylake.llm.cells import KMeansPartitioner, as_matrix
from tallylake.llm.documents import bounded_sample, materialize_for_join
from tallylake.operators.tasks import vectorized_column
from tallylake.session import materialize

_INITIAL_RADIUS = 0.25
_RADIUS_GROWTH_FACTOR = 2.0
_PAGES = 128
_SAMPLES_PER_CELL = 16
_CELL_KEY = ["dimension", "cell"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionIndexConfig:
    """Parameters for the QALSH index.

    Each window extends ``window`` times the search radius on either side of the query. The
    collision threshold is ``margin`` standard deviations below the expected collision count of a
    vector exactly at the radius. A larger margin verifies more vectors and improves recall.
    """

    projections: int = 128
    window: float = 1.5
    margin: float = 2.0
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.window / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            math.floor(self.projections * collision_prob - self.margin * stddev), 1
        )

    def directions(self, dimension: int) -> np.ndarray:
        """Return block-orthogonal random directions along which a unit vector has variance 1."""
        rng = np.random.default_rng(self.seed)
        block_size = min(dimension, self.projections)
        blocks = [
            np.linalg.qr(rng.standard_normal((dimension, block_size)))[0].T
            for _ in range(math.ceil(self.projections / block_size))
        ]
        return np.concatenate(blocks)[: self.projections] * math.sqrt(dimension)


class _Shard:
    """In-memory index of sorted projections for a shard of vectors of the same dimension.

    Each page of a projection stores a prefix bitmap of the vectors that sort before it, so a window
    of any width is the difference of two bitmaps. ``visited`` counts the entries covered by windows
    across all searches, and ``verified`` counts the vectors that were compared exactly.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: CollisionIndexConfig
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.index = config
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = config.directions(vectors.shape[1])
        projected = self.directions @ (vectors / self.norms[:, None]).T
        sort_order = np.argsort(projected, axis=1)
        self.page_rows = math.ceil(len(ids) / _PAGES)
        self.before = _build_prefix_bitmaps(sort_order, self.page_rows)
        self.visited = self.verified = 0
        # Offset and concatenate the sorted arrays so one searchsorted call covers all projections.
        self.limit = math.sqrt(vectors.shape[1]) + 1
        self.arrays = np.arange(config.projections)
        self.shifts = 3 * self.limit * self.arrays
        self.axis = (
            np.take_along_axis(projected, sort_order, axis=1) + self.shifts[:, None]
        ).ravel()

    def windows(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return, per projection, a bitmap of the vectors on pages that overlap its window."""
        half_width = self.index.window * radius
        bounds = (
            np.clip(
                [centres - half_width, centres + half_width], -self.limit, self.limit
            )
            + self.shifts
        )
        start, end = np.searchsorted(self.axis, bounds) - self.arrays * len(self.ids)
        start_page = start // self.page_rows
        end_page = -(-end // self.page_rows)
        return self.before[end_page, self.arrays] ^ self.before[start_page, self.arrays]

    def search(
        self, query_id: int, query: np.ndarray, k: int, floor: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` neighbours found.

        The radius expands until it reaches the ``k``-th nearest verified vector. If ``floor`` sets
        a minimum cosine similarity, the search starts at the corresponding radius.
        """
        norm = np.sqrt((query * query).sum())
        centres = self.directions @ (query / norm)
        radius = max(
            _INITIAL_RADIUS, _cosine_to_euclidean(floor) if math.isfinite(floor) else 0
        )
        unverified = self.ids != query_id
        ids = self.ids[:0]
        scores = np.empty(0)
        collisions = np.zeros(len(self.ids), np.min_scalar_type(self.index.projections))
        covered = np.zeros_like(self.before[0])
        while unverified.any():
            newly_covered = self.windows(centres, radius) & ~covered
            covered |= newly_covered
            bits = np.unpackbits(newly_covered, axis=1, count=len(self.ids))
            collisions += bits.sum(axis=0, dtype=collisions.dtype)
            candidates = np.flatnonzero(
                unverified & (collisions >= self.index.threshold)
            )
            unverified[candidates] = False
            self.verified += len(candidates)
            cosines = (self.vectors[candidates] * query).sum(axis=1) / (
                self.norms[candidates] * norm
            )
            candidates = candidates[cosines >= floor]
            cosines = cosines[cosines >= floor]
            ids = np.concatenate([ids, self.ids[candidates]])
            scores = np.concatenate([scores, cosines])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            required_radius = _cosine_to_euclidean(
                scores[-1] if len(ids) == k else floor
            )
            if required_radius <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH_FACTOR, required_radius)
        self.visited += int(collisions.sum())
        return ids, scores


@dataclass(frozen=True)
class _Search:
    """Runs a distributed top-k search over the cells that each query probes."""

    k: int
    index: CollisionIndexConfig
    shard_rows: int
    block_rows: int

    def in_cells(self, vectors: DataFrame, probes: DataFrame) -> DataFrame:
        """Return each query's top ``k`` from every shard of each ``cell`` it probes."""
        shard_counts = _count_partitions_per_cell(vectors, self.shard_rows, "shards")
        partition_counts = materialize_for_join(
            shard_counts.join(
                _count_partitions_per_cell(probes, self.block_rows, "blocks"), _CELL_KEY
            )
        )

        def group_by_partition(
            df: DataFrame, shard: Column, block: Column
        ) -> GroupedData:
            assigned = (
                df.join(partition_counts, _CELL_KEY)
                .withColumn("shard", shard)
                .withColumn("block", block)
            )
            return assigned.drop("shards", "blocks").groupBy(
                *_CELL_KEY, "shard", "block"
            )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(shard) and len(block)):
                return _RESULT_SCHEMA.empty_table()
            shard_index, (query_ids, query_vectors) = _Shard(
                *_to_numpy(shard), self.index
            ), _to_numpy(block)
            queries = zip(query_ids, query_vectors, block["floor"].to_numpy())
            ids, scores = zip(
                *(
                    shard_index.search(*query, self.k, floor)
                    for *query, floor in queries
                )
            )
            result_query_ids = np.repeat(
                query_ids, [len(neighbour_ids) for neighbour_ids in ids]
            )
            return pa.table(
                [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
                _RESULT_SCHEMA,
            )

        return (
            group_by_partition(
                vectors, _hash_partition_id("shards"), _explode_partition_ids("blocks")
            )
            .cogroup(
                group_by_partition(
                    probes,
                    _explode_partition_ids("shards"),
                    _hash_partition_id("blocks"),
                )
            )
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        )

    def best(self, candidates: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            col("rank") <= self.k
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: CollisionIndexConfig = CollisionIndexConfig(),
    *,
    shard_rows: int = 8192,
    block_rows: int = 16_384,
    max_cells: int = 512,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query by cosine similarity.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score``, with ties broken by the smaller id. A query never matches
    its own id and is compared only with vectors of the same dimension; if there are fewer than
    ``k``, all are returned. Rows are ignored if the id or vector is null, or if the vector is zero
    or has a null or non-finite component. Duplicate ids keep the first vector in array sort order.
    Empty input returns no rows.

    One cell is created per ``shard_rows`` vectors, up to ``max_cells``, and larger cells are split
    into shards. Cells are fitted on a sample of at most 16 vectors per cell, and cell pruning does
    not reduce recall.
    """
    if min(k, shard_rows, block_rows, max_cells) < 1:
        raise ValueError(
            "k and the sizes of shards, blocks and the index must be at least 1"
        )
    search = _Search(k, config, shard_rows, block_rows)
    vectors = materialize(
        _prune_duplicate_vectors(_get_valid_vectors(vectors), k), "vectors"
    )
    num_cells = min(math.ceil(vectors.count() / shard_rows), max_cells)
    sample = bounded_sample(
        vectors, _SAMPLES_PER_CELL * num_cells, xxhash64(lit(1), "vec_id")
    )
    partitioner = KMeansPartitioner(
        sample.toArrow()["embedding"].combine_chunks(), num_cells
    )

    primary_cell = vectorized_column(lambda: partitioner.homes, "int", col("embedding"))
    vectors, queries = (
        materialize(
            df.withColumns({"dimension": size("embedding"), "cell": primary_cell}),
            "cells",
        )
        for df in (vectors, _get_valid_vectors(queries))
    )
    no_floor = lit(-math.inf)
    primary_matches = search.in_cells(vectors, queries.withColumn("floor", no_floor))
    initial_top_k = materialize(search.best(primary_matches), "first-neighbours")

    kth_scores = initial_top_k.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    floor = coalesce("score", no_floor).alias("floor")
    bounded_queries = queries.join(kth_scores, "vec_id", "left").select(
        *queries.columns, floor
    )
    secondary_cells = vectorized_column(
        lambda: partitioner.reached, "array<int>", struct("embedding", "cell", "floor")
    )
    probes = materialize(bounded_queries.withColumn("cell", secondary_cells), "routes")
    secondary_matches = search.in_cells(
        vectors, probes.withColumn("cell", explode("cell"))
    )
    return search.best(initial_top_k.drop("rank").unionByName(secondary_matches))


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return (
        df.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, as one may be the query's own id.

    The other ids lose every tie-break, so results are unchanged. Each task prunes its duplicates
    before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _count_partitions_per_cell(
    df: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return df.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / rows_per_partition).cast("int").alias(output_col)
    )


def _hash_partition_id(count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(count_col)).cast("int")


def _explode_partition_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), as_matrix(table["embedding"].combine_chunks())


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(max(2 - 2 * cosine, 0))


def _build_prefix_bitmaps(sort_order: np.ndarray, page_rows: int) -> np.ndarray:
    """Build a bitmap of the vectors on earlier pages for each page and projection.

    The last bitmap of each projection contains all vectors.
    """
    num_projections, num_vectors = sort_order.shape
    projection_ids = np.arange(num_projections)[:, None]
    page_ids = np.empty_like(sort_order)
    page_ids[projection_ids, sort_order] = np.arange(num_vectors) // page_rows
    bitmaps = np.zeros(
        (
            math.ceil(num_vectors / page_rows) + 1,
            num_projections,
            math.ceil(num_vectors / 8),
        ),
        np.uint8,
    )
    for bit in range(8):
        bit_pages = page_ids[:, bit::8]
        bitmaps[bit_pages + 1, projection_ids, np.arange(bit_pages.shape[1])] |= (
            128 >> bit
        )
    for page in range(1, len(bitmaps)):
        bitmaps[page] |= bitmaps[page - 1]
    return bitmaps
