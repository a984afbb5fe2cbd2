"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017): shingles are
hashed into bins over repeated rounds until every bin holds a minimum. Documents that match on all
bins of a band are candidates, and candidates are verified against their full shingle sets.

Candidate pairs are never materialized. Each bucket is keyed by its minimum document id, which
merges the many buckets shared by the same few documents, and each task emits only the edges needed
to connect them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from tallylake.llm.bit_filter import FILTER_BITS, prefilter_join_rows
from tallylake.llm.documents import (
    materialize_for_join,
    join_results,
    text_bytes,
    without,
)
from tallylake.llm.shingles import GOLDEN_RATIO_64, mix64, hash_shingles, hash_words
from tallylake.operators.components import connected_components
from tallylake.operators.tasks import computed_column, transform_groups
from tallylake.session import materialize

_EMPTY_BIN = np.iinfo(np.uint64).max
_SKETCH_SCHEMA = "struct<size: long, set_hash: binary, buckets: array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. The band count is chosen so that a pair exactly
    at the Jaccard ``threshold`` has a false negative probability of about ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.band_width) < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and the widths at least 1"
            )

    @property
    def bands(self) -> int:
        band_miss_rate = max(1 - self.threshold**self.band_width, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))

    @property
    def fraction(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def hashed_set(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(text.lower().split())
        if not len(word_hashes):
            return word_hashes
        return np.unique(
            hash_shingles(word_hashes, min(self.shingle_words, len(word_hashes)))
        )

    def describe(self, text: bytes) -> tuple:
        """Return the shingle set's size, its 128-bit hash and its LSH bucket in each band."""
        hashes = self.hashed_set(text)
        if not len(hashes):
            return 0, None, None
        set_hash = np.array([hashes.sum(), mix64(hashes).sum()]).tobytes()
        sketch = fast_sketch(hashes, self.bands * self.band_width)
        bin_hashes = mix64(
            sketch + np.arange(len(sketch), dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return (
            len(hashes),
            set_hash,
            bin_hashes.reshape(self.bands, -1).sum(axis=1).view(np.int64),
        )


def fast_sketch(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set of hashes.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.

    Each of the first ``num_bins`` rounds hashes every element to a random bin. Each of the next
    ``num_bins`` rounds assigns all elements to one fixed bin, so no bin stays empty. A bin keeps
    the minimum from the earliest round that hit it, so the loop can exit once all bins are filled.
    """
    sketch = np.full(num_bins, _EMPTY_BIN)
    batch_size = math.ceil(7 * num_bins / len(hashes))
    for start in range(0, 2 * num_bins, batch_size):
        rounds = np.arange(
            start, min(start + batch_size, 2 * num_bins), dtype=np.uint64
        )[:, None]
        round_hashes = mix64(hashes + (rounds + 1) * GOLDEN_RATIO_64)
        bin_ids = np.where(
            rounds < num_bins, (round_hashes >> 44) * num_bins >> 20, rounds - num_bins
        )
        values = rounds << 44 | round_hashes & (2**44 - 1)
        np.minimum.at(sketch, bin_ids.ravel().view(np.int64), values.ravel())
        if sketch.max() != _EMPTY_BIN:
            break
    return sketch


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = 400_000,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the minimum id in the connected component, and that document is ``kept``.
    Null and blank texts have no shingles and no edges. Rows with the same id form one node, which
    has the edges of all their texts. A row with a null id has no component and is kept. Texts are
    never truncated, and empty input returns no rows.

    Each task compares about two blocks of ``block_shingles`` shingles at a time. Filters of
    ``filter_bits`` bits drop unmatched rows before the joins. Neither setting affects the results.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    sketch = computed_column(lambda: config.describe, _SKETCH_SCHEMA, col("text"))
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )
    valid_sketches = sketches.dropna()
    distinct_sets = materialize(
        valid_sketches.groupBy("set_hash").agg(
            F.min("doc_id").alias("node"),
            first("size").alias("size"),
            first("buckets").alias("buckets"),
        ),
        "sets",
    )
    duplicate_edges = (
        valid_sketches.select("set_hash", "doc_id")
        .join(distinct_sets.select("set_hash", "node"), "set_hash")
        .filter(col("doc_id") != col("node"))
        .select("doc_id", "node")
    )
    members = materialize(
        _find_candidate_groups(distinct_sets, filter_bits), "candidates"
    )
    candidate_texts = prefilter_join_rows(
        texts.toDF("node", "text"), members, "node", filter_bits
    )
    verifier = _CandidateVerifier(config, block_shingles)
    edges = materialize(
        verifier.links(members, candidate_texts).union(duplicate_edges), "links"
    )

    labels = connected_components(edges, edges.count())
    min_ids = materialize_for_join(
        labels.groupBy("root").agg(F.min("node").alias("smallest"))
    )
    clusters = labels.join(min_ids, "root").select(
        col("node").alias("doc_id"), "smallest"
    )
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(clusters, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, deduplicated by id and text.

    Rows with a null id or no words are always kept, including their duplicates.
    """
    doc_id = col("doc_id")
    duplicate_ids = materialize_for_join(
        cluster_near_duplicates(docs, config)
        .dropna(subset="doc_id")
        .groupBy(doc_id.alias("key"), "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    join_key = when(col("text").rlike(r"\S"), doc_id)
    retained_docs = without(docs, join_key, duplicate_ids)
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return retained_docs
    repeated_docs, _ = join_results(
        docs, join_key, repeated_ids.select("key"), "left_semi"
    )
    return retained_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def find_singleton_texts(
    texts: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``key`` of each ``text`` that shares no LSH bucket with another key's text.

    These are singleton clusters, identified without comparing or shuffling any text.
    """
    sketch = computed_column(lambda: config.describe, _SKETCH_SCHEMA, text_bytes())
    sketches = materialize(
        texts.select("key", sketch["buckets"].alias("buckets"))
        .dropDuplicates(["key"])
        .withColumn("node", monotonically_increasing_id()),
        "sketches",
    )
    singleton_buckets = (
        sketches.select("node", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.min("node").alias("node"), count("*").alias("members"))
        .filter(col("members") == 1)
    )
    singletons = (
        singleton_buckets.groupBy("node").count().filter(col("count") == config.bands)
    )
    return sketches.join(singletons.hint("merge"), "node").select("key")


def _find_candidate_groups(sketches: DataFrame, filter_bits: int) -> DataFrame:
    """Pair each ``node`` with the ``leader`` (minimum node) of every bucket it shares."""
    node_buckets = sketches.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize_for_join(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    prefiltered = prefilter_join_rows(
        node_buckets, shared_buckets, "bucket", filter_bits
    )
    members = materialize(
        prefiltered.join(shared_buckets, "bucket")
        .select("leader", "node", "size")
        .distinct(),
        "members",
    )
    group_sizes = members.groupBy("leader").agg(F.sum("size").alias("group_size"))
    return members.join(materialize_for_join(group_sizes), "leader")


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies each candidate group and emits edges connecting all of its near duplicates."""

    similarity: SimilarityConfig
    block_shingles: int

    def links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        fits_in_block = col("group_size") <= self.block_shingles
        large_groups = members.filter(~fits_in_block)
        # Collect groups per node so that one join both selects a text and attaches its groups.
        candidates = members.groupBy("node").agg(
            collect_set(when(fits_in_block, col("leader"))).alias("leaders"),
            bool_or(~fits_in_block).alias("in_large_group"),
        )
        # The candidate set grows with the corpus, so use a sort-merge join at every size.
        texts = materialize(
            texts.join(candidates.hint("merge"), "node"), "candidate-texts"
        )
        small_groups = texts.select(explode("leaders").alias("leader"), "node", "text")
        edges = self._compared(small_groups.withColumn("tile", lit(0)))
        if not large_groups.isEmpty():
            texts = texts.filter("in_large_group").select("node", "text")
            edges = edges.union(self._links_in_large_groups(large_groups, texts))
        return edges.select("node", "root")

    def _links_in_large_groups(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Resolve most members in linear time, using pairwise block comparison only for the rest.

        Documents that only share a passage are pruned by their unique shingles. Copies of the same
        original are connected through the group's centre (its most representative member), which
        is replicated to every block.
        """
        members = materialize(self._possible_members(members, texts), "large-groups")
        group_plans = members.groupBy("leader").agg(
            F.min(struct("oddness", "node"))["node"].alias("centre"),
            self._block_count(lit(True)).alias("blocks"),
        )
        member_plans = members.join(materialize_for_join(group_plans), "leader")
        member_plans = member_plans.withColumn(
            "is_centre", col("node") == col("centre")
        )
        is_centre = col("is_centre")
        tiles = when(is_centre, sequence(lit(0), col("blocks") - 1))
        tiled = member_plans.withColumn(
            "tile", explode(tiles.otherwise(array(_block_id("blocks"))))
        )
        star_edges = materialize(
            self._compared(tiled.join(texts, "node"), ~is_centre), "stars"
        )

        matches = star_edges.select(
            "leader", "node", col("root").alias("centre"), lit(1).alias("met")
        )
        classified = member_plans.join(
            matches.distinct(), ["leader", "node", "centre"], "left"
        ).select(
            "leader",
            "node",
            "size",
            (col("is_centre") | col("met").isNotNull()).alias("core"),
        )
        block_counts = classified.groupBy("leader").agg(
            self._block_count(~col("core")).alias("rest_blocks"),
            self._block_count(col("core")).alias("core_blocks"),
        )
        # Non-core blocks are numbered first. Each is compared with itself and every later block.
        rest_blocks = col("rest_blocks")
        core_blocks = col("core_blocks")
        block_id = when(col("core"), rest_blocks + _block_id("core_blocks")).otherwise(
            _block_id("rest_blocks")
        )
        other_block_ids = sequence(
            lit(0),
            when(col("core"), rest_blocks).otherwise(rest_blocks + core_blocks) - 1,
        )
        block_pairs = (
            classified.join(
                materialize_for_join(block_counts.filter(rest_blocks > 0)), "leader"
            )
            .select(
                "leader",
                "node",
                block_id.alias("own"),
                explode(other_block_ids).alias("other"),
            )
            .withColumn(
                "tile", least("own", "other") * lit(2**32) + greatest("own", "other")
            )
        )
        return star_edges.union(self._compared(block_pairs.join(texts, "node")))

    def _possible_members(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members with too many unique shingles to reach the threshold within their group."""
        config = self.similarity
        hashes = computed_column(
            lambda: lambda text: config.hashed_set(text).view(np.int64),
            "array<long>",
            col("text"),
        )
        unique_counts = (
            members.join(texts, "node")
            .select("leader", "node", "size", explode(hashes).alias("shingle"))
            .groupBy("leader", "shingle")
            .agg(F.min("node").alias("node"), count("*").alias("holders"))
            .filter(col("holders") == 1)
            .groupBy("leader", "node")
            .agg(count("*").alias("own"))
        )
        # Never prune an id with multiple texts: its unique shingles cannot be attributed per text.
        single_text_nodes = texts.groupBy("node").count().filter(col("count") == 1)
        with_counts = members.join(
            unique_counts.join(single_text_nodes, "node", "left_semi"),
            ["leader", "node"],
            "left",
        )
        numerator, denominator = config.fraction
        unique_count = coalesce("own", lit(0))
        size = col("size")
        return with_counts.filter(
            (size - unique_count) * denominator >= numerator * size
        ).select("leader", "node", "size", (unique_count / size).alias("oddness"))

    def _block_count(self, condition: Column) -> Column:
        total_shingles = F.sum(when(condition, col("size")).otherwise(0))
        return ceil(total_shingles / self.block_shingles).cast("int")

    def _compared(
        self, members: DataFrame, sort_last: Column | None = None
    ) -> DataFrame:
        """Link members to the first node of their component within each ``tile``.

        Rows where ``sort_last`` is true are ordered after the others.
        """
        sort_last = lit(False) if sort_last is None else sort_last
        config = self.similarity

        def verify_tile(key: tuple, tile_rows: Iterator[tuple]) -> Iterator[tuple]:
            nodes, texts = zip(*dict.fromkeys(row[1:] for row in tile_rows))
            for member, root in _find_spanning_edges(texts, config):
                yield key[0], nodes[member], nodes[root]

        rows = members.select("leader", "tile", sort_last.alias("late"), "node", "text")
        schema = "leader long, node long, root long"
        return transform_groups(
            rows, ["leader", "tile"], verify_tile, schema, order=["late", "node"]
        )


def _block_id(count_col: str) -> Column:
    return pmod(F.hash("node", lit(1)), col(count_col))


def _find_spanning_edges(
    texts: tuple[bytes, ...], config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Pair each text with the first text in its component, comparing words rather than hashes."""
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = []
    for text in texts:
        words = text.lower().split()
        width = min(config.shingle_words, len(words))
        shingles = set(zip(*(words[offset:] for offset in range(width))))
        shingle_sets.append(
            np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ],
                int,
            )
        )

    # Only shingles found in multiple texts can be in an intersection. Encode those as a bitset.
    is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
    bit_positions = np.cumsum(is_shared) - 1
    num_bits = is_shared.sum()
    numerator, denominator = config.fraction
    unvisited = []
    for index, shingles in enumerate(shingle_sets):
        shared = shingles[is_shared[shingles]]
        if len(shared) and len(shared) * denominator >= numerator * len(shingles):
            mask = np.zeros(num_bits, bool)
            mask[bit_positions[shared]] = True
            unvisited.append((index, len(shingles), int.from_bytes(np.packbits(mask))))

    while unvisited:
        component = [unvisited.pop(0)]
        for _, size, bitset in component:
            unmatched = []
            for other in unvisited:
                overlap = (bitset & other[2]).bit_count()
                is_match = overlap * denominator >= numerator * (
                    size + other[1] - overlap
                )
                (component if is_match else unmatched).append(other)
            unvisited = unmatched
        yield from ((index, component[0][0]) for index, _, _ in component[1:])
