"""Build a Merkle manifest for a dataset: a root hash and an inclusion proof for every row.

Each shard, such as a language, has a tree over its rows, and a top-level tree combines the shard
roots. Trees are built incrementally. Each appended node starts a subtree that tracks the partial
proofs of its leaves, and completing a group of sibling subtrees adds one step to all their proofs.

Each task builds the subtree for one aligned block. The block roots are then combined in the same
way, tier by tier, and their proof steps extend the proofs below them. No task processes more than
one block at a time, regardless of the size or number of shards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
)

from tallylake.operators.tasks import transform_groups
from tallylake.session import materialize

# Each proof step holds the concatenated digests of a node's left siblings and right siblings.
MERKLE_PROOF_TYPE = "array<struct<left: string, right: string>>"

MerkleProof = list[tuple[str, str]]

_NODE_COLUMNS = ("tree", "size", "position", "name", "node")
_TIER_SCHEMA = (
    "tree string, size long, position long, name string, node string, "
    f"witness {MERKLE_PROOF_TYPE}, block_root string"
)


@dataclass(frozen=True)
class ManifestLayout:
    """The ``fields`` hashed into each leaf, the ``shard`` column and the tree structure.

    A parent is the SHA-256 of the hex digests of ``arity`` consecutive nodes. A trailing partial
    group, even of one node, is hashed the same way, until only the root remains. A block spans
    ``block_height`` levels; this setting does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    shard: str = "lang"
    arity: int = 2
    block_height: int = 10

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1 or not self.fields:
            raise ValueError(
                "Expected some fields, an arity of 2 or more and a positive height"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_height

    def leaf(self) -> Column:
        """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
        texts = [col(name).cast("string") for name in self.fields]
        framed = [
            concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
        ]
        return sha2(concat(*(coalesce(field, lit("-")) for field in framed)), 256)


class MerkleFrontier:
    """Incremental Merkle tree builder that holds fewer than ``arity`` pending subtrees per level."""

    def __init__(self, arity: int) -> None:
        self._arity = arity
        self._open: dict[int, list[tuple[str, list[MerkleProof]]]] = defaultdict(list)

    def append(self, node: str) -> MerkleProof:
        """Add a leaf and return its proof, which later appends extend in place."""
        proof: MerkleProof = []
        self._attach(0, node, [proof])
        return proof

    def close(self, height: int) -> str:
        """Finalize partial sibling groups below ``height`` and return the root at that height."""
        for level in range(height):
            if self._open[level]:
                self._complete(level)
        ((root, _),) = self._open[height]
        return root

    def _attach(self, level: int, node: str, proofs: list[MerkleProof]) -> None:
        self._open[level].append((node, proofs))
        if len(self._open[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        nodes, subtree_proofs = zip(*self._open.pop(level))
        for i, proofs in enumerate(subtree_proofs):
            step = "".join(nodes[:i]), "".join(nodes[i + 1 :])
            for proof in proofs:
                proof.append(step)
        parent = hashlib.sha256("".join(nodes).encode()).hexdigest()
        self._attach(
            level + 1, parent, [proof for proofs in subtree_proofs for proof in proofs]
        )


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Build a Merkle manifest with one entry per input row.

    Returns ``doc_id``, ``shard``, ``position``, ``leaf``, ``witness`` (the inclusion proof),
    ``subroot`` and ``root``.

    Within a shard, leaves are sorted by ``doc_id`` (nulls first), with ties broken by digest.
    Shards are sorted in byte order, and null is a separate shard that sorts first. Every row gets
    a leaf, including duplicates. Null and empty fields hash differently, and texts are never
    truncated. Empty input returns no rows and therefore no root.
    """
    return _build_manifest_from_entries(_entries(docs, layout), layout)


def extend_manifest(
    manifest: DataFrame, new_docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Extend a manifest with ``new_docs`` without rereading the original dataset.

    ``manifest`` must have been built with the same fields and shard column. Existing and new leaves
    are appended in sorted order, so the result equals :func:`build_manifest` over all rows,
    wherever the new ids sort. Rows are not deduplicated. Either input may be empty.
    """
    existing = manifest.select("shard", "doc_id", "leaf")
    return _build_manifest_from_entries(
        existing.unionByName(_entries(new_docs, layout)), layout
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof; return null for a null leaf."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered bottom-up and left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


def audit(
    manifest: DataFrame, docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Verify ``docs`` against a manifest, adding ``folded_root`` and ``verified`` to each entry.

    The root is recomputed from the entry's proof and the digest of the ``docs`` row with the same
    id. The entry is verified if this matches its stored root. If several rows share an id
    (including null), an unchanged row takes precedence, then the modified row with the smallest
    digest. An entry whose row is missing has a null ``folded_root`` and is not verified.
    """
    actual = materialize(
        _compute_leaf_digests(docs, layout).distinct(), "found-leaves"
    ).hint("merge")
    expected = materialize(manifest.select("doc_id", "leaf").distinct(), "listed").hint(
        "merge"
    )
    changed = (
        actual.join(expected, "leaf", "left_anti")
        .groupBy(col("doc_id").alias("changed_id"))
        .agg(F.min("leaf").alias("found"))
    )
    substitutes = materialize(
        expected.join(actual, "leaf", "left_anti")
        .join(
            changed.hint("merge"), col("doc_id").eqNullSafe(col("changed_id")), "left"
        )
        .select("leaf", struct("found").alias("substitute")),
        "substitutes",
    )
    substitute = col("substitute")
    leaf = when(substitute.isNull(), col("leaf")).otherwise(substitute["found"])
    return (
        manifest.join(substitutes.hint("merge"), "leaf", "left")
        .select(
            *manifest.columns, folded_root(leaf, col("witness")).alias("folded_root")
        )
        .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
    )


def find_unlisted_documents(
    manifest: DataFrame, docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for added rows, modified rows and extra duplicates."""
    return _compute_leaf_digests(docs, layout).exceptAll(
        manifest.select("doc_id", "leaf")
    )


def _entries(docs: DataFrame, layout: ManifestLayout) -> DataFrame:
    shard = col(layout.shard).cast("string")
    doc_id = col("doc_id").cast("long")
    return docs.select(shard, doc_id, layout.leaf()).toDF("shard", "doc_id", "leaf")


def _build_manifest_from_entries(
    entries: DataFrame, layout: ManifestLayout
) -> DataFrame:
    # Null join keys never match, so map null to "". The prefix keeps an empty shard name distinct.
    tree = coalesce(concat(lit("+"), "shard"), lit(""))
    leaves = entries.select(tree, "doc_id", "leaf").toDF("tree", "name", "node")
    shard_tiers = _build_tiers(leaves, layout)
    top_tiers = _build_tiers(
        _get_roots(shard_tiers).select(lit(""), "tree", "root").toDF(*leaves.columns),
        layout,
    )

    root = _get_roots(top_tiers).withColumn("witness", array().cast(MERKLE_PROOF_TYPE))
    subroots = _extend_proofs(top_tiers, root, layout).select(
        col("name").alias("tree"), col("node").alias("subroot"), "root", "witness"
    )
    return _extend_proofs(shard_tiers, subroots, layout).select(
        col("name").cast("long").alias("doc_id"),
        when(col("tree") != "", substr("tree", lit(2))).alias("shard"),
        "position",
        col("node").alias("leaf"),
        "witness",
        "subroot",
        "root",
    )


def _compute_leaf_digests(docs: DataFrame, layout: ManifestLayout) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), layout.leaf().alias("leaf")
    )


def _assign_positions(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return the nodes with their ``position`` and tree ``size``, plus the maximum tree size.

    A global sort range-partitions all trees, and each partition's offset comes from the row counts
    of the preceding ones. A unique row id breaks ties so that duplicates can span partitions.
    """
    row_id = monotonically_increasing_id()
    nodes_with_ids = materialize(nodes.withColumn("serial", row_id), "nodes")
    ordered = nodes_with_ids.orderBy("tree", "name", "node", "serial")
    partitioned = materialize(
        ordered.withColumns({"range": spark_partition_id(), "serial": row_id}),
        "sorted-nodes",
    )
    tree_window = Window.partitionBy("tree")
    running_count = F.sum("count").over(tree_window.orderBy("range"))
    offsets = materialize(
        partitioned.groupBy("tree", "range")
        .agg(count("*").alias("count"), F.max("serial").alias("last"))
        .select(
            "tree",
            "range",
            (running_count - 1 - col("last")).alias("shift"),
            F.sum("count").over(tree_window).alias("size"),
        ),
        "ranges",
    )
    indexed = partitioned.join(offsets, ["tree", "range"]).withColumns(
        {"position": col("serial") + col("shift"), "name": col("name").cast("string")}
    )
    return indexed.select(*_NODE_COLUMNS), offsets.agg(F.max("size")).first()[0] or 0


def _build_tiers(leaves: DataFrame, layout: ManifestLayout) -> list[DataFrame]:
    """Build a subtree per block of leaves, repeating on block roots until each tree has one root."""
    arity = layout.arity
    block_height = layout.block_height

    def build_subtree(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        tree, size, _ = key
        frontier = MerkleFrontier(arity)
        appended = [
            (position, name, node, frontier.append(node))
            for position, name, node in rows
        ]
        root = frontier.close(sum(arity**level < size for level in range(block_height)))
        return ((tree, size, *row, root) for row in appended)

    tiers, (nodes, max_tree_size) = [], _assign_positions(leaves)
    while True:
        block_nodes = nodes.withColumn("block", _block_index("position", layout))
        tier = transform_groups(
            block_nodes,
            ["tree", "size", "block"],
            build_subtree,
            _TIER_SCHEMA,
            ["position"],
        )
        tiers.append(materialize(tier, "tier"))
        if max_tree_size <= layout.block_size ** len(tiers):
            return tiers
        blocks = tiers[-1].filter(col("position") % layout.block_size == 0)
        block_count = _block_index("size - 1", layout) + 1
        block = _block_index("position", layout)
        nodes = blocks.select("tree", block_count, block, lit(""), "block_root").toDF(
            *_NODE_COLUMNS
        )


def _get_roots(tiers: list[DataFrame]) -> DataFrame:
    return (
        tiers[-1]
        .filter(col("position") == 0)
        .select("tree", col("block_root").alias("root"))
    )


def _extend_proofs(
    tiers: list[DataFrame], proofs: DataFrame, layout: ManifestLayout
) -> DataFrame:
    """Return the leaves with complete proofs and the other per-tree columns of ``proofs``.

    Tiers are joined top-down, so each parent row matches only the nodes in its own block.
    """
    inherited_cols = [
        name for name in proofs.columns if name not in ("tree", "witness")
    ]
    proofs = proofs.withColumn("position", lit(0))
    for tier in reversed(tiers):
        parents = proofs.select(
            "tree",
            col("position").alias("block"),
            col("witness").alias("rest"),
            *inherited_cols,
        )
        proofs = (
            tier.withColumn("block", _block_index("position", layout))
            .join(parents, ["tree", "block"])
            .select(
                *_NODE_COLUMNS,
                concat("witness", "rest").alias("witness"),
                *inherited_cols,
            )
        )
    return proofs


def _block_index(position_expr: str, layout: ManifestLayout) -> Column:
    return expr(f"({position_expr}) div {layout.block_size}")
