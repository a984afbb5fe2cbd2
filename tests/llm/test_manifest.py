from __future__ import annotations

import hashlib

import pytest
from pyspark.sql.functions import col, isnull, lit

from tallylake.llm.manifest import (
    MerkleFrontier,
    ManifestLayout,
    audit,
    build_manifest,
    extend_manifest,
    folded_root,
    proof_digest,
    find_unlisted_documents,
)
from tallylake.session import materialize, create_local_dataframe
from tests.llm.corpus import sort_rows, edge_case_rows, prose
from tests.support.rows import collect_sorted_tuples, values

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes, arity):
    """Build the full tree in memory; return its root and each leaf's (sibling group, index) path."""
    positions, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for path, position in zip(paths, positions):
            path.append((sibling_groups[position // arity], position % arity))
        nodes, positions = [digest(*group) for group in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], paths


def brute_force(rows, arity=2):
    """Yield each row with its leaf hash, shard root, Merkle root and proof path."""
    shards = []
    for (lang,) in sort_rows({(row[2],) for row in rows}):
        shard_rows = [row for row in rows if row[2] == lang]
        shard_rows.sort(
            key=lambda row: (row[0] is not None, row[0] or 0, compute_leaf_hash(row))
        )
        shards.append(
            (
                shard_rows,
                *build_merkle_tree(
                    [compute_leaf_hash(row) for row in shard_rows], arity
                ),
            )
        )
    root, subroot_paths = build_merkle_tree(
        [subroot for _, subroot, _ in shards], arity
    )
    for (shard_rows, subroot, paths), subroot_path in zip(shards, subroot_paths):
        for row, path in zip(shard_rows, paths):
            yield row, compute_leaf_hash(row), subroot, root, path + subroot_path


def compute_proof_hash(path) -> str:
    return digest(
        *(
            node
            for group, path_index in path
            for n, node in enumerate(group)
            if n != path_index
        )
    )


def table(spark, rows):
    conflicting_columns = (
        "tree",
        "name",
        "node",
        "leaf",
        "root",
        "serial",
        "position",
        "found",
    )
    return create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {name: lit(1) for name in conflicting_columns}
    )


def corpus():
    shard_sizes = {
        "en": 70,
        "de": 16,
        "é": 5,
        "z": 1,
        "": 2,
        None: 3,
        **{f"x{n}": 1 for n in range(9)},
    }
    langs = [lang for lang, size in shard_sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 211 - 50, "web", lang, n, prose(n, 5)) for n, lang in enumerate(langs)
    ]
    return (
        rows
        + [(doc_id, None, "en", None, text) for doc_id, text in edge_case_rows()]
        + rows[:1] * 40
    )


@pytest.mark.parametrize(("arity", "block_height"), [(2, 10), (2, 2), (3, 1)])
def test_blockwise_build_matches_in_memory_merkle_tree(spark, arity, block_height):
    layout = ManifestLayout(arity=arity, block_height=block_height)
    manifest = build_manifest(table(spark, corpus()), layout)
    witness = col("witness")
    proof_columns = proof_digest(witness).alias("proof"), folded_root(
        col("leaf"), witness
    ).alias("to")
    assert collect_sorted_tuples(
        manifest, "doc_id", "shard", "leaf", "subroot", "root", *proof_columns
    ) == sort_rows(
        (row[0], row[2], leaf, subroot, root, compute_proof_hash(path), root)
        for row, leaf, subroot, root, path in brute_force(corpus(), arity)
    )


def test_extended_manifest_matches_full_rebuild(spark):
    rows = corpus()
    base_manifest = materialize(build_manifest(table(spark, rows[::2])), "manifest")
    extended_manifest = extend_manifest(base_manifest, table(spark, rows[1::2]))
    proof = proof_digest(col("witness")).alias("proof")
    assert collect_sorted_tuples(
        extended_manifest, "doc_id", "shard", "leaf", "subroot", "root", proof
    ) == sort_rows(
        (row[0], row[2], leaf, subroot, root, compute_proof_hash(path))
        for row, leaf, subroot, root, path in brute_force(rows)
    )


def test_witness_grows_when_sibling_subtree_completes():
    frontier = MerkleFrontier(2)
    witness, lengths = frontier.append("a"), []
    for node in "bcde":
        frontier.append(node)
        lengths.append(len(witness))
    assert lengths == [1, 1, 2, 2]
    assert frontier.close(3) == build_merkle_tree(list("abcde"), 2)[0]
    assert witness == [("", "b"), ("", digest("cd")), ("", digest(digest("e")))]


def test_audit_detects_changed_missing_and_added_rows(spark):
    rows = [(n, "web", "en", 3, "abc") for n in (None, 1, 2, 3, 4, 4)] + [
        (5, None, None, 0, "")
    ]
    manifest = materialize(build_manifest(table(spark, rows)), "manifest")
    changed_rows = [
        (2, "web", "en", 3, "abd"),
        (5, None, None, 0, None),
        (6, "web", "en", 3, "new"),
    ]
    modified_df = table(
        spark, [rows[0], rows[1], rows[1], rows[4], rows[5], *changed_rows]
    )
    assert collect_sorted_tuples(
        audit(manifest, modified_df), "doc_id", "verified", isnull("folded_root")
    ) == [
        (None, True, False),
        (1, True, False),
        (2, False, False),
        (3, False, True),
        (4, True, False),
        (4, True, False),
        (5, False, False),
    ]
    assert values(find_unlisted_documents(manifest, modified_df), "doc_id") == [
        1,
        2,
        5,
        6,
    ]


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_single_leaf_is_root_and_empty_input_has_no_root(spark, rows):
    docs = table(spark, rows)
    audit_rows = collect_sorted_tuples(
        audit(build_manifest(docs), docs), "leaf", "subroot", "root", "verified"
    )
    assert audit_rows == [(*[digest("-----")] * 3, True)] * len(rows)
