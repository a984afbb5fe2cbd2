"""Resolve parent-child hierarchies of any depth in O(log depth) iterations by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    count,
    struct,
    when,
)

from tallylake.operators.skew import MIN_HOT_ROWS, HotKeys, lookup
from tallylake.session import materialize


def build_ancestor_chains(
    nodes: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    """Return ``node_col``, ``chain`` and ``status`` for a table with one row per node.

    ``chain`` lists the node and then its known ancestors, nearest first and without duplicates.
    ``status`` shows where the traversal ended: ``ok`` at a root, ``orphan`` at an unknown parent,
    or ``cycle`` in a cycle. Each iteration extends an unresolved chain with the chain of the node
    it points to, doubling its length.
    """
    chains = nodes.select(
        col(node_col).alias("node"),
        array(node_col).alias("chain"),
        col(parent_col).alias("pointer"),
        when(col(parent_col).isNull(), "ok").alias("status"),
    )
    while True:
        metrics = Observation()
        chains = materialize(
            chains.observe(metrics, count("pointer").alias("open")), "chains"
        )
        if not metrics.get["open"]:
            return chains.select(col("node").alias(node_col), "chain", "status")
        chains = _extend_chains(
            chains, HotKeys() if metrics.get["open"] < MIN_HOT_ROWS else None
        )


def _extend_chains(chains: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    ancestors = chains.select(
        col("node").alias("pointer"),
        struct("chain", "pointer", "status").alias("onward"),
    )
    is_unresolved = col("pointer").isNotNull()
    joined = lookup(
        chains.filter(is_unresolved),
        ancestors,
        ["pointer"],
        spread_by=["node"],
        hot=hot_keys,
    )
    status = (
        when(col("onward").isNull(), "orphan")
        .when(arrays_overlap("chain", "onward.chain"), "cycle")
        .otherwise(col("onward.status"))
    )
    extended = joined.select(
        "node",
        coalesce(array_union("chain", "onward.chain"), "chain").alias("chain"),
        when(status.isNull(), col("onward.pointer")).alias("pointer"),
        status.alias("status"),
    )
    return chains.filter(~is_unresolved).unionByName(extended)
