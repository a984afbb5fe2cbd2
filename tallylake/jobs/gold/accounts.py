"""Build the chart of accounts dimension and roll up balances through its hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    reverse,
    when,
)

from tallylake.functions.text import total
from tallylake.operators.hierarchy import build_ancestor_chains
from tallylake.operators.skew import lookup

ROLLUP_COLUMNS = ("debito", "credito", "saldo_final")


def account_paths(accounts: DataFrame) -> DataFrame:
    """Return each account's root, depth and path. If they are null, ``status`` gives the reason."""
    chains = build_ancestor_chains(accounts, "codigo", "conta_pai")
    parents = accounts.select(
        col("conta_pai").alias("codigo"), lit(False).alias("is_leaf")
    )
    path_from_root = when(col("status") == "ok", reverse("chain"))
    return chains.join(parents.distinct(), "codigo", "left").select(
        "codigo",
        "status",
        path_from_root[0].alias("root"),
        (array_size(path_from_root) - 1).alias("depth"),
        array_join(path_from_root, "/").alias("path"),
        coalesce("is_leaf", lit(True)).alias("is_leaf"),
    )


def trial_balance(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up monthly balances, counting each once for its account and once for every ancestor."""
    chains = build_ancestor_chains(accounts, "codigo", "conta_pai").select(
        col("codigo").alias("conta"), "chain"
    )
    return (
        lookup(balances, chains, ["conta"], spread_by=["empresa", "anomes"])
        .withColumn("conta", explode(coalesce("chain", array("conta"))))
        .groupBy("empresa", "anomes", "conta")
        .agg(
            count("*").alias("source_rows"),
            *[total(name).alias(name) for name in ROLLUP_COLUMNS],
        )
    )
