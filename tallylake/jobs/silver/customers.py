"""Customer history, change detection and consolidation by tax id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from tallylake.functions.text import clean, tax_id
from tallylake.jobs.silver.entities import CUSTOMERS
from tallylake.operators.history import build_scd2_history, derive_change_feed
from tallylake.operators.skew import find_hot_keys, lookup

HISTORY_ENTITY = "clientes_historico"

TRACKED_COLUMNS = ("nome", "regiao", "situacao", "limite_credito")
COMPARED_COLUMNS = ("cpf_cnpj", "limite_credito", "nome", "regiao", "situacao")


def build_customer_history(bronze: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from snapshots. Absence from a snapshot does not close a version."""
    snapshots = bronze.select(
        "id", "_extracted_at", *map(CUSTOMERS.read, TRACKED_COLUMNS)
    )
    return build_scd2_history(snapshots, ["id"], "_extracted_at", TRACKED_COLUMNS)


def detect_customer_changes(bronze: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between each environment's consecutive snapshots."""
    cleaned = bronze.withColumns({name: clean(name) for name in COMPARED_COLUMNS})
    return derive_change_feed(
        cleaned, "environment", "_extracted_at", "id", COMPARED_COLUMNS
    )


def consolidate_by_tax_id(bronze: DataFrame) -> DataFrame:
    """Assign one master id and the most recent name to customers that share a valid tax id."""
    customers = CUSTOMERS.newest(bronze).select(
        "id",
        "_extracted_at",
        CUSTOMERS.read("nome"),
        tax_id("cpf_cnpj").alias("tax_id"),
    )
    latest_first = struct(-unix_micros("_extracted_at"), "id")
    master_records = (
        customers.dropna(subset="tax_id")
        .groupBy("tax_id")
        .agg(
            F.min("id").alias("master_id"),
            min_by("nome", when(col("nome").isNotNull(), latest_first)).alias(
                "master_nome"
            ),
            count("*").alias("members"),
        )
    )
    hot_keys = find_hot_keys(bronze, [tax_id("cpf_cnpj")])
    return lookup(
        customers, master_records, ["tax_id"], spread_by=["id"], hot=hot_keys
    ).select(
        "id",
        "tax_id",
        coalesce("master_id", "id").alias("master_id"),
        coalesce("master_nome", "nome").alias("master_nome"),
        coalesce("members", lit(1)).alias("members"),
    )
