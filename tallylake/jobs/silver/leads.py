"""Phase sequencing and identity resolution for sales leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallylake.functions.text import label
from tallylake.operators.components import connected_components
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.sequences import (
    NEXT,
    RUNNING,
    SEGMENT,
    with_sequence_columns,
    segment_hot_keys,
)
from tallylake.operators.skew import lookup

PHASES_ENTITY = "fases_oportunidade"

PHASE_ORDER = ["data_inicio", "id_fase_oportunidade"]
WON, LOST = "GANHO", "PERDIDO"


def normalize_phases(phases: DataFrame) -> DataFrame:
    """Normalize labels and drop rows that are missing a lead id, start time or phase."""
    labels = {"fase": label("situacao"), "tipo_produto": label("tipo_produto")}
    return phases.withColumns(labels).dropna(subset=["id_lead", "data_inicio", "fase"])


def deduplicate_and_order_phases(phases: DataFrame) -> DataFrame:
    """Deduplicate each lead's phases and number them chronologically.

    An end time that precedes its start time is set to null.
    """
    segmented = segment_hot_keys(normalize_phases(phases), ["id_lead"], "data_inicio")
    deduplicated = latest_per_key(
        segmented, ["id_lead", SEGMENT, "data_inicio", "fase"], ["id_fase_oportunidade"]
    )
    end_time = col("data_final")
    return with_sequence_columns(deduplicated, ["id_lead"], PHASE_ORDER).select(
        "id_fase_oportunidade",
        "id_lead",
        "fase",
        "tipo_produto",
        "data_inicio",
        when(end_time >= col("data_inicio"), end_time).alias("data_final"),
        col(RUNNING).cast("int").alias("phase_no"),
        col(NEXT).isNull().alias("is_latest"),
    )


def cluster_leads_by_identity(phases: DataFrame) -> DataFrame:
    """Cluster leads that are linked by shared fingerprints, directly or transitively.

    Each lead is linked only to the smallest lead id for its fingerprint, so the edge count is
    linear rather than quadratic in the number of leads that share a fingerprint.
    """
    fingerprint_col = "id_lead_fingerprint"
    lead_fingerprints = (
        phases.select("id_lead", fingerprint_col).dropna(subset="id_lead").distinct()
    )
    anchors = (
        lead_fingerprints.dropna()
        .groupBy(fingerprint_col)
        .agg(F.min("id_lead").alias("anchor"))
    )
    edges = lookup(
        lead_fingerprints, anchors, [fingerprint_col], spread_by=["id_lead"]
    ).select("id_lead", coalesce("anchor", "id_lead").alias("anchor"))
    components = connected_components(edges)
    clusters = components.groupBy("root").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup(components, clusters, ["root"], spread_by=["node"]).select(
        col("node").alias("id_lead"), "cluster_id", "cluster_size"
    )
