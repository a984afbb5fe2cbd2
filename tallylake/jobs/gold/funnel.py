"""Lead conversion and velocity metrics for the sales funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    struct,
    trunc,
    try_divide,
    when,
)

from tallylake.functions.dates import MICROSECONDS_PER_SECOND, micros_between, utc_date
from tallylake.functions.text import null_to_empty
from tallylake.jobs.silver.leads import LOST, PHASE_ORDER, WON, normalize_phases
from tallylake.operators.sequences import exact_median
from tallylake.session import materialize

_MICROSECONDS_PER_HOUR = 3600 * MICROSECONDS_PER_SECOND


def opportunity_funnel(phases: DataFrame) -> DataFrame:
    """Compute lead counts and median time to reach each phase, by monthly cohort and product.

    A lead's first row determines its cohort and product. Rows are deduplicated to the earliest
    entry per lead and phase first, so each window partition has at most one row per phase.
    """
    phase_entries = (
        normalize_phases(phases)
        .groupBy("id_lead", "fase")
        .agg(F.min(struct(*PHASE_ORDER, "tipo_produto")).alias("entry"))
        .withColumn("first", F.min("entry").over(Window.partitionBy("id_lead")))
    )
    cohort_entries = materialize(
        phase_entries.select(
            trunc(utc_date("first.data_inicio"), "month").alias("cohort"),
            null_to_empty("first.tipo_produto").alias("tipo_produto"),
            "fase",
            micros_between("first.data_inicio", "entry.data_inicio").alias("waited"),
            (col("entry") == col("first")).alias("is_first"),
        ),
        "funnel",
    )
    cohort_keys = ["cohort", "tipo_produto"]
    cohort_sizes = cohort_entries.groupBy(cohort_keys).agg(
        count_if("is_first").alias("all_leads")
    )
    return (
        exact_median(cohort_entries, [*cohort_keys, "fase"], "waited")
        .join(cohort_sizes, cohort_keys)
        .select(
            *cohort_keys,
            "fase",
            col("size").alias("leads"),
            (col("size") / col("all_leads")).alias("share"),
            (col("median") / _MICROSECONDS_PER_HOUR).alias("median_hours"),
        )
    )


def seller_results(phases: DataFrame) -> DataFrame:
    """Aggregate lead outcomes by seller, attributing each lead to its most recent seller."""
    attribution_order = when(col("id_usuario").isNotNull(), struct(*PHASE_ORDER))
    phase = col("fase")
    leads = (
        normalize_phases(phases)
        .groupBy("id_lead")
        .agg(
            max_by("id_usuario", attribution_order).alias("id_usuario"),
            F.max(when(phase.isin(WON, LOST), phase == WON)).alias("won"),
        )
    )
    won_count = count_if("won")
    return (
        leads.dropna(subset="id_usuario")
        .groupBy("id_usuario")
        .agg(
            count("*").alias("leads"),
            won_count.alias("won_leads"),
            count_if(~col("won")).alias("lost_leads"),
            try_divide(won_count, count("won")).alias("win_rate"),
        )
    )
