"""Predict a lead's conversion probability from its first phase."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, struct, when

from tallylake.functions.dates import seconds_between
from tallylake.functions.text import label
from tallylake.jobs.models.scoring import with_probability
from tallylake.jobs.silver.leads import LOST, PHASE_ORDER, WON
from tallylake.session import materialize

FEATURES = ("channel", "product", "seller", "response", "response_unknown")


def lead_conversion_scores(phases: DataFrame, since: datetime) -> DataFrame:
    """Score the leads that started at or after ``since``, training on earlier won or lost leads.

    Features come only from a lead's first phase: channel, product, seller and phase duration.
    ``won`` is null while a lead is still open.
    """
    duration_hours = seconds_between("data_inicio", "data_final") / 3600
    log_duration = when(duration_hours >= 0, log1p(duration_hours))
    phase_features = struct(
        *PHASE_ORDER,
        label("situacao_original").alias("channel"),
        label("tipo_produto").alias("product"),
        col("id_usuario").cast("string").alias("seller"),
        log_duration.alias("response"),
        log_duration.isNull().alias("response_unknown"),
    )
    phase = label("situacao")
    leads_df = materialize(
        phases.dropna(subset=["id_lead", "data_inicio"])
        .groupBy("id_lead")
        .agg(
            F.min(phase_features).alias("first"),
            F.max(when(phase.isin(WON, LOST), phase == WON)).alias("won"),
        )
        .select("id_lead", "won", "first.*"),
        "leads",
    )
    is_new = col("data_inicio") >= since
    training_df = leads_df.filter(~is_new).dropna(subset="won")
    predictions_df = with_probability(
        training_df, leads_df.filter(is_new), FEATURES, "won", "p_won"
    )
    return predictions_df.select("id_lead", "won", "p_won")
