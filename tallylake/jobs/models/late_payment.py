"""Rank receivables by how likely they are to be paid late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    lit,
    log,
    log10,
)

from tallylake.jobs.gold.receivables import filter_receivables
from tallylake.jobs.models.scoring import with_probability
from tallylake.operators.skew import lookup
from tallylake.session import materialize

# Smooth each customer's late rate with this many pseudo-observations at the global rate, so that
# a short payment history carries little weight.
PRIOR_TITLES = 4


def late_payment_scores(
    titles: DataFrame, first_due: date, last_due: date
) -> DataFrame:
    """Score the receivables due in a date range, training only on those due before it.

    The features are the customer's historical late rate, the amount and the payment term.
    Training rows use a leave-one-out rate, so that, like new rows, they exclude their own label.
    """
    due_date = col("data_vencimento")
    term_months = date_diff(due_date, "data_emissao") / 30
    labelled_df = materialize(
        filter_receivables(titles)
        .dropna(subset=["valor", "data_emissao"])
        .filter(due_date <= last_due)
        .select(
            "titulo",
            "pessoa",
            (due_date < first_due).alias("is_past"),
            coalesce(col("data_pagamento") > due_date, lit(True)).alias("is_late"),
            log10(F.abs("valor") + 1).alias("size"),
            # asinh grows logarithmically in both directions, limiting the effect of outlier dates.
            asinh(term_months).alias("term"),
        ),
        "titles",
    )
    history_df = labelled_df.filter(col("is_past"))
    count_exprs = [count("*").alias("seen"), count_if("is_late").alias("late")]
    total_count, late_count = history_df.agg(*count_exprs).first()
    global_late_rate = (late_count + 1) / (total_count + 2)
    customer_stats_df = (
        history_df.dropna(subset="pessoa").groupBy("pessoa").agg(*count_exprs)
    )

    own_count = col("is_past").cast("int")
    other_late_count = coalesce(
        col("late") - own_count * col("is_late").cast("int"), lit(0)
    )
    other_count = coalesce(col("seen") - own_count, lit(0))
    late_rate = (other_late_count + PRIOR_TITLES * global_late_rate) / (
        other_count + PRIOR_TITLES
    )
    features_df = lookup(
        labelled_df, customer_stats_df, ["pessoa"], spread_by=["titulo"]
    ).withColumn("habit", log(late_rate / (1 - late_rate)))
    training_df = features_df.filter(col("is_past"))
    scoring_df = features_df.filter(~col("is_past"))
    predictions_df = with_probability(
        training_df, scoring_df, ["habit", "size", "term"], "is_late", "p_late"
    )
    return predictions_df.select("titulo", "is_late", "p_late")
