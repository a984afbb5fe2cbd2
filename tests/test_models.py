"""Tests for model accuracy on held-out data and for target leakage."""

from __future__ import annotations

import math
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, trim, upper, when
from tallylake.jobs.models.late_payment import late_payment_scores
from tallylake.jobs.models.lead_conversion import lead_conversion_scores
from tallylake.jobs.models.revenue import forecast_revenue, forecast_totals
from tallylake.jobs.silver.entities import INVOICES, TITLES
from tallylake.queries.models.backtests import (
    late_payment_model,
    lead_conversion_model,
    revenue_forecast,
)
from tallylake.session import create_local_dataframe
from tallylake.sources.folders import ParquetExport
from tests.support import exports
from tests.support.rows import REFERENCE_TIME, at, collect_sorted_tuples, values

NEW_YEAR = date(2025, 1, 1)
FORECAST_START = date(2025, 6, 2)


def area_under_roc(scores_and_labels):
    """Return the ROC AUC: the probability that a positive outranks a negative (ties count half)."""
    negatives = area = positives = 0
    for _, tied_pairs in groupby(sorted(scores_and_labels), key=lambda pair: pair[0]):
        labels = [label for _, label in tied_pairs]
        area += labels.count(True) * (negatives + labels.count(False) / 2)
        positives = positives + labels.count(True)
        negatives = negatives + labels.count(False)
    return area / (positives * negatives)


def test_late_payment_model_meets_auc_threshold(spark, export_folder):
    scored_df = late_payment_model(spark, export_folder("sf0.1"))
    assert area_under_roc(collect_sorted_tuples(scored_df, "p_late", "is_late")) >= 0.65


def test_lead_conversion_model_meets_auc_threshold(spark, export_folder):
    labeled_df = lead_conversion_model(spark, export_folder("sf0.1")).dropna(
        subset="won"
    )
    assert area_under_roc(collect_sorted_tuples(labeled_df, "p_won", "won")) >= 0.70


def test_late_payment_scores_have_no_target_leakage(spark, export_folder):
    titles_df = TITLES.conform(
        ParquetExport(spark, export_folder("sf0.001"))["bronze_titles"]
    )
    masked_payment_date = when(col("data_vencimento") < NEW_YEAR, col("data_pagamento"))
    baseline_scores, masked_scores = (
        collect_sorted_tuples(
            late_payment_scores(df, NEW_YEAR, date(2025, 5, 31)), "titulo", "p_late"
        )
        for df in (
            titles_df,
            titles_df.withColumn("data_pagamento", masked_payment_date),
        )
    )
    assert baseline_scores and baseline_scores == masked_scores


def test_lead_scores_have_no_target_leakage(spark, export_folder):
    phases_df = ParquetExport(spark, export_folder("sf0.001"))["opportunity_phases"]
    cutoff = at("2025-01-01")
    baseline_scores_df = lead_conversion_scores(phases_df, cutoff)
    is_outcome = upper(trim("situacao")).isin("GANHO", "PERDIDO")
    should_mask = (
        col("id_lead").isin(values(baseline_scores_df, "id_lead")) & is_outcome
    )
    masked_phases_df = phases_df.withColumn(
        "situacao", when(~should_mask, col("situacao"))
    )
    masked_scores_df = lead_conversion_scores(masked_phases_df, cutoff)
    assert collect_sorted_tuples(
        baseline_scores_df, "id_lead", "p_won"
    ) == collect_sorted_tuples(masked_scores_df, "id_lead", "p_won")
    assert set(values(masked_scores_df, "won")) == {None}


def test_revenue_forecast_has_no_target_leakage(spark, export_folder):
    invoices_df = INVOICES.conform(
        ParquetExport(spark, export_folder("sf0.001"))["bronze_invoices"]
    )
    baseline_forecast_df = forecast_revenue(invoices_df, FORECAST_START, 28)
    history_df = invoices_df.filter(col("data_fatura") < FORECAST_START)
    history_only_forecast_df = forecast_revenue(history_df, FORECAST_START, 28)
    assert values(baseline_forecast_df, "forecast") == pytest.approx(
        values(history_only_forecast_df, "forecast")
    )


def test_forecast_includes_companies_with_only_old_sales(spark):
    rows = [
        ("new", date(2025, 6, 1)),
        ("new", date(2025, 5, 26)),
        ("old", date(2023, 1, 2)),
    ]
    invoices_df = create_local_dataframe(
        spark, rows, "empresa string, data_fatura date"
    )
    forecast_df = forecast_revenue(
        invoices_df.withColumn("valor_total", lit(100)), FORECAST_START, 7
    )
    assert sum(values(forecast_df.filter("empresa = 'old'"), "forecast")) > 0


def test_forecast_totals_captures_trend_and_weekly_seasonality():
    def true_total(day):
        return (100 + day // 7) * [3, 2, 2, 2, 1, 0, 0][day % 7]

    history = {day: true_total(day) for day in range(-143, 0) if true_total(day)}
    assert forecast_totals(history, 14) == pytest.approx(
        list(map(true_total, range(14))), rel=0.005
    )
    assert forecast_totals({}, 2) == forecast_totals({-1: 5.0, -2: -5.0}, 2) == [0, 0]


def test_new_customer_scores_between_prompt_and_late_payers(spark, tmp_path):
    def make_title_row(title_id, customer, year, payment_day):
        dates = (f"1/2/{year}", f"3/3/{year}", payment_day and f"{payment_day}/{year}")
        return (
            title_id,
            "1",
            customer,
            None,
            *dates,
            "10",
            None,
            None,
            REFERENCE_TIME,
            "titulos_receber",
        )

    payment_history = {
        "prompt": ["3/3"] * 9 + ["4/3"],
        "slow": ["2/3", None] + ["9/3"] * 8,
        None: ["x"],
    }
    training_rows = [
        make_title_row(f"{customer}{n}", customer, 2024, payment_day)
        for customer, payments in payment_history.items()
        for n, payment_day in enumerate(payments)
    ]
    customers = ["prompt", "new", "slow", "nan"]
    scoring_rows = [
        make_title_row(customer, customer, 2025, None) for customer in customers
    ]
    export_dir = exports.write(
        tmp_path / "export",
        {"bronze_titles": training_rows + training_rows[:3] + scoring_rows},
    )
    scores = dict(
        collect_sorted_tuples(late_payment_model(spark, export_dir), "titulo", "p_late")
    )
    assert 0 < scores["prompt"] < scores["new"] == scores["nan"] < scores["slow"] < 1


def test_lead_model_learns_channel_conversion_rates(spark, tmp_path):
    def make_lead_rows(lead_id, channel, start, outcome):
        initial_phase = (
            lead_id * 2,
            lead_id,
            "novo",
            at(start),
            None,
            channel,
            None,
            None,
            None,
        )
        return [
            initial_phase,
            (
                lead_id * 2 + 1,
                lead_id,
                outcome,
                REFERENCE_TIME,
                None,
                None,
                None,
                None,
                7,
            ),
        ]

    outcomes_by_channel = {
        "Indicação": ["ganho"] * 8 + ["perdido"] * 2,
        "Lista": ["GANHO"] + ["PERDIDO"] * 9,
    }
    training_leads = [
        (channel, "2024-05-01", outcome)
        for channel, outcomes in outcomes_by_channel.items()
        for outcome in outcomes
    ]
    scoring_leads = [
        (channel, "2025-01-01", None)
        for channel in (" INDICAÇÃO", "unheard of", "lista")
    ]
    rows = [
        row
        for n, lead in enumerate(scoring_leads + training_leads)
        for row in make_lead_rows(n, *lead)
    ]
    export_dir = exports.write(tmp_path / "export", {"opportunity_phases": rows})
    referral_score, unknown_score, list_score = (
        p for _, _, p in collect_sorted_tuples(lead_conversion_model(spark, export_dir))
    )
    assert 0 < list_score < 0.2 < unknown_score < 0.7 < referral_score < 1
