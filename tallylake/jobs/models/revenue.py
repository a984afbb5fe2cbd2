"""Forecast daily revenue top-down: forecast the total, then allocate it by company share."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_diff,
    lit,
    posexplode,
    try_divide,
    when,
)

from tallylake.functions.text import TOTAL_TYPE, total
from tallylake.jobs.gold.sales import sales
from tallylake.session import materialize

# Half-life of the weights on daily totals when fitting the trend and weekly seasonality.
TOTAL_HALF_LIFE_DAYS = 365
# Weeks of history at which the trend slope is shrunk by half.
TREND_PRIOR_WEEKS = 4
# Half-life of the weights on sales when computing each company's revenue share.
SHARE_HALF_LIFE_DAYS = 90


def forecast_revenue(invoices: DataFrame, start: date, days: int) -> DataFrame:
    """Return forecast and ``actual`` revenue per company for ``days`` days from ``start``.

    The model is fitted on all sales before ``start`` and no others. A single company's sales are
    too sparse and noisy to estimate trend or weekly seasonality, so both are fitted to the totals
    across companies.
    """
    offset = col("offset")
    daily_df = materialize(
        sales(invoices)
        .dropna(subset="empresa")
        .groupBy("empresa", date_diff("data_fatura", lit(start)).alias("offset"))
        .agg(total("valor_total").alias("revenue"))
        .filter(offset < days),
        "revenue",
    )
    is_history = offset < 0
    history_df = (
        daily_df.filter(is_history)
        .groupBy("offset")
        .agg(F.sum("revenue").cast("double"))
    )
    totals = dict(history_df.collect())
    weighted_total = sum(
        2 ** (day / SHARE_HALF_LIFE_DAYS) * totals[day] for day in sorted(totals)
    )

    weighted_revenue = F.pow(lit(2), offset / SHARE_HALF_LIFE_DAYS) * col("revenue")
    share = try_divide(F.sum(when(is_history, weighted_revenue)), lit(weighted_total))
    shares_df = (
        daily_df.groupBy("empresa")
        .agg(
            coalesce(share, lit(0.0)).alias("share"),
            F.min("offset").alias("first_sale"),
        )
        .filter(col("first_sale") < 0)
    )
    predicted_totals = lit(forecast_totals(totals, days))
    return (
        shares_df.select(
            "empresa", "share", posexplode(predicted_totals).alias("offset", "expected")
        )
        .join(daily_df.filter(offset >= 0), ["empresa", "offset"], "left")
        .select(
            "empresa",
            date_add(lit(start), offset).alias("data_ref"),
            coalesce("revenue", lit(0)).cast(TOTAL_TYPE).alias("actual"),
            (col("share") * col("expected")).alias("forecast"),
        )
    )


def forecast_totals(totals: Mapping[int, float], days: int) -> list[float]:
    """Forecast offsets 0 to ``days`` - 1 from daily totals keyed by negative day offset.

    The model is a linear trend with multiplicative day-of-week seasonality. Both are fitted to
    every day since the first sale, with exponentially decaying weights. The slope is shrunk
    towards 0, so a short history gives an almost flat trend.
    """
    if not totals:
        return [0.0] * days
    offsets = np.arange(min(totals), 0)
    revenue = np.array([totals.get(day, 0.0) for day in offsets])
    weights = 2 ** (offsets / TOTAL_HALF_LIFE_DAYS)
    weekday = offsets % 7
    trend_features = np.stack([np.ones(len(offsets)), offsets // 7], axis=1)
    ridge_penalty = np.diag([0, 7 * TREND_PRIOR_WEEKS**3 / 12])
    trend_coefs, seasonality = np.array([1.0, 0.0]), np.ones(7)
    # Fit the trend and seasonality by alternating least squares.
    for _ in range(20):
        trend = trend_features @ trend_coefs
        numerator, denominator = (
            np.bincount(weekday, weights * trend * y, 7) for y in (revenue, trend)
        )
        seasonality = np.divide(
            numerator, denominator, out=np.zeros(7), where=denominator > 0
        )
        if not seasonality.any():
            return [0.0] * days
        seasonality /= np.sqrt(np.mean(seasonality**2))
        design_matrix = trend_features * seasonality[weekday, None]
        normal_matrix = (design_matrix.T * weights) @ design_matrix + ridge_penalty
        trend_coefs = np.linalg.solve(
            normal_matrix, design_matrix.T @ (weights * revenue)
        )
    return [
        float(max(trend_coefs @ [1, day // 7], 0) * seasonality[day % 7])
        for day in range(days)
    ]
