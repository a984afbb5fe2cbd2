"""Detect coverage gaps and prematurely closed slices in the checkpoint ledger."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_diff,
    date_sub,
    lead,
    lit,
    max_by,
    when,
)

from tallylake.functions.dates import utc_date
from tallylake.functions.text import null_to_empty
from tallylake.operators.envelopes import with_verdict
from tallylake.plans.endpoints import INCREMENTAL_ENDPOINTS
from tallylake.plans.requests import with_periods
from tallylake.plans.slicing import Grain
from tallylake.run import Run
from tallylake.session import materialize
from tallylake.sources.api import filter_by_endpoints
from tallylake.storage.ledger import (
    SLICE_KEY_COLUMNS,
    Ledger,
    get_closed_slices,
    get_slice_progress,
)


def find_coverage_gaps(entries: DataFrame, today: date) -> DataFrame:
    """Return the open date ranges between each daily series' first closed day and ``today``.

    A series has at most one row per calendar day, which bounds the size of its window partition.
    """
    daily_slicers = {
        name: s for name, s in INCREMENTAL_ENDPOINTS.items() if s.grain is Grain.DAY
    }
    closed_days = (
        with_periods(
            get_closed_slices(filter_by_endpoints(entries, daily_slicers)),
            daily_slicers,
        )
        .filter(col("period_start") <= today)
        .withColumn("codigo", null_to_empty("codigo"))
    )
    series_keys = ["environment", "endpoint", "codigo"]
    next_start = lead("period_start").over(
        Window.partitionBy(*series_keys).orderBy("period_start")
    )
    gaps = closed_days.select(
        *series_keys,
        date_add("period_start", 1).alias("gap_start"),
        date_sub(coalesce(next_start, lit(today + timedelta(days=1))), 1).alias(
            "gap_end"
        ),
    )
    return gaps.filter(col("gap_start") <= col("gap_end")).withColumns(
        {
            "days": date_diff("gap_end", "gap_start") + 1,
            "is_trailing": col("gap_end") == today,
        }
    )


def find_premature_slices(entries: DataFrame) -> DataFrame:
    """Return closed slices that have no period or were closed before their period ended."""
    period_end = col("period_end")
    return (
        with_periods(get_closed_slices(entries))
        .filter(period_end.isNull() | (utc_date("last_success") <= period_end))
        .select(*SLICE_KEY_COLUMNS, "period_end", "last_success")
    )


def reopen_premature(ledger: Ledger, run: Run) -> DataFrame:
    """Reopen and return prematurely closed slices so the next load gets late-arriving records."""
    premature_slices = materialize(find_premature_slices(ledger.entries()), "premature")
    if not premature_slices.isEmpty():
        ledger.reopen(premature_slices, run)
    return premature_slices


def reconcile_with_replies(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each endpoint's slices by checkpoint status and whether they have a valid response.

    Closed slices without a valid response indicate data loss. Open slices with one can be loaded
    from the archive, and ``records_waiting`` is their total record count.
    """
    valid_response_id = when(col("error").isNull(), col("reply_id"))
    record_counts = (
        with_verdict(filter_by_endpoints(responses, INCREMENTAL_ENDPOINTS))
        .groupBy(*SLICE_KEY_COLUMNS)
        .agg(max_by("records", valid_response_id).alias("records"))
    )
    progress = get_slice_progress(filter_by_endpoints(entries, INCREMENTAL_ENDPOINTS))
    slices = progress.join(record_counts, SLICE_KEY_COLUMNS, "full").fillna(
        {"is_closed": False}
    )
    is_closed = col("is_closed")
    has_response = col("records").isNotNull()
    return slices.groupBy("environment", "endpoint").agg(
        count_if(is_closed & has_response).alias("closed_backed"),
        count_if(is_closed & ~has_response).alias("closed_unbacked"),
        count_if(~is_closed & has_response).alias("open_backed"),
        count_if(~is_closed & ~has_response).alias("open_unbacked"),
        F.sum(when(~is_closed & has_response, col("records")).otherwise(0)).alias(
            "records_waiting"
        ),
    )
