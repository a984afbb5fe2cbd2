"""Tests for request planning: date ranges, slices and their keys."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallylake.plans.endpoints import INCREMENTAL_ENDPOINTS
from tallylake.plans.periods import DateRange
from tallylake.plans.requests import resolve_company_codes, plan_requests, with_periods
from tallylake.plans.slicing import PeriodSlicer, make_iso_week_slicer
from tallylake.queries.planning.requests import company_codes_or_fallback
from tallylake.session import create_local_dataframe
from tests.support.rows import physical_plan, replies, collect_sorted_tuples, values

TODAY = date(2025, 6, 30)
LEAP_DAY_RANGE = DateRange(date(2024, 2, 28), date(2024, 3, 1))


@pytest.fixture
def companies(spark):
    rows = [("a", "0001"), ("a", "0001"), ("a", "0_2"), ("a", None)]
    return resolve_company_codes(
        create_local_dataframe(spark, rows, "environment string, codigo string")
    )


def keys(companies_df, date_range, endpoint):
    plan_df = plan_requests(
        companies_df, date_range, {endpoint: INCREMENTAL_ENDPOINTS[endpoint]}
    )
    return values(plan_df, "parameter_key")


def test_date_range_uses_explicit_bounds_only_when_both_are_given():
    assert DateRange.resolve(TODAY, 3) == DateRange(date(2025, 6, 27), TODAY)
    assert DateRange.resolve(TODAY, start="1/1/2025") == DateRange(
        date(2025, 5, 31), TODAY
    )
    assert (
        DateRange.resolve(TODAY, start="28/2/2024", end=date(2024, 3, 1))
        == LEAP_DAY_RANGE
    )


@given(st.dates(date(1900, 1, 8), date(2099, 1, 1)), st.integers(0, 400))
def test_whole_weeks_expands_range_to_nearest_week_boundaries(start, length):
    weeks = DateRange(start, start + timedelta(length)).whole_weeks()
    assert (weeks.start.isoweekday(), weeks.end.isoweekday()) == (1, 7)
    assert (
        0 <= (start - weeks.start).days < 7
        and 0 <= (weeks.end - start).days - length < 7
    )


def test_parameter_keys_match_endpoint_grain(companies):
    assert keys(companies, LEAP_DAY_RANGE, "pedidos") == [
        "20240228",
        "20240229",
        "20240301",
    ]
    monthly_keys = ["0001_202402", "0001_202403", "0_2_202402", "0_2_202403"]
    assert keys(companies, LEAP_DAY_RANGE, "saldos") == monthly_keys
    assert len(keys(companies, LEAP_DAY_RANGE, "faturas")) == 6
    assert keys(companies, LEAP_DAY_RANGE, "fornecedores") == ["todos"]


def test_plan_is_empty_when_start_is_after_end(companies):
    inverted_range = DateRange(date(2025, 6, 20), date(2025, 6, 10))
    assert plan_requests(companies, inverted_range, INCREMENTAL_ENDPOINTS).isEmpty()


def test_parameter_key_round_trips_company_and_period(companies):
    plan_df = plan_requests(
        companies, DateRange(date(2023, 12, 30), TODAY), INCREMENTAL_ENDPOINTS
    )
    columns = ["endpoint", "parameter_key", "codigo", "period_start", "period_end"]
    assert collect_sorted_tuples(
        with_periods(plan_df.select(columns[:2])), *columns
    ) == collect_sorted_tuples(plan_df, *columns)


def test_plan_groups_daily_requests_into_weekly_slices(companies):
    slicers = {
        "pedidos": make_iso_week_slicer(INCREMENTAL_ENDPOINTS["pedidos"]),
        "fixed": PeriodSlicer(parameters={"Lote": "1"}),
    }
    plan_df = plan_requests(
        companies, DateRange(date(2024, 12, 31), date(2025, 1, 6)), slicers
    )
    slice_sizes_df = plan_df.groupBy("slice_key").agg(
        count("*"), F.min("parameter_key")
    )
    assert collect_sorted_tuples(slice_sizes_df) == [
        ("", 1, ""),
        ("2025-W01", 7, "20241230"),
        ("2025-W02", 7, "20250106"),
    ]
    assert values(plan_df.filter("endpoint = 'fixed'"), "payload") == ['{"Lote":"1"}']


def test_plan_requests_uses_no_join(companies, capsys):
    plan_df = plan_requests(companies, LEAP_DAY_RANGE, INCREMENTAL_ENDPOINTS)
    assert "Join" not in physical_plan(plan_df, capsys)


def test_missing_company_table_uses_fallback_codes(spark, tmp_path):
    replies(spark, [("a", "e", "", 200, "")]).write.parquet(
        str(tmp_path / "api_replies.parquet")
    )
    actual = collect_sorted_tuples(company_codes_or_fallback(spark, str(tmp_path)))
    assert actual == [("a", code, True) for code in ("0001", "0002", "0003")]
