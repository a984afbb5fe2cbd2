"""Tests that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallylake.queries.catalog import all_statements
from tallylake.queries.gold.sales import approx_active_customers
from tallylake.queries.monitoring.reports import approx_fetch_latency
from tallylake.queries.quality.checks import approx_column_profile
from tests.support.compare import run_reference_sql
from tests.support.rows import collect_sorted_tuples


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def folder(request, export_folder):
    return export_folder(request.param)


def query_exact_results(folder, statement_name):
    rows = run_reference_sql(folder, all_statements()[statement_name]).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def is_close(estimate, truth):
    return abs(estimate - truth) <= max(0.05 * truth, 2 if truth else 0)


def test_approx_active_customers_within_tolerance(spark, folder):
    approx_rows = collect_sorted_tuples(approx_active_customers(spark, folder))
    for approx, exact in zip(
        approx_rows, query_exact_results(folder, "exact_active_customers"), strict=True
    ):
        assert approx[:2] == exact[:2] and all(map(is_close, approx[2:], exact[2:]))


def test_approx_column_profile_within_tolerance(spark, folder):
    approx_rows = collect_sorted_tuples(approx_column_profile(spark, folder))
    for approx, exact in zip(
        approx_rows, query_exact_results(folder, "exact_column_profile"), strict=True
    ):
        assert approx[:-1] == exact[:-1] and is_close(approx[-1], exact[-1])


def test_approx_fetch_latency_within_rank_tolerance(spark, folder):
    approx_rows = collect_sorted_tuples(approx_fetch_latency(spark, folder))
    groups = query_exact_results(folder, "sorted_fetch_latencies")
    for row, (*group_keys, latencies) in zip(approx_rows, groups, strict=True):
        count = len(latencies)
        assert list(row[:4]) == [*group_keys, count, latencies[-1]]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
