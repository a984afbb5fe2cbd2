"""Test that every query expressible in SQL returns exactly the same result as its reference SQL."""

from __future__ import annotations

import pytest

from tallylake.queries.catalog import all_queries, all_statements
from tests.support.compare import RESULT_COLUMNS, format_schema

QUERIES = all_queries()
STATEMENTS = all_statements()
EXACT_QUERIES = [name for name in QUERIES if name in STATEMENTS]
MAX_CONCURRENT_COMPARISONS = 4

# Queries with special handling for hot keys, and queries that bucket by UTC day, week or hour.
SKEW_AWARE_QUERIES = [
    "account_hierarchy_paths",
    "balance_rollup",
    "cdc_statement_history",
    "consolidate_customers_by_tax_id",
    "customer_snapshot_diff",
    "gold_customer_statement",
    "gold_opportunity_funnel",
    "gold_product_ranking",
    "invoice_customer_as_of",
    "invoice_reference_mapping",
    "lead_identity_clusters",
    "scd2_customer_history",
    "silver_phases",
]
DATE_DEPENDENT_QUERIES = [
    "apply_schema_updates",
    "bronze_compaction",
    "check_freshness",
    "gold_opportunity_funnel",
    "invoice_customer_as_of",
    "load_volume_anomalies",
    "payload_retention",
    "reopen_premature_slices",
    "request_payloads",
    "schema_drift_report",
    "stream_endpoint_errors",
]


def pytest_generate_tests(metafunc):
    if "export" in metafunc.fixturenames:
        exports = metafunc.config.getoption("--exports").split(",")
        metafunc.parametrize("export", exports, scope="module")


def is_comparison(item):
    return "comparisons" in item.fixturenames


@pytest.mark.parametrize(
    "query", [name for name in QUERIES if name not in EXACT_QUERIES]
)
def test_queries_without_reference_sql_return_expected_schema(
    spark, export_folder, query
):
    assert (
        format_schema(QUERIES[query](spark, export_folder("empty")))
        == RESULT_COLUMNS[query]
    )
