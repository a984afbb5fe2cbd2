"""Tests for data products: descriptor-driven quality checks and failure isolation."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest

from tallylake.jobs.gold.receivables import customer_statement
from tallylake.jobs.publishing import publish_products
from tallylake.jobs.quality.products import DataProduct, Expectation, ProductCatalog
from tallylake.jobs.silver.entities import TITLES
from tallylake.queries.catalog import all_statements
from tallylake.queries.gold.products import CORE_PRODUCTS, publish_gold_products
from tallylake.session import create_local_dataframe
from tallylake.storage.logs import JOB_LOG_ENTITY, QUALITY_LOG_ENTITY
from tests.support.compare import run_reference_sql
from tests.support.exports import arrow_table
from tests.support.rows import REFERENCE_TIME, collect_sorted_tuples

NUMBERS = DataProduct(
    "numbers",
    "gold",
    "numeros",
    "team",
    "id bigint",
    ("a", "b", "c"),
    (Expectation("freshness"),),
)


def test_updating_stored_descriptor_changes_quality_checks(spark, lake, run):
    age_hours = {"a": [24, -1], "b": [25, -1], "c": [2]}
    rows_by_source = {
        name: [(REFERENCE_TIME - timedelta(hours=age),) for age in age_hours[name]]
        for name in age_hours
    }
    sources = {
        name: create_local_dataframe(
            spark, rows_by_source[name], "_extracted_at timestamp"
        )
        for name in age_hours
    }

    def publish_and_collect_results():
        builders = {"numbers": lambda: spark.range(-2, 1)}
        results_df = publish_products(lake, run, [NUMBERS], builders, sources)
        return collect_sorted_tuples(results_df, "test", "checked", "violations")

    assert publish_and_collect_results() == [("freshness", 3, 1)]
    expectations = (*NUMBERS.tests, Expectation("non_negative", ("id",)))
    updated_product = replace(
        NUMBERS, version=2, tests=expectations, freshness_hours=3.0
    )
    ProductCatalog(lake).register([updated_product])
    assert publish_and_collect_results() == [
        ("freshness", 3, 2),
        ("non_negative", 3, 2),
    ]
    assert ProductCatalog(lake).read() == {"numbers": updated_product}
    assert lake.table("forge", QUALITY_LOG_ENTITY).read().count() == 3


def test_publish_isolates_failures_and_rejects_undeclared_products(spark, lake, run):
    valid_product = replace(NUMBERS, tests=(Expectation("schema"),))
    products = [valid_product, replace(valid_product, name="broken", entity="quebrado")]
    builders = {"broken": lambda: 1 / 0, "numbers": lambda: spark.range(0)}
    with pytest.raises(ValueError, match="No descriptor is stored for broken"):
        publish_products(lake, run, [valid_product], builders, {})
    with pytest.raises(ZeroDivisionError):
        publish_products(lake, run, products, builders, {})
    finished_jobs_df = (
        lake.table("forge", JOB_LOG_ENTITY).read().filter("status != 'STARTED'")
    )
    assert collect_sorted_tuples(finished_jobs_df, "table_name", "status") == [
        ("gld_fin_numeros", "SUCCESS"),
        ("gld_fin_quebrado", "ERROR"),
    ]
    results_df = lake.table("forge", QUALITY_LOG_ENTITY).read()
    assert collect_sorted_tuples(results_df, "test", "checked", "passed") == [
        ("schema", 0, True)
    ]


def test_gold_quality_results_match_reference_sql(spark, export_folder):
    export_dir, expected = export_folder("sf0.01"), []
    for product in CORE_PRODUCTS:
        rows = run_reference_sql(export_dir, all_statements()[product]).to_pylist()
        violation_counts = {
            "schema": 0,
            "unique": 0,
            "not_null": sum(None in row.values() for row in rows),
        }
        if "receita_total" in rows[0]:
            violation_counts["non_negative"] = sum(
                row["receita_total"] < 0 for row in rows
            )
        expected += [
            (product, check, len(rows), n, n == 0)
            for check, n in violation_counts.items()
        ]
    results = collect_sorted_tuples(publish_gold_products(spark, export_dir))
    assert [row for row in results if row[1] != "freshness"] == sorted(expected)
    assert len(results) == len(expected) + len(CORE_PRODUCTS)


def test_customer_statement_orders_charges_before_payments_with_running_balance(spark):
    titles = [
        ("b", "1", " c ", None, "2/1/2025", None, "2/1/2025", "10", "12"),
        ("a", "2", "c", None, "3/1/2025", None, "1/1/2025", "-5", "-5"),
        ("z", "1", "c", None, "2/1/2025", None, "9/1/2025", "1", "0"),
        ("x", "1", "c", None, None, None, "9/1/2025", "1", "1"),
    ]
    rows = [(*title, None, REFERENCE_TIME, "titulos_receber") for title in titles]
    bronze_df = spark.createDataFrame(arrow_table("bronze_titles", rows))
    assert collect_sorted_tuples(customer_statement(TITLES.conform(bronze_df))) == [
        ("c", 1, date(2025, 1, 1), "a", "payment", 5, 5),
        ("c", 2, date(2025, 1, 2), "b", "charge", 10, 15),
        ("c", 3, date(2025, 1, 2), "z", "charge", 1, 16),
        ("c", 4, date(2025, 1, 2), "b", "payment", -12, 4),
        ("c", 5, date(2025, 1, 3), "a", "charge", -5, -1),
    ]
