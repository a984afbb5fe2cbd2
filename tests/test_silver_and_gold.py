"""Tests for the side outputs and idempotency of the Silver and Gold jobs."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import month

from tallylake import Run
from tallylake.jobs.gold.sales_totals import SalesTotals
from tallylake.jobs.ingestion.landed_files import ResponseFileSource
from tallylake.jobs.ingestion.mirrors import (
    get_customer_mirror,
    extract_customers_from_responses,
    extract_customers_from_bronze,
    get_statement_mirror,
)
from tallylake.jobs.publishing import publish
from tallylake.jobs.quality import columns, rules
from tallylake.jobs.quality.products import (
    DataProduct,
    Expectation,
    SourceFreshnessChecker,
    check_product,
    build_results_df,
)
from tallylake.jobs.silver.entities import TITLES, Entity, refine
from tallylake.jobs.silver.invoices import refine_invoice_lines
from tallylake.session import create_local_dataframe
from tallylake.sources.folders import ParquetExport
from tallylake.storage.logs import JOB_LOG_ENTITY, QUALITY_LOG_ENTITY
from tallylake.storage.tables import Table
from tests.support.exports import arrow_table
from tests.support.rows import (
    REFERENCE_TIME,
    at,
    get_parquet_mtimes,
    replies,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def tables(spark, export_folder):
    return ParquetExport(spark, export_folder("awkward"))


def invoices(spark, *versions):
    """Build Bronze invoices from (number, company, invoice date, amount, load time) tuples."""
    rows = [
        (
            number,
            company,
            None,
            invoice_date,
            None,
            amount,
            None,
            at(extracted_at),
            "faturas",
        )
        for number, company, invoice_date, amount, extracted_at in versions
    ]
    return spark.createDataFrame(arrow_table("bronze_invoices", rows))


def read_log(lake, entity):
    return lake.table("forge", entity).read()


def test_refine_is_idempotent_for_silver_and_quarantine(lake, run, tables):
    for _ in range(2):
        valid_ids = values(refine(lake, run, TITLES, tables), "titulo")
        quarantine_df = lake.table("silver", "titulos_quarentena").read()
        assert valid_ids == ["P1", "R1", "R2", "R3", "R6"]
        assert collect_sorted_tuples(quarantine_df, "titulo", "valor", "reason") == [
            ("P2", ".5", "unreadable valor, data_vencimento"),
            ("R4", "1", "unreadable data_vencimento"),
            ("R5", "1e+16", "unreadable valor"),
            ("R7", "1.5\n", "unreadable valor"),
        ]
    log_df = read_log(lake, JOB_LOG_ENTITY).filter("table_name = 'slv_fin_titulos'")
    assert (
        collect_sorted_tuples(log_df, "status", "rows_processed")
        == [("STARTED", None)] * 2 + [("SUCCESS", 5)] * 2
    )


def test_refine_fills_missing_columns_with_null_and_quarantines_null_keys(
    spark, lake, run
):
    entity = Entity(
        "raw", "things", ["k"], {"n": "amount", "note": "text"}, {"n": "a.b"}, ["n"]
    )
    rows = [
        ("x", "1", REFERENCE_TIME),
        (None, "2", REFERENCE_TIME),
        (None, "3", REFERENCE_TIME),
    ]
    raw_df = create_local_dataframe(
        spark, rows, "k string, `a.b` string, _extracted_at timestamp"
    )
    assert collect_sorted_tuples(refine(lake, run, entity, {"raw": raw_df})) == [
        ("x", Decimal(1), None)
    ]
    quarantine_df = lake.table("silver", "things_quarentena").read()
    assert values(quarantine_df, "reason") == ["unreadable k"] * 2


def test_entity_rejects_unknown_reader_or_undeclared_column():
    with pytest.raises(ValueError, match="Unknown readers"):
        Entity("raw", "things", ["k"], {"n": "money"})
    with pytest.raises(ValueError, match="not declared"):
        Entity("raw", "things", ["k"], {"n": "text"}, required=["m"])


def test_invoices_with_malformed_lines_are_quarantined(lake, run, tables):
    refine_invoice_lines(lake, run, tables["bronze_invoices"])
    quarantine_df = lake.table("silver", "itens_fatura_quarentena").read()
    assert collect_sorted_tuples(quarantine_df, "numero", "itens") == [
        ("N2", "[{'Produto': 'P'}]"),
        ("N3", '[{"Produto":"P"'),
        ("N4", '{"Produto":"P"}'),
        ("N6", '[{"Produto":7}] x'),
    ]


def test_malformed_response_bodies_are_preserved(spark, tmp_path):
    # Synthetic bodies: one valid, one multiline and truncated, one null.
    bodies = ['{\n"Data": {}}', '{"Data":\r\n[{"é', None]
    source = ResponseFileSource(spark, str(tmp_path / "landed"))
    source.land(replies(spark, [("env", "pedidos", "", 200, body) for body in bodies]))
    assert collect_sorted_tuples(source.unsound(), "reply_id", "body") == [
        (2, bodies[1]),
        (3, None),
    ]


def test_publishing_logs_rows_read_and_written(spark, lake, run):
    publish(lake, run, "silver", "things", spark.range(2), source=spark.range(5))
    success_log_df = read_log(lake, JOB_LOG_ENTITY).filter("status = 'SUCCESS'")
    assert collect_sorted_tuples(success_log_df, "rows_read", "rows_processed") == [
        (5, 2)
    ]


def test_check_product_reports_violations_for_each_expectation(spark):
    expectations = Expectation("not_null", ("k", "gone")), Expectation("unique", ("k",))
    expectations += Expectation("schema"), Expectation("freshness")
    product = DataProduct(
        "x", "gold", "x", "team", "k int, v int, gone date", ("source",), expectations
    )
    df = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (1, "b"), (None, "c")], "k int, v string"
    )
    results = check_product(
        product, df, SourceFreshnessChecker({"source": invoices(spark)}, REFERENCE_TIME)
    )
    assert collect_sorted_tuples(
        build_results_df(spark, results), "test", "violations"
    ) == [
        ("freshness", 1),
        ("not_null", 1),
        ("schema", 2),
        ("unique", 1),
    ]


def test_checks_append_to_quality_log_and_store_violations(lake, run, tables):
    columns.check_required(lake, run, tables)
    columns.check_schema(
        lake, run, "titles", tables["bronze_titles"], {"valor": "decimal"}
    )
    rules.check_signs(lake, run, tables)
    check_counts_df = read_log(lake, QUALITY_LOG_ENTITY).groupBy("test").count()
    assert collect_sorted_tuples(check_counts_df) == [
        ("non_negative", 4),
        ("required", 11),
        ("schema", 10),
    ]
    assert collect_sorted_tuples(
        read_log(lake, rules.VIOLATIONS_ENTITY), "rule", "key"
    ) == [
        ("company_day", "/2025-05-31"),
        ("invoice", "N2"),
        ("statement", "-1"),
        ("statement", "3"),
        ("title", "R3"),
    ]


def test_customer_merge_is_idempotent(lake, run, tables):
    mirror = get_customer_mirror(lake)
    mirror.merge(extract_customers_from_bronze(tables["bronze_customers"]), Run())
    mirror.merge(extract_customers_from_responses(tables["api_replies"]), run)
    merged_rows = collect_sorted_tuples(mirror.read(run).drop("action"))
    mirror.merge(extract_customers_from_responses(tables["api_replies"]), run)
    assert collect_sorted_tuples(mirror.read(run).drop("action")) == merged_rows


def test_applying_cdc_changes_is_order_independent_and_idempotent(lake, tables):
    changes_df = tables["statement_changes"]
    mirror = get_statement_mirror(lake)
    mirror.apply(changes_df.filter("change_seq > 9"))
    mirror.load_snapshot(tables["invoice_statements"])
    for _ in range(2):
        mirror.apply(changes_df.filter("change_seq <= 9"))
        actual = collect_sorted_tuples(mirror.read(), "id_fatura_bruta", "last_seq")
        assert actual == [(-1, None), (2, -8), (4, None), (5, 2**62), (2**62, None)]


FIRST_BUILD = [
    ("A", "1", "5/1/2025", "10", "2025-01-06"),
    ("B", "1", "5/2/2025", "20", "2025-02-06"),
    ("C", "1", "5/3/2025", "30", "2025-03-06"),
    ("D", "1", "6/3/2025", "40", "2025-03-07"),
]
CORRECTIONS = [
    ("B", "2", "5/3/2025", "21", "2025-06-01"),
    ("A", "9", "1/1/2025", "1", "2024-01-01"),
]
EXPECTED_AFTER_CORRECTIONS = [
    ("1", date(2025, 1, 5), Decimal(10), 1),
    ("1", date(2025, 3, 5), Decimal(30), 1),
    ("1", date(2025, 3, 6), Decimal(40), 1),
    ("2", date(2025, 3, 5), Decimal(21), 1),
]


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(spark, lake):
    totals = SalesTotals.in_lake(lake, monthly=False)
    totals.apply(invoices(spark, *FIRST_BUILD))
    january_mtimes = get_parquet_mtimes(
        f"{totals.totals.folder}/partition_start=2025-01-01"
    )
    totals.apply(invoices(spark, *CORRECTIONS))
    assert collect_sorted_tuples(totals.read()) == EXPECTED_AFTER_CORRECTIONS
    assert (
        get_parquet_mtimes(f"{totals.totals.folder}/partition_start=2025-01-01")
        == january_mtimes
    )

    mtimes_before_replay = get_parquet_mtimes(lake.root)
    totals.apply(invoices(spark, *CORRECTIONS))
    assert get_parquet_mtimes(lake.root) == mtimes_before_replay

    totals.apply(invoices(spark, ("E", "3", "9/2/2025", "5", "2025-06-02")))
    assert values(totals.read().filter(month("data_ref") == 2), "empresa") == ["3"]


def test_refresh_aggregates_only_versions_in_affected_partitions(
    spark, lake, monkeypatch
):
    totals = SalesTotals.in_lake(lake, monthly=False)
    original_summed = SalesTotals._summed
    version_scans = []
    totals.apply(invoices(spark, *FIRST_BUILD))
    initial_mtimes = get_parquet_mtimes(totals.versions.folder)

    def summed_spy(self, versions_df):
        plan = versions_df._jdf.queryExecution().sparkPlan().toString()
        version_scans.extend(
            line for line in plan.splitlines() if self.versions.name in line
        )
        return original_summed(self, versions_df)

    monkeypatch.setattr(SalesTotals, "_summed", summed_spy)
    totals.apply(invoices(spark, *CORRECTIONS))
    assert version_scans and all(
        "PartitionFilters: [partition_start" in scan for scan in version_scans
    )
    assert initial_mtimes.items() < get_parquet_mtimes(totals.versions.folder).items()
    totals.compact()
    totals.apply(invoices(spark, *FIRST_BUILD, *CORRECTIONS))
    assert collect_sorted_tuples(totals.read()) == EXPECTED_AFTER_CORRECTIONS


def test_retracting_the_only_sale_empties_the_table(spark, lake):
    totals = SalesTotals.in_lake(lake, monthly=True)
    totals.apply(invoices(spark, FIRST_BUILD[0]))
    totals.apply(invoices(spark, ("A", "1", "5/1/2025", "n/d", "2025-06-01")))
    assert totals.read().isEmpty()


def test_refresh_can_be_retried_after_failure_between_writes(spark, lake, monkeypatch):
    totals = SalesTotals.in_lake(lake, monthly=False)
    totals.apply(invoices(spark, *FIRST_BUILD))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "append", lambda *args: 1 / 0)
        totals.apply(invoices(spark, *CORRECTIONS))
    totals.apply(invoices(spark, *CORRECTIONS))
    assert collect_sorted_tuples(totals.read()) == EXPECTED_AFTER_CORRECTIONS


def test_freshness_threshold_is_inclusive(spark):
    feed_df = invoices(
        spark,
        ("A", "1", "", "", "2025-06-30 22:00"),
        ("B", "2", "", "", "2025-06-30 21:59:59.5"),
    )
    freshness_df = rules.check_feed_freshness(
        [feed_df], REFERENCE_TIME, timedelta(hours=1)
    )
    assert collect_sorted_tuples(freshness_df, "age_seconds", "fresh") == [
        (3600, False),
        (3600, True),
    ]
