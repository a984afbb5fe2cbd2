"""Tests for Silver merges: retractions, replays, failure recovery and small-batch scan volume."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from tallylake.jobs.silver.dimensions import Dimension, conform_dimensions
from tallylake.jobs.silver.entities import INVOICES, refine
from tallylake.jobs.silver.invoices import refine_invoice_lines
from tallylake.queries.silver.entities import silver_conformed_dimensions
from tallylake.storage.key_index import KEY, ROWS_PER_PAGE, VERSION
from tallylake.storage.keyed import SEGMENT_COLUMN
from tallylake.storage.tables import Table
from tests.support.exports import arrow_table
from tests.support.rows import (
    at,
    get_parquet_mtimes,
    envelope,
    replies,
    collect_sorted_tuples,
    values,
)
from tests.test_silver_and_gold import invoices

FIRST_BATCH = [
    ("kept", "1", "5/1/2025", "1", "2025-05-01"),
    ("changed", "1", "5/1/2025", "2", "2025-05-01"),
    ("broken", "1", "5/1/2025", "4", "2025-05-01"),
    ("mended", "1", "5/1/2025", "n/d", "2025-05-01"),
    ("late", "1", "5/1/2025", "8", "2025-05-01"),
]
SECOND_BATCH = [
    ("changed", "1", "5/1/2025", "20", "2025-06-01"),
    ("broken", "1", "31/2/2025", "4", "2025-06-01"),
    ("mended", "1", "5/1/2025", "300", "2025-06-01"),
    ("late", "1", "5/1/2025", "n/d", "2025-04-01"),
    *[("new", "1", "5/1/2025", "5000", "2025-06-01")] * 2,
    (None, "1", "5/1/2025", "7", "2025-06-01"),
]


def make_invoices_with_lines(spark, extracted_at, **products_by_invoice):
    """Build one load of Bronze invoices. Each letter is a line item; ``?`` gives truncated JSON."""
    rows = []
    for number, product_names in products_by_invoice.items():
        lines_json = json.dumps(
            [
                {"Produto": name, "Quantidade": 2, "Valor": "1.5"}
                for name in product_names
            ]
        )
        itens = lines_json[:-1] if product_names == "?" else lines_json
        rows.append(
            (
                number,
                "1",
                "7",
                "5/1/2025",
                None,
                "3",
                itens,
                at(extracted_at),
                "faturas",
            )
        )
    return spark.createDataFrame(arrow_table("bronze_invoices", rows))


def stored(lake, entity="faturas"):
    tables = (lake.table("silver", name) for name in (entity, f"{entity}_quarentena"))
    return [
        collect_sorted_tuples(table.read().drop(SEGMENT_COLUMN)) for table in tables
    ]


def test_small_lookup_scan_stays_bounded_as_index_grows(spark, lake):
    index = lake.key_index("gold", "things")
    lookup_size = 50

    def make_keys(start, end):
        return spark.range(start, end).select(col("id").cast("string").alias(KEY))

    def count_scanned_rows():
        candidates_df = index.candidates(make_keys(0, lookup_size))
        assert len(candidates_df.collect()) == lookup_size
        scan_node = (
            candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        return scan_node.metrics().apply("numOutputRows").value()

    index.add(make_keys(0, 100_000).withColumn(VERSION, lit(1)))
    scanned_before_append = count_scanned_rows()
    for start in range(100_000, 1_000_000, 300_000):
        index.add(make_keys(start, start + 300_000).withColumn(VERSION, lit(1)))
    scanned_after_append = count_scanned_rows()
    assert index.compact() == 1_000_000
    assert (
        max(scanned_before_append, scanned_after_append, count_scanned_rows())
        <= 1.1 * lookup_size * ROWS_PER_PAGE
    )
    index.add(make_keys(0, 1).withColumn(VERSION, lit(2)))
    assert values(index.find(make_keys(0, 2000)), VERSION) == [1] * 1999 + [2]


def test_dimension_refresh_preserves_surrogate_keys_soft_deletes_and_is_idempotent(
    spark, lake, run, monkeypatch
):
    first_member = {"Código": " 01", "Descrição": "old"}
    second_member = {"Código": "1", "Razão Social": "nan"}
    bodies = [
        envelope(first_member, second_member, {"Descrição": "no code"}),
        '{"Data":{"Lista":[{"Código":"01"},{"Código":"01","Descricao":"new"},{"Código":"3"}]}}',
    ]
    responses_df = replies(
        spark, [("env", "filiais", "", 200, body) for body in bodies]
    )

    def conform(df):
        return conform_dimensions(lake, run, df, [Dimension("filiais", "dim_filial")])

    initial_keys = dict(
        collect_sorted_tuples(
            conform(responses_df.filter("reply_id = 1")), "codigo", "member_key"
        )
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *_, **__: 1 / 0)
        conform(responses_df)
    refreshed_rows = collect_sorted_tuples(
        conform(responses_df), "codigo", "member_key", "nome", "snapshots", "in_source"
    )
    assert [row[2:] for row in refreshed_rows] == [
        ("new", 2, True),
        (None, 1, False),
        (None, 1, True),
    ]
    assert (
        initial_keys.items() < {row[:2] for row in refreshed_rows}
        and len({row[1] for row in refreshed_rows}) == 3
    )
    mtimes_before_replay = get_parquet_mtimes(lake.location("silver"))
    conform(responses_df)
    assert get_parquet_mtimes(lake.location("silver")) == mtimes_before_replay
    quarantine_df = lake.table("silver", "dim_filial_quarentena").read()
    assert collect_sorted_tuples(quarantine_df, "reply_id", "record_pos", "reason") == [
        (1, 2, "no code")
    ]
