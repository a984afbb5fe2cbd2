"""Tests for relational table snapshots. JDBC tests use Derby embedded in the Spark JVM."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tallylake.jobs.ingestion.database_load import (
    DatabaseLoader,
    SnapshotResult,
    SnapshotTableConfig,
    SnapshotError,
)
from tallylake.queries.loads.database import balanced_read_ranges, phase_parallel_load
from tallylake.session import create_local_dataframe
from tallylake.sources.database import BalancedRanges, JdbcDatabase, Ranges
from tests.support.rows import get_parquet_mtimes, collect_sorted_tuples, values

ROWS = [
    (None, "no id", None),
    (-5, " 1.005 ", 1),
    (3, "nan", 2),
    (3, "nan", 2),
    (900, "7", 3),
]
COLUMNS = [
    {"name": "ID", "datatype": "BIGINT"},
    {"name": "AMOUNT", "datatype": "DECIMAL(6,2)"},
]


@pytest.fixture(scope="module")
def database(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    df = create_local_dataframe(
        spark, ROWS, "ID int, AMOUNT string, OTHER int"
    ).coalesce(1)
    df.write.option("createTableColumnTypes", "AMOUNT VARCHAR(20)").jdbc(url, "BILLS")
    return JdbcDatabase(spark, url)


@pytest.fixture
def loader(database, tmp_path):
    return DatabaseLoader(database, str(tmp_path), "billing", "billing_db")


def make_recordset(target_table="bills", **overrides):
    config = {"source_table": "BILLS", "target_table": target_table, "columns": COLUMNS}
    return SnapshotTableConfig.from_config(config | overrides)


def test_snapshot_casts_types_adds_lineage_and_overwrites_target(spark, loader, run):
    for _ in range(2):
        assert loader.load([make_recordset()], run) == [
            SnapshotResult("bills", "loaded", 5)
        ]
    snapshot_df = spark.read.parquet(f"{loader.base}/billing/bills")
    assert collect_sorted_tuples(snapshot_df, "ID", "AMOUNT", "OTHER") == [
        (None, None, None),
        (-5, Decimal("1.01"), 1),
        (3, None, 2),
        (3, None, 2),
        (900, Decimal("7.00"), 3),
    ]
    lineage_df = snapshot_df.select(
        "_ingested_at", "_source_system", "_process_id"
    ).distinct()
    assert collect_sorted_tuples(lineage_df) == [(run.clock, "billing_db", run.id)]


def test_columns_can_be_renamed_and_excluded(spark, loader, run):
    columns = [{"name": "ID", "datatype": "BIGINT", "rename": "bill_id"}]
    loader.load([make_recordset(columns=columns, only_declared=True)], run)
    assert spark.read.parquet(loader.folder("bills")).columns[:2] == [
        "bill_id",
        "_ingested_at",
    ]
    loader.load([make_recordset(normal_names=True)], run)
    assert spark.read.parquet(loader.folder("bills")).columns[:3] == [
        "id",
        "amount",
        "other",
    ]


def test_partitioned_read_returns_all_rows(database):
    df = database.read("BILLS", Ranges("ID", 0, 8, 4))
    assert df.rdd.getNumPartitions() == 4 and collect_sorted_tuples(df) == ROWS
    assert database.read("BILLS").rdd.getNumPartitions() == 1


def test_ranges_require_partition_column_and_both_bounds():
    assert make_recordset(partition_column="ID", lower_bound=0).ranges is None
    bounded_config = make_recordset(partition_column="ID", lower_bound=0, upper_bound=8)
    assert bounded_config.ranges == Ranges("ID", 0, 8)


@pytest.mark.parametrize(
    ("bounds", "ranges"), [((2, 3), 7), ((5, 5), 4), ((-9, 99), 1)]
)
def test_snapshot_is_independent_of_partition_bounds(
    spark, export_folder, bounds, ranges
):
    folder = export_folder("awkward")
    source_df = spark.read.parquet(f"{folder}/opportunity_phases.parquet")
    snapshot_df = phase_parallel_load(spark, folder, bounds, ranges)
    assert collect_sorted_tuples(
        snapshot_df, *source_df.columns
    ) == collect_sorted_tuples(source_df)


def test_load_skips_disabled_or_columnless_tables_and_aborts_on_failure(loader, run):
    table_configs = [
        make_recordset("off", enabled=0),
        make_recordset("bare", columns=[]),
        make_recordset("gone", source_table="NOWHERE"),
        make_recordset("never"),
    ]
    with pytest.raises(SnapshotError) as exc_info:
        loader.load(table_configs, run)
    statuses = [outcome.status for outcome in exc_info.value.outcomes]
    assert statuses == ["disabled", "no_columns", "failed"]
    assert get_parquet_mtimes(loader.base) == {}


def test_invalid_config_is_rejected(loader):
    with pytest.raises(ValueError, match="needs a name and a datatype"):
        make_recordset(columns=[{"name": "ID"}])
    for table in ("", "..", "a/../.."):
        with pytest.raises(ValueError, match="plain folder names"):
            loader.folder(table)


@pytest.mark.parametrize(
    "ids",
    [
        [*range(900), *random.Random(1).sample(range(10**12), 100), None],
        [7] * 400 + [*range(600), -(2**63), 2**63 - 1],
        [5, 5, None],
        [None],
    ],
)
def test_balanced_ranges_partition_skewed_column_evenly(spark, database, ids):
    table = f"T{uuid.uuid4().hex}"
    create_local_dataframe(spark, [(row_id,) for row_id in ids], "ID long").coalesce(
        1
    ).write.jdbc(database.url, table)
    df = database.read(table, BalancedRanges("ID", 8).find(database, table))
    rows = collect_sorted_tuples(df, spark_partition_id(), "ID")
    assert (
        Counter(row_id for _, row_id in rows) == Counter(ids)
        and df.rdd.getNumPartitions() <= 9
    )
    for partition_id in {
        partition_id for partition_id, row_id in rows if row_id is not None
    }:
        id_counts = Counter(
            row_id for partition, row_id in rows if partition == partition_id
        )
        assert None not in id_counts and id_counts.total() <= 1.1 * len(ids) / 8 + max(
            id_counts.values()
        )


@pytest.mark.parametrize("export", ["sf0.01", "awkward"])
def test_snapshot_ranges_are_consecutive_complete_and_balanced(
    spark, export_folder, export
):
    source_df = spark.read.parquet(f"{export_folder(export)}/statement_changes.parquet")
    id_counts = Counter(values(source_df, "id_fatura_download"))
    null_range, *ranges = collect_sorted_tuples(
        balanced_read_ranges(spark, export_folder(export))
    )
    assert null_range == (0, None, None, id_counts.pop(None))
    assert [row[0] for row in ranges] == list(range(1, len(ranges) + 1)) and len(
        ranges
    ) <= 8
    assert sum(row[3] for row in ranges) == id_counts.total()
    for _, min_id, max_id, row_count in ranges:
        counts_in_range = [
            count for value, count in id_counts.items() if min_id <= value <= max_id
        ]
        assert (
            row_count
            == sum(counts_in_range)
            <= 1.1 * id_counts.total() / 8 + max(counts_in_range)
        )
