"""Tests for lakehouse storage, job logs, the payload archive and failure recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, length, lit, when, xxhash64

from tallylake import Run
from tallylake.operators.schemas import SchemaConflict
from tallylake.session import (
    changed_settings,
    collect_at_most,
    run_concurrently,
    materialize,
    new_shared_temp_path,
    create_local_dataframe,
)
from tallylake.sources import folders
from tallylake.storage.archive import PayloadArchive, to_archive_rows, retention_report
from tallylake.storage.lakehouse import table_name
from tallylake.storage.logs import JOB_LOG_ENTITY, logged
from tallylake.storage.tables import Table, rebalance_for_write
from tests.support.rows import (
    at,
    get_parquet_mtimes,
    with_failing_column,
    replies,
    collect_sorted_tuples,
    values,
)

SLICE_SCHEMA = "environment string, endpoint string, parameter_key string"


@pytest.fixture
def table(lake):
    return lake.table("bronze", "things")


@pytest.fixture
def rows(spark):
    return lambda *records, schema="k string, v int": create_local_dataframe(
        spark, records, schema
    )


def test_table_names_use_case_insensitive_layer_prefix(lake):
    names = [table_name(layer, "x") for layer in ("FORGE", "Bronze", "silver", "gold")]
    assert names == ["frg_fin_x", "brz_t_fin_x", "slv_fin_x", "gld_fin_x"]
    with pytest.raises(ValueError, match="Unknown layer"):
        lake.table("raw", "x")
    with pytest.raises(ValueError, match="Entity"):
        lake.table("gold", "../x")


def test_setup_creates_database_per_layer_and_is_idempotent(spark, lake, run, rows):
    lake.setup()
    slices_df = rows(("a", "e", "k"), schema=SLICE_SCHEMA)
    lake.ledger().close(slices_df, run)
    lake.setup()
    assert collect_sorted_tuples(lake.ledger().entries()) == [
        ("a", "e", "k", "k", run.clock, run.clock)
    ]
    for layer in ("forge", "bronze", "silver", "gold"):
        assert spark.catalog.getDatabase(lake.database(layer)).locationUri.endswith(
            f"lake/{layer}"
        )


def test_slice_lookup_uses_latest_ledger_entry(lake, run, rows):
    ledger, key = lake.ledger(), "it's"
    slices_df = rows(("a", "e", key), schema=SLICE_SCHEMA)
    assert ledger.last_value("a", "e", key) is None
    ledger.close(slices_df, run)
    assert (ledger.last_value("a", "e", key), ledger.last_value("a", "other", key)) == (
        key,
        None,
    )
    ledger.reopen(ledger.entries(), run)
    assert ledger.last_value("a", "e", key) is None


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_aligns_columns_by_name_and_evolves_schema(table, rows, file_format):
    table = replace(table, format=file_format)
    assert table.append(rows(("a", 1))) == 1
    assert (
        table.append(rows(("x", 2), ("y", 3), schema="`valor_(r$).b` string, v int"))
        == 2
    )
    assert table.read().columns == ["k", "v", "valor_(r$).b"]
    assert collect_sorted_tuples(table.read()) == [
        (None, 2, "x"),
        (None, 3, "y"),
        ("a", 1, None),
    ]


def test_failed_append_raises_and_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(SchemaConflict, match="stored as int"):
        table.append(rows(("b", "text"), schema="k string, v string"))
    with pytest.raises(Exception, match="USER_RAISED"):
        table.append(with_failing_column(rows(("b", 2)), "v"))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_replace_supports_repeated_self_overwrite(table, rows):
    table.append(rows(("a", 1)))
    for _ in range(3):
        table.replace(table.read().withColumn("v", col("v") * 2))
    assert collect_sorted_tuples(table.read()) == [("a", 8)]
    table.replace(table.read().select("v", lit("007").alias("p")), ["p"])
    assert collect_sorted_tuples(table.read()) == [(8, "007")]


@pytest.mark.parametrize("partition_by", [[], ["k"]])
def test_failed_replace_preserves_existing_rows(table, rows, partition_by):
    table.replace(rows(("a", 1)), partition_by)
    with pytest.raises(Exception, match="USER_RAISED"):
        table.replace(with_failing_column(rows(("b", 2)), "v"), partition_by)
    assert collect_sorted_tuples(table.read(), "k", "v") == [("a", 1)]


def test_partition_overwrite_does_not_rewrite_other_partitions(table, rows):
    table.write(rows(("01", 1), ("02", 2)), "append", ["k"])
    mtimes_before = get_parquet_mtimes(f"{table.folder}/k=01")
    table.write(rows(("02", 3)), "overwrite_partitions", ["k"])
    assert collect_sorted_tuples(table.read(), "k", "v") == [("01", 1), ("02", 3)]
    assert get_parquet_mtimes(f"{table.folder}/k=01") == mtimes_before


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    partition_col = when(col("id") % 3 == 0, -1).otherwise(col("id") % 40).alias("p")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        xxhash64("id").alias("v"), partition_col
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        table.append(rebalance_for_write(skewed_df, ["p"]), ["p"])
    assert len(get_parquet_mtimes(f"{table.folder}/p=-1")) >= 4


def test_replace_partitions_rejects_unpartitioned_table(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(ValueError, match="not partitioned"):
        table.replace_partitions(rows(("b", 2)), ["k"])


def test_write_modes_and_empty_batches(table, rows):
    assert table.write(rows()) == 0 and not table.exists()
    assert table.write(rows(("a", 1)), "error") == 1
    mtimes_before = get_parquet_mtimes(table.folder)
    assert (
        table.write(rows(), "overwrite") == table.write(rows(("b", 2)), "ignore") == 0
    )
    assert get_parquet_mtimes(table.folder) == mtimes_before
    with pytest.raises(FileExistsError):
        table.write(rows(("b", 2)), "error")
    with pytest.raises(ValueError, match="Unknown write mode"):
        table.write(rows(("b", 2)), "upsert")
    table.write(rows(("b", 2)), "overwrite")
    assert collect_sorted_tuples(table.read()) == [("b", 2)]


@pytest.mark.parametrize("step", ["create", "register_partitions", 1, 2])
def test_table_swap_failure_at_any_step_preserves_existing_rows(
    table, rows, monkeypatch, step
):
    table.replace(rows(("a", 1)), ["k"])
    original_rename, calls = Table._rename_to, []

    def failing_rename(source, target):
        calls.append(source.name)
        # Fail all subsequent attempts too, to simulate a process crash.
        return original_rename(source, target) if len(calls) < step else 1 / 0

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        if isinstance(step, int):
            patched.setattr(Table, "_rename_to", failing_rename)
        else:
            patched.setattr(Table, step, lambda *_, **__: 1 / 0)
        table.replace(rows(("b", 2)), ["k"])
    assert collect_sorted_tuples(table.read(), "k", "v") == [("a", 1)]
    table.append(rows(("c", 3)), ["k"])
    table.replace(table.read(), ["k"])
    assert collect_sorted_tuples(table.read(), "k", "v") == [("a", 1), ("c", 3)]


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_folder_replace_leaves_complete_snapshot(
    spark, tmp_path, rows, monkeypatch, moves
):
    folder = str(tmp_path / "snapshot")
    original_move = folders._move
    calls = []
    folders.replace_folder(spark, folder, rows(("a", 1)).write)
    with pytest.raises(Exception, match="USER_RAISED"):
        folders.replace_folder(
            spark, folder, with_failing_column(rows(("x", 9)), "v").write
        )

    def failing_move(*args):
        calls.append(args)
        return original_move(*args) if len(calls) <= moves else 1 / 0

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(folders, "_move", failing_move)
        folders.replace_folder(spark, folder, rows(("b", 2)).write)
    assert collect_sorted_tuples(folders.read_folder(spark, folder)) == [
        ("b", 2) if moves == 2 else ("a", 1)
    ]
    folders.replace_folder(spark, folder, rows(("c", 3)).write)
    assert collect_sorted_tuples(spark.read.parquet(folder)) == [("c", 3)]


def test_merge_does_not_rewrite_files_until_compaction(lake, rows):
    mirror = lake.mirror("bronze", "state", ["k"])
    mirror.merge(rows(*[(str(n), n) for n in range(400)]))
    mtimes_before = get_parquet_mtimes(mirror.table.folder)
    mirror.merge(rows(*[(str(n), -n) for n in range(50)]))
    assert mtimes_before.items() < get_parquet_mtimes(mirror.table.folder).items()
    assert mirror.table.read().count() == 450 and mirror.compact() == 400
    mirror.merge(rows(("8", 0)))
    assert collect_sorted_tuples(mirror.read().filter("k IN (7, 8, 70)")) == [
        ("7", -7),
        ("70", 70),
        ("8", 0),
    ]


def test_failed_merge_leaves_table_readable_and_unchanged(lake, rows):
    mirror = lake.mirror("bronze", "state", ["k"])
    mirror.merge(rows(("a", 1), ("b", 2)))
    with pytest.raises(Exception, match="USER_RAISED"):
        mirror.merge(with_failing_column(rows(("a", 9), ("b", 9)), "v"))
    assert collect_sorted_tuples(mirror.read()) == [("a", 1), ("b", 2)]


def test_job_log_records_start_and_end_even_on_failure(lake, run):
    with logged(lake, run, "good", "gold", "x") as task:
        task.rows_written = 5
    with pytest.raises(RuntimeError), logged(lake, run, "bad", "gold", "x"):
        raise RuntimeError("é" * 5000)
    log_df = lake.table("forge", JOB_LOG_ENTITY).read()
    has_ended = col("finished_at") >= col("started_at")
    message_length = length("error_message")
    assert collect_sorted_tuples(
        log_df, "job_name", "status", "rows_processed", message_length, has_ended
    ) == [
        ("bad", "ERROR", None, 4000, True),
        ("bad", "STARTED", None, 0, None),
        ("good", "STARTED", None, 0, None),
        ("good", "SUCCESS", 5, 0, True),
    ]


def test_archive_stores_each_response_once_with_body_unchanged(spark, lake, run):
    bodies = [' {"a":\r\n"\\u00e9"} ', "", "", None]
    responses_df = replies(spark, [("env", "0101", "", 500, body) for body in bodies])
    archive = PayloadArchive(spark, lake.files("payloads"))
    assert archive.add(responses_df.filter("reply_id = 1"), run) == 1
    assert archive.add(responses_df, run) == 2
    mtimes_before = get_parquet_mtimes(archive.folder)
    assert (
        archive.add(responses_df, run) == 0
        and get_parquet_mtimes(archive.folder) == mtimes_before
    )
    assert collect_sorted_tuples(
        archive.replies().select(responses_df.columns)
    ) == collect_sorted_tuples(responses_df.dropna(subset="body"))
    for file in values(archive.payloads(), "_source_file"):
        assert "/_source_endpoint=0101/ingest_date=2025-06-30/" in file


def test_retention_counts_calendar_months(spark, run):
    fetch_times = {1: at("2024-12-27"), 2: at("2024-12-28"), 3: at("2024-12-31")}
    fetch_times_df = create_local_dataframe(
        spark, fetch_times.items(), "reply_id bigint, fetched_at timestamp"
    )
    responses_df = replies(spark, [("env", "e", "", 200, "é")] * 3).drop("fetched_at")
    report_df = retention_report(
        to_archive_rows(responses_df.join(fetch_times_df, "reply_id"), run),
        date(2025, 2, 28),
    )
    assert collect_sorted_tuples(report_df, "expires_on", "expired", "body_bytes") == [
        (date(2025, 2, 27), True, 2),
        (date(2025, 2, 28), False, 2),
        (date(2025, 2, 28), False, 2),
    ]


def test_temp_data_is_written_under_checkpoint_dir(spark, rows):
    temp_path = new_shared_temp_path(spark, "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert temp_path.startswith(checkpoint_dir) and temp_path != new_shared_temp_path(
        spark, "probe"
    )
    materialized_df = materialize(rows(("01", 1)), "probe", ["k"])
    assert collect_sorted_tuples(materialized_df) == [("01", 1)] and all(
        checkpoint_dir in file for file in materialized_df.inputFiles()
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "names")) == 3
    with pytest.raises(ValueError, match="more than 2 names"):
        collect_at_most(spark.range(3), 2, "names")


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_run_requires_timezone_aware_clock():
    assert Run(clock=datetime.fromisoformat("2025-06-30T22:00-03:00")).today == date(
        2025, 7, 1
    )
    with pytest.raises(ValueError, match="time zone"):
        Run(clock=datetime(2025, 6, 30))
