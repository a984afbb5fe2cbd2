"""Tests for streaming jobs with restarts, replayed micro-batches and late-arriving data."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import hour, minute, month

from tallylake.jobs.ingestion.sources import LakeTables
from tallylake.jobs.silver import entities
from tallylake.session import create_local_dataframe
from tallylake.sources.api import REPLY_SCHEMA
from tallylake.storage.mirror import MergeOnReadTable
from tallylake.streaming.inbox import Inbox
from tallylake.streaming.loads import StatementUpsert, TitleIngestion
from tallylake.streaming.monitors import EndpointErrors, Outages, TaskStatus
from tests.support.exports import arrow_table
from tests.support.rows import (
    REFERENCE_TIME,
    at,
    envelope,
    replies,
    collect_sorted_tuples,
)

NOON = at("2025-06-01 12:00")


@pytest.fixture
def inbox(spark, lake):
    return Inbox(spark, lake.files("inbox"))


def failures(spark, *minute_offsets):
    rows = [
        (0, "env", "e", "", NOON + timedelta(minutes=offset), 1, None, None)
        for offset in minute_offsets
    ]
    return create_local_dataframe(spark, rows, REPLY_SCHEMA).coalesce(1)


def test_replay_delivers_each_row_once_across_micro_batches(spark, lake, inbox):
    batch_sizes = []

    class BatchSizeRecorder:
        schema = "id bigint"

        def __call__(self, stream_df):
            writer = stream_df.writeStream.option(
                "checkpointLocation", lake.files("progress")
            )
            return [
                writer.foreachBatch(
                    lambda batch_df, _: batch_sizes.append(batch_df.count())
                )
            ]

    inbox.replay(spark.range(300), BatchSizeRecorder())
    assert sum(batch_sizes) == 300 and len(batch_sizes) >= 3


def test_responses_are_written_to_bronze_or_quarantine_once_across_restarts(
    spark, lake, inbox
):
    responses_df = replies(
        spark,
        [
            ("env", "titulos_pagar", "1", 200, envelope({"Título": "A", "Nova": 1})),
            ("env", "titulos_pagar", "2", 500, "down"),
            ("env", "faturas", "3", 200, envelope({"Título": "other endpoint"})),
            (
                "env",
                "titulos_receber",
                "4",
                200,
                envelope({"Título": "B"}, {"Título": "B"}),
            ),
        ],
    )
    for predicate in ("reply_id <= 2", "reply_id > 2", "false"):
        inbox.deliver(responses_df.filter(predicate))
        inbox.drain(TitleIngestion(lake))
    bronze_df = TitleIngestion(lake).read()
    assert collect_sorted_tuples(
        bronze_df, "reply_id", "record_pos", "titulo", "_other_fields"
    ) == [
        (1, 0, "A", [("Nova", "1")]),
        (4, 0, "B", []),
        (4, 1, "B", []),
    ]
    quarantine_df = lake.table("bronze", "titulos_fluxo_quarentena").read()
    assert collect_sorted_tuples(quarantine_df, "reply_id", "body", "error") == [
        (2, "down", "http")
    ]


def test_streamed_title_is_loaded_into_silver(spark, lake, inbox, run):
    title = {
        "Título": "A",
        "Valor": 10,
        "Data Vencimento": "2/6/2025",
        "Data Emissão": "1/5/2025",
    }
    inbox.deliver(
        replies(spark, [("env", "titulos_receber", "1", 200, envelope(title))])
    )
    inbox.drain(TitleIngestion(lake))
    entities.refine(lake, run, entities.TITLES, LakeTables(lake))
    silver_df = lake.table("silver", entities.TITLES.target).read()
    assert collect_sorted_tuples(
        silver_df, "titulo", "valor", month("data_emissao")
    ) == [("A", 10, 5)]


def test_written_but_uncommitted_batch_is_not_double_counted(
    spark, lake, inbox, monkeypatch
):
    inbox.deliver(failures(spark, 0, 1))
    inbox.drain(EndpointErrors(lake))
    inbox.deliver(failures(spark, 2, 60))
    original_merge = MergeOnReadTable.merge

    def merge_then_fail(mirror, batch_df):
        original_merge(mirror, batch_df)
        raise RuntimeError("stopped after the merge")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(MergeOnReadTable, "merge", merge_then_fail)
        inbox.drain(EndpointErrors(lake))
    inbox.drain(EndpointErrors(lake))
    hourly_errors_df = EndpointErrors(lake).read()
    assert collect_sorted_tuples(
        hourly_errors_df, hour("window_start"), "timeouts"
    ) == [(12, 3), (13, 1)]


@pytest.mark.parametrize(("late_after", "calls"), [(None, 2), (timedelta(hours=2), 1)])
def test_late_row_is_counted_unless_dropped_by_watermark(
    spark, lake, inbox, late_after, calls
):
    job = EndpointErrors(lake, late_after)
    for minute_offsets in ([0, 600], [610], [1]):
        inbox.deliver(failures(spark, *minute_offsets))
        inbox.drain(job)
    assert collect_sorted_tuples(job.read(), hour("window_start"), "calls") == [
        (12, calls),
        (22, 2),
    ]


def test_late_failure_merges_two_session_windows(spark, lake, inbox):
    inbox.deliver(failures(spark, 0, 0, 5, 25, 26, 36.001))
    inbox.drain(Outages(lake))
    outage_cols = [minute("first_failure"), minute("last_failure"), "failures"]
    assert collect_sorted_tuples(Outages(lake).read(), *outage_cols) == [(0, 5, 3)]
    inbox.deliver(failures(spark, 15))
    inbox.drain(Outages(lake))
    assert collect_sorted_tuples(Outages(lake).read(), *outage_cols) == [(0, 26, 6)]


def deliver_one_by_one(spark, lake, job, table_name, rows):
    inbox = Inbox(spark, lake.files("inbox"))
    for row in rows:
        inbox.deliver(spark.createDataFrame(arrow_table(table_name, [row])))
        inbox.drain(job)
        yield


def test_out_of_order_cdc_events_do_not_override_newer_updates_or_deletes(spark, lake):
    values = (None, "x", None, None, None)
    cdc_events = [(9, "D", NOON, 1, *[None] * 5), (5, "U", NOON, 2, *values)]
    cdc_events += [(3, "I", NOON, 1, *values), (4, "D", NOON, 2, *[None] * 5)]
    job = StatementUpsert(lake)
    snapshots = [
        collect_sorted_tuples(job.read(), "id_fatura_bruta", "last_seq")
        for _ in deliver_one_by_one(spark, lake, job, "statement_changes", cdc_events)
    ]
    assert snapshots == [[], [(2, 5)], [(2, 5)], [(2, 5)]]


def test_task_status_tracks_job_log_and_ignores_duplicates(spark, lake):
    task_key = ("run", "job", "bronze", "t")
    end_event = ("2", *task_key, "SUCCESS", 5, NOON, REFERENCE_TIME, None)
    log_events = [
        ("1", *task_key, "STARTED", None, NOON, None, None),
        end_event,
        end_event,
    ]
    job = TaskStatus(lake)
    snapshots = [
        collect_sorted_tuples(
            job.read(REFERENCE_TIME), "status", "ends", "start_logged"
        )
        for _ in deliver_one_by_one(spark, lake, job, "job_log", log_events)
    ]
    assert snapshots == [
        [("STALLED", 0, True)],
        [("SUCCESS", 1, True)],
        [("SUCCESS", 1, True)],
    ]
    assert not list(Path(urlsplit(lake.files("progress")).path).rglob("state"))
    assert job.compact() == 2 and collect_sorted_tuples(
        job.read(REFERENCE_TIME), "status", "ends"
    ) == [("SUCCESS", 1)]
