"""Tests for custom unwrap rules, configured feeds and schema drift in typed tables."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tallylake import Run
from tallylake.config import Project
from tallylake.jobs.ingestion.api_load import FAILURES_ENTITY, ApiLoader
from tallylake.jobs.ingestion.bronze import read_bronze
from tallylake.jobs.ingestion.feeds import MISSING_KEY_ENTITY, Feed, ingest
from tallylake.jobs.ingestion.typed_load import get_typed_table
from tallylake.jobs.ingestion.typed_replies import load_typed_responses
from tallylake.operators.unwrapping import UnwrapRule
from tallylake.session import create_local_dataframe
from tallylake.sources.api import RecordedApi
from tallylake.storage.typed import TypedTable
from tests.support.rows import (
    REFERENCE_TIME,
    get_parquet_mtimes,
    envelope,
    replies,
    collect_sorted_tuples,
    values,
)
from tests.test_api_load import SpyApi, typed
from tests.test_envelopes import make_long_reply


def test_custom_rules_validate_and_unwrap_responses_and_rerun_is_idempotent(
    spark, lake, run
):
    settings = {
        "api": {"endpoints": {"listed": {"records_at": ["Result/Lista", "Items"]}}}
    }
    status_rule = UnwrapRule(
        {"Status", "Row"},
        lambda body: body["Status"].cast("string") == "OK",
        lambda body: [(lit(True), body["Row"])],
    )
    rules = {**Project(spark, settings).rules, "coded": status_rule}
    bodies = [
        ("listed", "second", '{"Data":[{"n":0}]}'),
        ("listed", "second", '{"Result":{"Lista":[]},"Items":[{"n":1},7,{"n":2}]}'),
        ("listed", "empty", '{"Items":[]}'),
        ("listed", "refused", '{"Success":false,"Items":[{"n":0}]}'),
        ("coded", "well", '{"Status":"OK","Row":{"n":3}}'),
        ("plain", "usual", '{"Data":[{"n":4}],"Items":[{"n":0}]}'),
    ]
    responses_df = replies(
        spark, [("env", endpoint, key, 200, body) for endpoint, key, body in bodies]
    )
    endpoints = ["listed", "coded", "plain"]
    for expected_keys in (["empty", "refused", "second", "usual", "well"], ["refused"]):
        api = SpyApi(responses_df)
        ApiLoader(lake, api, run, rules=rules).load_slices(api.requests(), endpoints)
        assert api.asked == expected_keys
        stored_values = [
            values(read_bronze(lake, endpoint), "n") for endpoint in endpoints
        ]
        assert stored_values == [["1", "2"], ["3"], ["4"]]
        checkpointed_keys = values(lake.ledger().entries(), "parameter_key")
        assert checkpointed_keys == ["empty", "second", "usual", "well"]


def test_large_and_small_responses_load_together(spark, lake, run):
    large_df = make_long_reply(
        spark, '{"Data":{"n":[1e39]},"Log":"', "x", 17_000_000, '"}'
    )
    small_df = replies(spark, [("other", "endpoint", "", 200, '{"Data":{"n":[1e39]}}')])
    api = RecordedApi(large_df.union(small_df))
    ApiLoader(lake, api, run).load_requests(api.requests(), ["endpoint"])
    assert values(read_bronze(lake, "endpoint"), "n") == [f"[1{'0' * 39}]"] * 2


def test_feeds_support_append_merge_and_endpoint_filter(spark, lake):
    feeds = [Feed("people", "pessoas"), Feed("sales", "vendas", "merge", "Nº")]

    def ingest_feeds(hours_later, endpoint_filter, *calls):
        api = SpyApi(
            replies(
                spark,
                [
                    ("env", endpoint, endpoint, *response)
                    for endpoint, *response in calls
                ],
            )
        )
        loader = ApiLoader(
            lake,
            api,
            Run(f"run-{hours_later}", REFERENCE_TIME + timedelta(hours=hours_later)),
        )
        ingest(loader, api.requests(), feeds, endpoint_filter)
        return api.asked

    sales_body = envelope(
        {"Nº": 1, "v": "a"}, {"Nº": 1, "v": "b"}, {"Nº": 2, "v": "c"}, {"v": "d"}
    )
    ingest_feeds(
        1,
        None,
        ("people", 200, envelope({"v": 1}, {"v": 1})),
        ("sales", 200, sales_body),
    )
    people_mtimes = get_parquet_mtimes(lake.table("bronze", "pessoas").folder)
    update_body = envelope({"Nº": 2, "_key": "new"})
    assert ingest_feeds(
        2, ["sales"], ("people", 200, sales_body), ("sales", 200, update_body)
    ) == ["sales"]
    ingest_feeds(3, None, ("people", 503, "busy"))

    assert get_parquet_mtimes(lake.table("bronze", "pessoas").folder) == people_mtimes
    assert values(read_bronze(lake, "pessoas"), "v") == ["1", "1"]
    assert collect_sorted_tuples(
        read_bronze(lake, "vendas"), "_document", "v", "source-_key", "_process_id"
    ) == [
        ("1", "b", None, "run-1"),
        ("2", None, "new", "run-2"),
    ]
    assert values(lake.table("forge", MISSING_KEY_ENTITY).read(), "record") == [
        '{"v":"d"}'
    ]
    assert values(lake.table("forge", FAILURES_ENTITY).read(), "run_id") == ["run-3"]
    with pytest.raises(ValueError, match="No feed is configured for other"):
        ingest_feeds(4, ["other"])


def test_switching_feed_from_append_to_merge_preserves_existing_records(spark, lake):
    for hours_later, (strategy, document_ids) in enumerate(
        [("append", "aab"), ("merge", "bc")]
    ):
        body = envelope(*({"Id": document_id} for document_id in document_ids))
        api = RecordedApi(replies(spark, [("env", "sales", "", 200, body)]))
        loader = ApiLoader(
            lake, api, Run(strategy, REFERENCE_TIME + timedelta(hours=hours_later))
        )
        ingest(loader, api.requests(), [Feed("sales", "vendas", strategy, "Id")])
    stored_rows = collect_sorted_tuples(
        read_bronze(lake, "vendas"), "id", "_process_id"
    )
    assert stored_rows == [("a", "append"), ("b", "merge"), ("c", "merge")]


def load_replies(spark, lake, *responses):
    responses_df = replies(
        spark, [("env", endpoint, "", *response) for endpoint, *response in responses]
    )
    log_df = load_typed_responses(lake, Run(), responses_df, {"a": "V.x", "b": "V.x"})
    return [
        row[1:]
        for row in collect_sorted_tuples(
            log_df, "reply_id", "cause", "row_count", "value_total"
        )
    ]


def test_schema_evolves_without_rewrites_and_rejects_only_conflicting_response(
    spark, lake
):
    initial_body = envelope(
        {"V.x": 2, "o": {"l": [1]}, "m": {"k": 1}, "d": 1e7 + 0.5, "v": 1}, {}
    )
    assert load_replies(spark, lake, ("a", 200, initial_body)) == [(None, 2, 2.0)]
    table = get_typed_table(lake, "a")
    initial_mtimes = get_parquet_mtimes(table.folder)
    assert dict(table.read().dtypes)["V.x"] == "bigint"

    drifted_record = {
        "V.x": 0.25,
        "o": {"l": [0.5], "z": True},
        "m": 7,
        "d": "x",
        "V": 2,
    }
    assert load_replies(
        spark,
        lake,
        ("a", 200, envelope(drifted_record)),
        ("a", 200, envelope({"V.x": 1, "refused": 1}, {"V.x": "10.50"})),
        ("a", 500, "x"),
        ("b", 200, envelope()),
    ) == [(None, 1, 0.25), ("type_conflict", 0, 0.0), ("call", 0, 0.0), (None, 0, 0.0)]
    assert initial_mtimes.items() < get_parquet_mtimes(table.folder).items()
    assert collect_sorted_tuples(
        table.read(), "`V.x`", "o.l", "o.z", "m", "d", "v", "V_"
    ) == [
        (None,) * 7,
        (0.25, [0.5], True, "7", "x", None, 2),
        (2.0, [1.0], None, '{"k":1}', "10000000.5", 1, None),
    ]
    assert (
        "refused" not in table.read().columns
        and get_typed_table(lake, "b").read().isEmpty()
    )


def test_failed_write_is_logged_and_does_not_affect_other_tables(
    spark, lake, monkeypatch
):
    original_append = TypedTable.append

    def fail_append_for_table_a(table, *args, **kwargs):
        return (
            1 / 0
            if table.folder.endswith("_a")
            else original_append(table, *args, **kwargs)
        )

    monkeypatch.setattr(TypedTable, "append", fail_append_for_table_a)
    responses = [(endpoint, 200, envelope({"V.x": 1})) for endpoint in "ab"]
    assert load_replies(spark, lake, *responses) == [("write", 0, 0.0), (None, 1, 1.0)]


def test_unversioned_parquet_files_are_read_as_oldest_generation(spark, lake, run):
    table = get_typed_table(lake, "a")
    legacy_df = create_local_dataframe(
        spark, [(1, "then")], "n long, _ingestion_ts_utc string"
    )
    legacy_df.write.parquet(table.folder)
    typed(spark, lake, run, ("a", 200, envelope({"n": 1.5})))
    assert collect_sorted_tuples(table.read()) == [(1.0, "then"), (1.5, run.iso_clock)]
