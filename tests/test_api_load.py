"""Tests for the output and failure recovery of full, incremental and typed API loads."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import length, lit, raise_error

from tallylake import Run
from tallylake.jobs.ingestion.api_load import FAILURES_ENTITY, ApiLoader
from tallylake.jobs.ingestion.bronze import (
    get_business_columns,
    compact,
    read_bronze,
    rebuild_from_archive,
)
from tallylake.jobs.ingestion.run_reports import audit, preview
from tallylake.jobs.ingestion.typed_load import load_typed, get_typed_table
from tallylake.operators import tabulate
from tallylake.operators.schemas import SchemaConflict
from tallylake.plans.coverage import reopen_premature
from tallylake.plans.endpoints import INCREMENTAL_ENDPOINTS
from tallylake.plans.requests import resolve_company_codes
from tallylake.plans.slicing import make_iso_week_slicer
from tallylake.session import create_local_dataframe
from tallylake.sources.api import REQUEST_KEY_COLUMNS, RecordedApi, join_first_replies
from tests.support.rows import (
    REFERENCE_TIME,
    get_parquet_mtimes,
    envelope,
    physical_plan,
    replies,
    collect_sorted_tuples,
    values,
)

ORDERS = {"pedidos": INCREMENTAL_ENDPOINTS["pedidos"]}
CALLS = [
    ("env", "pedidos", "20250628", 503, "busy"),
    ("env", "pedidos", "20250628", 200, envelope({"Número": 1}, {"Número": 1})),
    ("env", "pedidos", "20250629", 200, envelope()),
    (
        "env",
        "pedidos",
        "20250630",
        200,
        '{"Success":false,"Data":[],"Messages":["Locked"]}',
    ),
    (
        "env",
        "pedidos",
        "20250630",
        200,
        '{"Success":false,"Data":[],"Messages":["Locked"]}',
    ),
    (
        "env",
        "pedidos",
        "20250630",
        200,
        '{"Success":false,"Data":[],"Messages":["Locked"]}',
    ),
]
LATER_CALLS = [
    ("env", "pedidos", key, 200, envelope({"Número": 2, "Nota Fiscal": key}))
    for key in ("20250628", "20250629", "20250630")
]


@dataclass(frozen=True, eq=False)
class SpyApi(RecordedApi):
    """Test spy that records the requested parameter keys."""

    asked: list = field(default_factory=list)

    def call(self, requests, retry, run):
        self.asked.extend(values(requests, "parameter_key"))
        return super().call(requests, retry, run)


@pytest.fixture
def environments(spark):
    return create_local_dataframe(spark, [["env"]], "environment string")


@pytest.fixture
def loader(spark, lake):
    def make_loader(calls, hours_later=0):
        run = Run(clock=REFERENCE_TIME + timedelta(hours=hours_later))
        return ApiLoader(lake, SpyApi(replies(spark, calls)), run)

    return make_loader


@pytest.fixture
def load_orders(environments):
    def load(loader, slicers=ORDERS):
        companies = resolve_company_codes(None, environments)
        return loader.load_incremental(
            companies, today=REFERENCE_TIME.date(), days_back=2, slicers=slicers
        )

    return load


def read_orders(lake):
    return collect_sorted_tuples(
        read_bronze(lake, "pedidos", ["numero"]), "_slice_key", "numero"
    )


def ledger_keys(lake):
    return values(lake.ledger().entries(), "parameter_key")


def test_full_load_appends_snapshots_and_continues_after_failure(
    lake, loader, environments
):
    first_loader = loader(
        [
            ("env", "clientes", "", 200, envelope({"Id": 1, "Endereço": {"UF": "SP"}})),
            ("env", "filiais", "", 200, envelope()),
            ("env", "empresas", "", 401, "no"),
        ]
    )
    result = first_loader.load_full(environments)
    assert (result.rows, result.failures) == ({"clientes": 1}, 6)
    assert not lake.table("bronze", "filiais").exists()
    failures_df = (
        lake.table("forge", FAILURES_ENTITY).read().filter("endpoint = 'empresas'")
    )
    assert collect_sorted_tuples(failures_df, "attempts", "error", "failed_at") == [
        (3, "timeout", REFERENCE_TIME)
    ]

    loader([("env", "clientes", "", 200, envelope({"E-mail": "x"}))], 1).load_full(
        environments
    )
    bronze_df = read_bronze(lake, "clientes")
    assert get_business_columns(bronze_df) == ["endereco", "id", "e_mail"]
    audit_columns = ["_endpoint", "_extracted_at", "_processed_at"]
    assert collect_sorted_tuples(
        bronze_df, "id", "endereco", "e_mail", *audit_columns
    ) == [
        (None, None, "x", "clientes", *[REFERENCE_TIME + timedelta(hours=1)] * 2),
        ("1", '{"UF":"SP"}', None, "clientes", REFERENCE_TIME, REFERENCE_TIME),
    ]


def test_audit_preserves_existing_rows(lake, loader, environments):
    table = lake.table("forge", "auditoria")
    for _ in range(2):
        api_loader = loader([("env", "clientes", "", 200, envelope({"Id": 1}))])
        audit_df = audit(api_loader.load_full(environments), table, api_loader.run)
        assert collect_sorted_tuples(audit_df, "execution_id", "endpoints_list") == [
            (api_loader.run.id, "clientes")
        ]
    assert table.read().count() == 2


def test_rerun_fetches_only_failed_slices(lake, loader, load_orders):
    first_loader = loader(CALLS)
    report_df = first_loader.report(load_orders(first_loader))
    assert collect_sorted_tuples(
        report_df, "parameter_key", "outcome", "records", "checkpointed"
    ) == [
        ("20250628", "loaded", 2, True),
        ("20250629", "loaded", 0, True),
        ("20250630", "failed", 0, False),
    ]
    failures_df = lake.table("forge", FAILURES_ENTITY).read()
    assert collect_sorted_tuples(failures_df, "parameter_key", "error", "message") == [
        ("20250630", "rejected", "Locked")
    ]

    second_loader = loader(LATER_CALLS, 1)
    load_orders(second_loader)
    assert second_loader.api.asked == ["20250630"]
    assert read_orders(lake) == [
        ("20250628", "1"),
        ("20250628", "1"),
        ("20250630", "2"),
    ]


def test_slices_are_not_checkpointed_when_write_fails(spark, lake, loader, load_orders):
    lake.table("bronze", "pedidos").create(
        read_bronze(lake, "pedidos").withColumn("numero", lit(0)).schema, ["load_date"]
    )
    with pytest.raises(SchemaConflict):
        load_orders(loader(CALLS))
    assert ledger_keys(lake) == []


@pytest.mark.parametrize("hours_later", [0, 72])
def test_interruption_before_checkpoint_causes_no_loss_or_duplicates(
    lake, loader, hours_later
):
    requests_df = loader(CALLS).api.requests()
    loader(CALLS).stage_slices(requests_df, ORDERS)
    assert ledger_keys(lake) == [] and len(read_orders(lake)) == 2

    resumed_loader = loader(CALLS, hours_later)
    resumed_loader.load_slices(requests_df, ORDERS)
    assert resumed_loader.api.asked == ["20250629", "20250630"]
    assert ledger_keys(lake) == ["20250628", "20250629"] and len(read_orders(lake)) == 2

    mtimes = get_parquet_mtimes(lake.location("bronze"))
    loader(CALLS, hours_later).load_slices(requests_df, ORDERS)
    assert get_parquet_mtimes(lake.location("bronze")) == mtimes


def test_interrupted_backdated_run_is_recovered_despite_newer_checkpoints(lake, loader):
    requests_df = loader(CALLS).api.requests()
    loader(CALLS).load_slices(requests_df.filter("parameter_key = '20250629'"), ORDERS)
    loader(CALLS, -240).stage_slices(requests_df, ORDERS)
    loader(CALLS, 24).load_slices(requests_df, ORDERS)
    assert len(read_orders(lake)) == 2


def test_committed_files_in_unregistered_partition_are_not_reloaded(lake, loader):
    requests_df = loader(CALLS).api.requests()
    interrupted_loader = loader(CALLS)
    interrupted_loader.stage_slices(requests_df, ORDERS)
    lake.table("bronze", "pedidos").drop_partition(
        "load_date", interrupted_loader.run.load_date
    )
    assert read_orders(lake) == []
    loader(CALLS).load_slices(requests_df, ORDERS)
    assert len(read_orders(lake)) == 2


def test_reopened_slice_is_reloaded_exactly_once_after_interruption(
    lake, loader, load_orders
):
    first_loader = loader(LATER_CALLS)
    requests_df = load_orders(first_loader).plan
    assert values(
        reopen_premature(lake.ledger(), first_loader.run), "parameter_key"
    ) == ["20250630"]
    assert reopen_premature(lake.ledger(), first_loader.run).isEmpty()

    loader(LATER_CALLS).stage_slices(requests_df, ORDERS)
    resumed_loader = loader(LATER_CALLS)
    resumed_loader.load_slices(requests_df, ORDERS)
    assert resumed_loader.api.asked == []
    assert [key for key, _ in read_orders(lake)] == [
        "20250628",
        "20250629",
        "20250630",
        "20250630",
    ]


def test_weekly_slice_is_loaded_and_checkpointed_only_when_complete(
    lake, loader, load_orders
):
    days = [f"202506{day}" for day in range(23, 31)]
    calls = [("env", "pedidos", day, 200, envelope({"Número": day})) for day in days]
    weekly_slicers = {"pedidos": make_iso_week_slicer(ORDERS["pedidos"])}
    load_orders(loader(calls), weekly_slicers)
    assert ledger_keys(lake) == ["2025-W26"]
    assert read_orders(lake) == [("2025-W26", day) for day in days[:7]]
    second_loader = loader(calls)
    load_orders(second_loader, weekly_slicers)
    assert min(second_loader.api.asked) == "20250630"


def test_dry_run_does_not_modify_bronze_or_ledger(lake, loader):
    dry_run_loader = loader(CALLS)
    preview_df = preview(
        dry_run_loader,
        dry_run_loader.api.requests(),
        lake.ledger().entries(),
        ORDERS,
        shown=1,
    )
    assert collect_sorted_tuples(preview_df) == [
        ("env", "pedidos", 1, "20250628", "1", 2)
    ]
    assert get_parquet_mtimes(lake.location("bronze")) == {}
    assert values(lake.table("forge", FAILURES_ENTITY).read(), "parameter_key") == [
        "20250630"
    ]


def test_rebuild_replaces_table_only_on_success(spark, lake, run, loader, load_orders):
    load_orders(loader(CALLS))
    archive_df = replies(spark, CALLS + LATER_CALLS[:1])
    failing_df = archive_df.withColumn(
        "fetched_at", raise_error("body").cast("timestamp")
    )
    with pytest.raises(Exception, match="USER_RAISED"):
        rebuild_from_archive(lake, run, failing_df, "pedidos")
    assert read_orders(lake) == [("20250628", "1")] * 2
    rebuild_from_archive(lake, run, archive_df, "pedidos")
    assert collect_sorted_tuples(
        read_bronze(lake, "pedidos"), "numero", "_reply_id"
    ) == [("2", 7)]
    load_orders(loader(LATER_CALLS))
    assert read_orders(lake) == [("20250628", "2"), ("20250630", "2")]


def test_in_place_compaction_preserves_versions_and_is_idempotent(spark, lake):
    table = lake.table("bronze", "titulos")
    table.append(
        create_local_dataframe(
            spark, [("a", None), ("a", None), ("a", 1)], "k string, v int"
        )
    )
    assert [compact(table.read(), table) for _ in range(2)] == [2, 2]
    assert collect_sorted_tuples(table.read()) == [("a", None), ("a", 1)]


def typed(spark, lake, run, *calls):
    api = RecordedApi(
        replies(
            spark, [("env", endpoint, "", *response) for endpoint, *response in calls]
        )
    )
    return load_typed(lake, api, run, api.requests().union(api.requests()))


def test_typed_load_preserves_types_and_stops_at_first_error(spark, lake, run):
    log_df = typed(
        spark,
        lake,
        run,
        ("a", 200, '{"Result":{"Items":[{"n":1,"o":{"l":[true]}},{"n":2.5}]}}'),
        ("b", 200, "plain text"),
        ("c", 200, '{"Data":[]}'),
        ("d", 500, "x" * 5000),
        ("e", 200, envelope({"n": 1})),
    )
    assert collect_sorted_tuples(
        log_df, "endpoint", "status", "row_count", length("error_message")
    ) == [
        ("a", "SUCCESS", 2, 0),
        ("b", "SUCCESS", 1, 0),
        ("c", "SUCCESS", 0, 0),
        ("d", "ERROR", 0, 4000),
    ]
    assert len(set(values(log_df, "execution_id"))) == 4
    ingestion_ts = "2025-06-30T23:00:00.000000"
    nested_df = get_typed_table(lake, "a").read()
    assert collect_sorted_tuples(nested_df) == [
        (1.0, {"l": [True]}, ingestion_ts),
        (2.5, None, ingestion_ts),
    ]
    assert collect_sorted_tuples(get_typed_table(lake, "b").read(), "raw") == [
        ("plain text",)
    ]
    assert [
        get_parquet_mtimes(get_typed_table(lake, endpoint).folder) for endpoint in "ce"
    ] == [{}, {}]


def test_subsequent_typed_loads_cast_to_or_widen_stored_types(spark, lake, run):
    typed(spark, lake, run, ("a", 200, envelope({"x": 1.5, "n": 1, "o": {"l": [1]}})))
    typed(spark, lake, run, ("a", 200, envelope({"x": 2, "n": None, "new": "v"})))
    typed(
        spark, lake, run, ("a", 200, envelope({"x": 3, "n": 10.5, "o": {"l": [0.5]}}))
    )
    stored_df = get_typed_table(lake, "a").read()
    assert collect_sorted_tuples(stored_df, "x", "n", "o.l", "new") == [
        (1.5, 1.0, [1.0], None),
        (2.0, None, None, "v"),
        (3.0, 10.5, [0.5], None),
    ]


@dataclass(frozen=True, eq=False)
class CountingApi(SpyApi):
    """Test spy that simulates a live API rather than a replay."""

    is_replay = False


def test_error_or_schema_conflict_stops_only_affected_environment(spark, lake, run):
    typed(
        spark,
        lake,
        Run("earlier", REFERENCE_TIME),
        ("a", 200, envelope({"flag": True})),
    )
    responses = {
        "down": (503, "busy"),
        "odd": (200, envelope({"flag": "maybe"})),
        "well": (200, envelope({"flag": False})),
    }
    calls = [(env, "a", f"{env}-1", *response) for env, response in responses.items()]
    calls += [(env, "b", f"{env}-2", 200, envelope({"n": 1})) for env in responses]
    api = CountingApi(replies(spark, calls))
    log_df = load_typed(lake, api, run, api.requests())
    assert api.asked == ["down-1", "odd-1", "well-1", "well-2"]
    assert collect_sorted_tuples(
        log_df, "parameter_key", "status", "error_message"
    ) == [
        ("down-1", "ERROR", "HTTP 503: busy"),
        ("odd-1", "ERROR", "flag is stored as boolean, not string"),
        ("well-1", "SUCCESS", ""),
        ("well-2", "SUCCESS", ""),
    ]
    assert values(get_typed_table(lake, "a").read(), "flag") == [False, True]


def test_exceeding_field_limit_fails_only_affected_endpoint(
    spark, lake, run, monkeypatch
):
    monkeypatch.setattr(tabulate, "MAX_FIELDS", 3)
    records = {
        "wide": dict.fromkeys("abcd", 1),
        "narrow": {"Load Date": "x", "b": 1, "c": 1},
    }
    calls = [
        ("env", endpoint, "", 200, envelope(record))
        for endpoint, record in records.items()
    ]
    api = RecordedApi(replies(spark, calls))
    result = ApiLoader(lake, api, run).load_requests(api.requests(), records)
    assert result.rows == {"narrow": 1} and result.failures == 1
    failures_df = lake.table("forge", FAILURES_ENTITY).read()
    assert collect_sorted_tuples(failures_df, "endpoint", "error") == [
        ("wide", "too_wide")
    ]
    bronze_df = read_bronze(lake, "narrow")
    cells_df = tabulate.cells(bronze_df, [], get_business_columns(bronze_df))
    assert collect_sorted_tuples(cells_df) == [
        ("b", "1"),
        ("c", "1"),
        ("load_date", "x"),
    ]


def test_large_snapshot_is_written_by_multiple_tasks(spark, lake, run):
    body = envelope(*({"Id": n} for n in range(tabulate.RECORDS_PER_TASK + 1)))
    api = RecordedApi(replies(spark, [("env", "clientes", "", 200, body)]))
    ApiLoader(lake, api, run).load_requests(api.requests(), ["clientes"])
    matching_position_df = read_bronze(lake, "clientes").filter("id = _record_pos")
    assert matching_position_df.count() == tabulate.RECORDS_PER_TASK + 1
    assert len(get_parquet_mtimes(lake.table("bronze", "clientes").folder)) == 4


def test_shuffles_response_bodies_only_for_pending_requests(
    spark, export_folder, capsys
):
    responses_df = spark.read.parquet(f"{export_folder('sf0.01')}/api_replies.parquet")
    plan = physical_plan(
        join_first_replies(
            responses_df.select(REQUEST_KEY_COLUMNS).limit(3), responses_df, 3
        ),
        capsys,
    )
    shuffle_input_plan = plan.rpartition("Exchange hashpartitioning")[2]
    assert (
        "BroadcastHashJoin" in shuffle_input_plan and "LeftSemi" in shuffle_input_plan
    )
