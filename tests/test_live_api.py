"""Tests for the live API client using offline transports and synthetic accounts and replies."""

from __future__ import annotations

import http.client
import json
import sys
import time
from dataclasses import dataclass
from email.message import Message
from functools import partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql.functions import col, count_distinct, when

from tallylake.jobs.ingestion.api_load import ApiLoader
from tallylake.session import create_local_dataframe
from tallylake.sources.api import REQUEST_KEY_COLUMNS, RecordedApi, RetryPolicy
from tallylake.sources.http_client import AUTH_KEY, Account, KeepAliveTransport, Route
from tallylake.sources.live_api import LiveApi, DryRunApi
from tallylake.storage.archive import PayloadArchive
from tests.support.rows import envelope, physical_plan, replies, collect_sorted_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSWORD = "made-up-secret"
ACCOUNTS = {
    "env": Account("https://erp.invalid/", "someone", PASSWORD, {"X-Tenant": "t"})
}
ROUTES = {"post": Route("/things", timeout=7), "get": Route("/things", method="get")}


@dataclass
class RecordingTransport:
    """Log calls to one file per request and fail the number of times set in its payload."""

    folder: str

    def send(self, method, url, body, headers, timeout):
        query = {
            key: json.loads(text)
            for key, (text,) in parse_qs(urlsplit(url).query).items()
        }
        message = json.loads(body) if body else query
        log_path = Path(self.folder, message["Data"]["key"])
        with log_path.open("a") as file:
            call = [
                time.time(),
                method,
                url.partition("?")[0],
                message,
                headers,
                timeout,
            ]
            print(json.dumps(call), file=file)
        call_count = len(log_path.read_text().splitlines())
        if call_count > message["Data"]["failures"]:
            return 200, json.dumps({"Data": {"calls": call_count}})
        if call_count == 1:
            raise TimeoutError
        return 503, "busy"

    def close(self):
        pass


@pytest.fixture
def notes(tmp_path):
    (tmp_path / "notes").mkdir()
    return tmp_path / "notes"


def read_recorded_calls(log_dir, key):
    return [json.loads(line) for line in (log_dir / key).read_text().splitlines()]


def requests(spark, failure_counts, endpoint="post"):
    rows = [
        ("env", endpoint, key, json.dumps({"key": key, "failures": count}))
        for key, count in failure_counts.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(f"{name} string" for name in [*REQUEST_KEY_COLUMNS, "payload"]),
    )


def make_live_api(log_dir, **options):
    options = {"calls_per_second": 1000, "sleep": lambda seconds: None, **options}
    return LiveApi(
        ACCOUNTS, ROUTES, transport=partial(RecordingTransport, str(log_dir)), **options
    )


def test_retry_policy_uses_capped_exponential_backoff():
    assert list(map(RetryPolicy().wait_before, range(1, 7))) == [0, 10, 20, 40, 60, 60]
    with pytest.raises(ValueError):
        RetryPolicy(attempts=0)


def test_retries_only_failed_requests_and_does_not_refetch_on_read(
    spark, lake, run, notes
):
    delays = []
    archive = PayloadArchive(spark, lake.files("payloads"))
    loader = ApiLoader(
        lake, make_live_api(notes, sleep=delays.append, archive=archive), run
    )
    requests_df = requests(spark, {"a": 0, "b": 1, "c": 2, "d": 9})
    outcomes_df = loader.fetch(requests_df)
    for _ in range(2):
        assert collect_sorted_tuples(
            outcomes_df, "parameter_key", "attempts", "error", "last_error"
        ) == [
            ("a", 1, None, None),
            ("b", 2, None, "timeout"),
            ("c", 3, None, "http"),
            ("d", 3, "http", "http"),
        ]
    assert [len(read_recorded_calls(notes, key)) for key in "abcd"] == [1, 2, 3, 3]
    assert 5 <= delays[0] <= 15 and 10 <= delays[1] <= 30 and len(delays) == 2

    replayed_df = ApiLoader(lake, RecordedApi(archive.replies()), run).fetch(
        requests_df
    )
    assert collect_sorted_tuples(
        replayed_df, "parameter_key", "body"
    ) == collect_sorted_tuples(outcomes_df, "parameter_key", "body")


@pytest.mark.parametrize(
    ("endpoint", "method", "timeout"), [("post", "POST", 7), ("get", "GET", 180)]
)
def test_sends_credentials_without_leaking_them_into_rows_or_plan(
    spark, run, notes, capsys, endpoint, method, timeout
):
    api = make_live_api(notes, sleep=pytest.fail)
    replies_df = api.call(requests(spark, {"a": 0}, endpoint), RetryPolicy(), run)
    ((_, *call, headers, actual_timeout),) = read_recorded_calls(notes, "a")
    credentials = {
        "Username": "someone",
        "Password": PASSWORD,
        "EnvironmentName": "env",
    }
    message = {AUTH_KEY: credentials, "Data": {"key": "a", "failures": 0}}
    assert call == [method, "https://erp.invalid/things", message]
    assert headers["X-Tenant"] == "t" and actual_timeout == timeout
    assert (
        PASSWORD
        not in f"{collect_sorted_tuples(replies_df)} {physical_plan(replies_df, capsys)} {api}"
    )


def test_tasks_share_the_rate_limit(spark, run, notes):
    keys = [f"k{n}" for n in range(24)]
    api = make_live_api(notes, concurrency=3, calls_per_second=30)
    replies_df = api.call(requests(spark, dict.fromkeys(keys, 0)), RetryPolicy(), run)
    assert replies_df.agg(count_distinct("reply_id")).first()[0] == 24
    timestamps = sorted(read_recorded_calls(notes, key)[0][0] for key in keys)
    # With three tasks, any four calls include two from the same task, throttled to 0.1 s apart.
    assert all(
        later - earlier > 0.08 for earlier, later in zip(timestamps, timestamps[3:])
    )
    assert any(later - earlier < 0.08 for earlier, later in pairwise(timestamps))


@pytest.mark.parametrize(
    ("timeout", "slow_outcome"), [(7, (2, None, "timeout", 1)), (8, (1, None, None, 2))]
)
def test_dry_run_replays_replies_in_order_and_applies_timeout(
    spark, lake, run, notes, timeout, slow_outcome
):
    calls = [
        ("slow", 200, envelope({}, {})),
        ("second", 503, "busy"),
        ("slow", 200, envelope({})),
        ("second", 200, envelope({}, {}, {})),
        ("short", 200, "<html>"),
        *[("fourth", 500, "")] * 3,
        ("fourth", 200, envelope({})),
        ("unasked", 200, envelope({})),
    ]
    recorded_df = replies(spark, [("env", "post", *call) for call in calls])
    archive = PayloadArchive(spark, lake.files("payloads"))
    api = DryRunApi(
        ACCOUNTS,
        {"post": Route("/things", timeout=timeout)},
        calls_per_second=1000,
        archive=archive,
        transport=partial(RecordingTransport, str(notes)),
        recorded=recorded_df.withColumn("elapsed_ms", when(col("reply_id") == 1, 8000)),
    )
    requests_df = requests(
        spark, dict.fromkeys(["slow", "second", "short", "fourth", "unknown"], 0)
    )
    outcomes_df = ApiLoader(lake, api, run, RetryPolicy(first_wait=0)).fetch(
        requests_df
    )
    assert collect_sorted_tuples(
        outcomes_df, "parameter_key", "attempts", "error", "last_error", "records"
    ) == [
        ("fourth", 3, "http", "http", 0),
        ("second", 2, None, "http", 3),
        ("short", 3, "timeout", "timeout", 0),
        ("slow", *slow_outcome),
        ("unknown", 3, "timeout", "timeout", 0),
    ]
    assert archive.payloads().count() == 7 and not list(notes.iterdir())


def test_dry_run_fails_for_environment_without_account(spark, run):
    api = DryRunApi({"other": ACCOUNTS["env"]}, ROUTES, recorded=replies(spark, []))
    with pytest.raises(PythonException, match="No account for the environment env"):
        api.call(requests(spark, {"a": 0}), RetryPolicy(), run)


class FakeConnection:
    """Fake HTTPS connection whose behavior is controlled by the request path."""

    opened = []

    def __init__(self, host, timeout):
        self.closed = False
        self.status = 200
        self.headers = Message()
        self.opened.append(self)

    def request(self, method, path, body, headers):
        if path == "/cut":
            raise http.client.IncompleteRead(b"")
        self.headers = Message()
        self.headers["Content-Type"] = f"application/json; {urlsplit(path).query}"

    def getresponse(self):
        return self

    def read(self):
        charset = self.headers.get_content_charset()
        return "é".encode(charset or "utf-8-sig")

    def close(self):
        self.closed = True


def test_default_transport_reuses_connection_and_decodes_bodies(monkeypatch):
    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    send = partial(KeepAliveTransport().send, "POST", body=b"{}", headers={}, timeout=1)
    assert send(url="https://erp.invalid/ok") == (200, "é")
    assert send(url="https://erp.invalid/ok?charset=latin-1") == (200, "é")
    with pytest.raises(OSError, match="No usable reply"):
        send(url="https://erp.invalid/cut")
    (connection,) = FakeConnection.opened
    assert connection.closed
