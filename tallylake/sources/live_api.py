"""Call the live API from the executors under a shared rate limit, or simulate it in a dry run."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.operators.envelopes import with_verdict
from tallylake.operators.tabulate import union_batches
from tallylake.run import Run
from tallylake.session import materialize
from tallylake.sources.api import (
    REPLY_SCHEMA,
    REQUEST_KEY_COLUMNS,
    RetryPolicy,
    join_first_replies,
)
from tallylake.sources.http_client import (
    MAX_TASKS,
    Account,
    BatchCaller,
    KeepAliveTransport,
    ReplayCaller,
    Route,
    Transport,
)
from tallylake.storage.archive import PayloadArchive


@dataclass(frozen=True)
class LiveApi:
    """Calls the API from ``concurrency`` tasks, splitting ``calls_per_second`` evenly among them.

    Each attempt is a separate pass over the requests that have no valid reply yet, so retry backoff
    never blocks a task. Each pass is materialized to shared storage before it is read, so
    downstream actions never call the API again. A lost task repeats its calls when it is rerun,
    so endpoints must be read-only.
    """

    accounts: Mapping[str, Account]
    routes: Mapping[str, Route]
    concurrency: int = 4
    calls_per_second: float = 2
    archive: PayloadArchive | None = None
    transport: Callable[[], Transport] = KeepAliveTransport
    sleep: Callable[[float], None] = time.sleep
    is_replay = False

    def __post_init__(self) -> None:
        if not 1 <= self.concurrency <= MAX_TASKS or self.calls_per_second <= 0:
            raise ValueError(
                f"Concurrency must be 1 to {MAX_TASKS} and the rate positive"
            )

    def call(
        self, requests: DataFrame, retry_policy: RetryPolicy, run: Run
    ) -> DataFrame:
        pending_requests = requests.select(*REQUEST_KEY_COLUMNS, "payload")
        reply_batches = []
        for attempt in range(1, retry_policy.attempts + 1):
            if reply_batches:
                failed_replies = with_verdict(reply_batches[-1]).dropna(subset="error")
                if failed_replies.isEmpty():
                    break
                pending_requests = failed_replies.select(
                    *REQUEST_KEY_COLUMNS, "payload"
                )
                self.sleep(
                    retry_policy.wait_before(attempt)
                    * (1 + random.uniform(-1, 1) * retry_policy.jitter)
                )
            reply_batches.append(self._attempt(pending_requests, attempt))
        replies = union_batches(reply_batches).drop("payload")
        if self.archive:
            self.archive.add(replies, run)
        return replies

    def _attempt(self, requests: DataFrame, attempt: int) -> DataFrame:
        return self._call_each(requests, BatchCaller)

    def _call_each(
        self, requests: DataFrame, caller_cls: type[BatchCaller]
    ) -> DataFrame:
        schema = StructType.fromDDL(f"{REPLY_SCHEMA}, payload string")
        caller = caller_cls(
            self.accounts,
            self.routes,
            self.concurrency / self.calls_per_second,
            self.transport,
            to_arrow_schema(schema),
        )
        partitioned_requests = requests.repartition(
            self.concurrency, *REQUEST_KEY_COLUMNS
        )
        return materialize(partitioned_requests.mapInArrow(caller, schema), "replies")


@dataclass(frozen=True, eq=False)
class DryRunApi(LiveApi):
    """Runs the live fetch against ``recorded`` traffic to test settings without calling the API.

    Accounts, routes, rate limiting, retries and archiving behave as in a live run, but a request's
    n-th attempt is joined to its n-th recorded reply instead of being sent. The attempt times out
    if that reply is missing or took longer than the route's timeout.
    """

    recorded: DataFrame = field(kw_only=True, repr=False)

    def _attempt(self, requests: DataFrame, attempt: int) -> DataFrame:
        recorded_reply = struct("elapsed_ms", "http_status", "body").alias("recorded")
        recorded_calls = join_first_replies(
            requests.select(REQUEST_KEY_COLUMNS).distinct(), self.recorded, attempt
        )
        attempt_replies = recorded_calls.where(col("attempt") == attempt).select(
            *REQUEST_KEY_COLUMNS, recorded_reply
        )
        return self._call_each(
            requests.join(attempt_replies.hint("merge"), REQUEST_KEY_COLUMNS, "left"),
            ReplayCaller,
        )
