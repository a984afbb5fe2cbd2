"""API client interface, retry policy and response handling shared by all clients."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    element_at,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallylake.operators.envelopes import with_verdict
from tallylake.operators.json_scan import ScanConfig
from tallylake.operators.unwrapping import STANDARD, UnwrapRule
from tallylake.run import Run
from tallylake.session import materialize

REQUEST_KEY_COLUMNS = ["environment", "endpoint", "parameter_key"]

# One row per call. The status and body are null when no response was received.
REPLY_SCHEMA = (
    "reply_id bigint, environment string, endpoint string, parameter_key string, "
    "fetched_at timestamp, elapsed_ms int, http_status int, body string"
)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per request and the exponential backoff between them, in seconds."""

    attempts: int = 3
    first_wait: float = 10
    growth: float = 2
    longest_wait: float = 60
    jitter: float = 0.5

    def __post_init__(self) -> None:
        if self.attempts < 1 or not 0 <= self.jitter <= 1:
            raise ValueError(
                "A retry policy needs at least one attempt and a jitter from 0 to 1"
            )

    def wait_before(self, attempt: int) -> float:
        """Return the backoff delay before ``attempt`` (1-based), excluding jitter."""
        if attempt == 1:
            return 0
        return min(self.first_wait * self.growth ** (attempt - 2), self.longest_wait)

    def total_wait(self, attempts: Column) -> Column:
        """Return the cumulative backoff for ``attempts`` calls, excluding jitter."""
        totals = [
            sum(map(self.wait_before, range(1, n + 1)))
            for n in range(1, self.attempts + 1)
        ]
        return element_at(lit([float(seconds) for seconds in totals]), attempts)


class Api(Protocol):
    # True if calls only replay recorded responses, so extra calls have no side effects.
    is_replay: bool

    def call(self, requests: DataFrame, retry: RetryPolicy, run: Run) -> DataFrame:
        """Return ``REPLY_SCHEMA`` rows, where ``reply_id`` orders each request's attempts.

        Reading the result must not call the API again. Responses to other requests are ignored.
        """


@dataclass(frozen=True, eq=False)
class RecordedApi:
    """API client that serves recorded responses to replay a load without calling the live API.

    Successive attempts get a request's responses in order, then time out once those are exhausted.
    """

    replies: DataFrame
    is_replay = True

    def call(self, requests: DataFrame, retry: RetryPolicy, run: Run) -> DataFrame:
        return self.replies

    def requests(self, endpoints: Collection[str] | None = None) -> DataFrame:
        """Return the distinct recorded requests, optionally filtered to ``endpoints``."""
        return (
            filter_by_endpoints(self.replies, endpoints)
            .select(*REQUEST_KEY_COLUMNS)
            .distinct()
        )


def filter_by_endpoints(df: DataFrame, endpoints: Collection[str] | None) -> DataFrame:
    """Filter to the given endpoints, or return all rows if ``endpoints`` is ``None``."""
    return df if endpoints is None else df.filter(col("endpoint").isin(list(endpoints)))


def join_first_replies(
    requests: DataFrame, responses: DataFrame, max_attempts: int
) -> DataFrame:
    """Left join each request to its first ``max_attempts`` responses, numbered as ``attempt``.

    The limit is applied before the shuffle, so a request with many responses cannot become a hot
    key. The requests are materialized first to give Spark size statistics: if they are small, it
    broadcasts them and drops unrelated responses during the scan, so those bodies are never
    shuffled.
    """
    requests = materialize(requests, "requests")
    responses = responses.join(
        requests.select(REQUEST_KEY_COLUMNS), REQUEST_KEY_COLUMNS, "left_semi"
    )
    attempt = row_number().over(
        Window.partitionBy(*REQUEST_KEY_COLUMNS).orderBy("reply_id")
    )
    response_columns = ("reply_id", "fetched_at", "elapsed_ms", "http_status", "body")
    ranked = responses.select(
        *REQUEST_KEY_COLUMNS, *response_columns, attempt.alias("attempt")
    )
    # Force a sort-merge join: highly compressed bodies can look small enough to broadcast.
    first_responses = ranked.filter(col("attempt") <= max_attempts).hint("merge")
    return requests.join(first_responses, REQUEST_KEY_COLUMNS, "left")


def resolve_requests(
    requests: DataFrame,
    responses: DataFrame,
    retry: RetryPolicy,
    rule: UnwrapRule = STANDARD,
) -> DataFrame:
    """Resolve each request to the first response that ``rule`` accepts within the attempt limit.

    The result has the request columns and ``attempts``, the number of calls. Successful requests
    have the response columns, including ``records`` and ``fields``; failed ones have an ``error``.
    In both cases, ``last_error``, ``last_status`` and ``last_message`` describe the last failed
    attempt.
    """
    scan = ScanConfig().if_needed(responses)
    calls = with_verdict(
        join_first_replies(requests, responses, retry.attempts), rule, scan=scan
    )
    is_success = col("error").isNull()
    error_details = struct("error", "http_status", "message")
    attempt_window = Window.partitionBy(*REQUEST_KEY_COLUMNS).orderBy("attempt")
    preceding_window = attempt_window.rowsBetween(Window.unboundedPreceding, -1)
    is_final = (count_if(is_success).over(preceding_window) == 0) & (
        is_success | lead("attempt").over(attempt_window).isNull()
    )
    # If responses run out before the attempt limit, the remaining attempts count as timeouts.
    last_failure = when(is_success, lag(error_details).over(attempt_window)).when(
        col("attempt") == retry.attempts, error_details
    )
    final_calls = calls.withColumns(
        {"is_final": is_final, "failure": last_failure}
    ).filter("is_final")

    error = when(~is_success, coalesce("failure.error", lit("timeout")))
    response_columns = ("reply_id", "fetched_at", "http_status", "body")
    return final_calls.select(
        *requests.columns,
        when(is_success, col("attempt")).otherwise(retry.attempts).alias("attempts"),
        *[when(is_success, col(name)).alias(name) for name in response_columns],
        "records",
        "fields",
        error.alias("error"),
        coalesce(error, "failure.error").alias("last_error"),
        col("failure.http_status").alias("last_status"),
        col("failure.message").alias("last_message"),
    )
