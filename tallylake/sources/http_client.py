"""Executor-side HTTP client: rate-limited API calls over keep-alive connections."""

from __future__ import annotations

import http.client
import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Key of the credentials block. The misspelling is required by the API.
AUTH_KEY = "AutheticationToken"
HEADERS = {"Content-Type": "application/json", "Accept": "application/json"}

# Key of the fallback account, used for environments without their own account.
ANY_ENVIRONMENT = "*"

# Reply ID layout: the call's millisecond timestamp, a 10-bit partition ID and a 12-bit counter.
MAX_TASKS = 1 << 10
_CALLS_PER_MILLISECOND = 1 << 12
_ID_EPOCH = datetime(2020, 1, 1, tzinfo=UTC)

# Flush buffered replies to Spark once their bodies and parameter keys total this many characters.
_FLUSH_SIZE = 1 << 23


@dataclass(frozen=True)
class Account:
    """Base URL and credentials for an environment's API. Never stored in a DataFrame."""

    base_url: str
    username: str
    password: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Route:
    """Path, HTTP method and timeout for an endpoint."""

    path: str
    method: str = "POST"
    timeout: float = 180


class Transport(Protocol):
    def send(
        self,
        method: str,
        url: str,
        body: bytes | None,
        headers: Mapping[str, str],
        timeout: float,
    ) -> tuple[int, str]:
        """Return the status code and body. Raise ``OSError`` if no complete response arrives."""

    def close(self) -> None: ...


class KeepAliveTransport:
    """HTTP transport that reuses one connection per host. Redirects are not followed."""

    def __init__(self) -> None:
        self._connections: dict[tuple[str, str, float], http.client.HTTPConnection] = {}

    def send(
        self,
        method: str,
        url: str,
        body: bytes | None,
        headers: Mapping[str, str],
        timeout: float,
    ) -> tuple[int, str]:
        scheme, host, path, query, _ = urlsplit(url)
        if (scheme, host, timeout) not in self._connections:
            connection_cls = (
                http.client.HTTPSConnection
                if scheme == "https"
                else http.client.HTTPConnection
            )
            self._connections[scheme, host, timeout] = connection_cls(
                host, timeout=timeout
            )
        connection = self._connections[scheme, host, timeout]
        try:
            connection.request(
                method, f"{path}?{query}" if query else path, body, dict(headers)
            )
            response = connection.getresponse()
            charset = response.headers.get_content_charset("utf-8-sig")
            return response.status, response.read().decode(charset, errors="replace")
        except (OSError, LookupError, http.client.HTTPException) as error:
            connection.close()
            raise OSError(f"No usable reply from {host}") from error

    def close(self) -> None:
        for connection in self._connections.values():
            connection.close()


@dataclass(frozen=True)
class BatchCaller:
    """Maps Arrow batches of requests to batches of replies, calling the API sequentially."""

    accounts: Mapping[str, Account]
    routes: Mapping[str, Route]
    seconds_per_call: float
    transport: Callable[[], Transport]
    reply_schema: pa.Schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        replies = []
        buffered_chars = 0
        next_call_at = time.monotonic()
        with closing(self.transport()) as transport:
            for call_index, request in enumerate(requests):
                if (wait_seconds := next_call_at - time.monotonic()) > 0:
                    time.sleep(wait_seconds)
                next_call_at = time.monotonic() + self.seconds_per_call
                replies.append(self._call(transport, request, call_index))
                buffered_chars += len(replies[-1]["body"] or "") + len(
                    request["parameter_key"]
                )
                if buffered_chars >= _FLUSH_SIZE:
                    yield pa.RecordBatch.from_pylist(replies, self.reply_schema)
                    replies, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(replies, self.reply_schema)

    def _call(self, transport: Transport, request: dict, call_index: int) -> dict:
        fetched_at = datetime.now(UTC)
        start_time = time.monotonic()
        try:
            status, body = self._exchange(transport, request)
        except OSError:
            status, body = None, None
        return {
            **request,
            "reply_id": _reply_id(fetched_at, call_index),
            "fetched_at": fetched_at,
            "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            "http_status": status,
            "body": body,
        }

    def _exchange(self, transport: Transport, request: dict) -> tuple[int, str]:
        return transport.send(*self._message(request))

    def _message(
        self, request: dict
    ) -> tuple[str, str, bytes | None, dict[str, str], float]:
        environment = request["environment"]
        route = self.routes[request["endpoint"]]
        account = self.accounts.get(environment, self.accounts.get(ANY_ENVIRONMENT))
        if account is None:
            raise KeyError(f"No account for the environment {environment}")
        credentials = {
            "Username": account.username,
            "Password": account.password,
            "EnvironmentName": environment,
        }
        message = {AUTH_KEY: credentials, "Data": json.loads(request["payload"])}
        url = account.base_url.rstrip("/") + route.path
        body = json.dumps(message).encode()
        if route.method.upper() == "GET":
            query = urlencode(
                {key: json.dumps(value) for key, value in message.items()}
            )
            url, body = f"{url}?{query}", None
        return (
            route.method.upper(),
            url,
            body,
            {**HEADERS, **account.headers},
            route.timeout,
        )


class ReplayCaller(BatchCaller):
    """Builds and rate-limits each request, then returns its ``recorded`` reply without sending."""

    def _exchange(self, transport: Transport, request: dict) -> tuple[int, str]:
        *_, timeout = self._message(request)
        reply = request["recorded"]
        if reply is None or (reply["elapsed_ms"] or 0) > timeout * 1000:
            raise TimeoutError
        return reply["http_status"], reply["body"]


def _reply_id(fetched_at: datetime, call_index: int) -> int:
    timestamp_ms = int((fetched_at - _ID_EPOCH).total_seconds() * 1000)
    id_prefix = timestamp_ms * MAX_TASKS + TaskContext.get().partitionId()
    return id_prefix * _CALLS_PER_MILLISECOND + call_index % _CALLS_PER_MILLISECOND
