"""Ingest API data into Bronze, in full or incrementally for the slices still open in the ledger.

A load fetches and stages its responses once, appends each endpoint's records to its table, and only
then appends to the ledger. The number of Spark jobs scales with endpoints, not with slices.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from tallylake.functions.dates import utc_date
from tallylake.jobs.ingestion.bronze import LOAD_DATE, StagedResponses, read_bronze
from tallylake.operators.tabulate import union_batches
from tallylake.operators.unwrapping import UnwrapRule, per_endpoint_rule
from tallylake.plans.endpoints import FULL_ENDPOINTS, INCREMENTAL_ENDPOINTS
from tallylake.plans.periods import DEFAULT_DAYS_BACK, DateRange
from tallylake.plans.requests import resolve_company_codes, plan_requests
from tallylake.plans.slicing import Slicer
from tallylake.run import Run
from tallylake.session import run_concurrently, materialize
from tallylake.sources.api import (
    REQUEST_KEY_COLUMNS,
    Api,
    RetryPolicy,
    filter_by_endpoints,
    resolve_requests,
)
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.ledger import (
    SLICE_KEY_COLUMNS,
    pending,
    slice_key_column,
    with_progress,
)

FAILURES_ENTITY = "falhas"

_REQUEST_SLICE_COLUMNS = ["environment", "endpoint", "slice_key"]
_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True, eq=False)
class Load:
    """The result of a load: its request plan, staged responses and rows appended per endpoint."""

    plan: DataFrame
    landing: StagedResponses
    rows: dict[str, int]

    @property
    def failures(self) -> int:
        return sum(batch.failures for batch in self.landing.batches.values())

    def slices(self) -> DataFrame:
        """Return one row per slice fetched by an incremental load, with its ``failed_requests``."""
        slices = self.landing.outcomes.groupBy(
            *_plan_slice_columns(self.plan), "last_entry_at"
        )
        return slices.agg(count("error").alias("failed_requests"))


@dataclass(frozen=True, eq=False)
class ApiLoader:
    """Loads data from an API into a lakehouse. A failed request never aborts the others.

    ``rules`` holds per-endpoint overrides for how responses are validated and unwrapped.
    """

    lake: Lakehouse
    api: Api
    run: Run
    retry: RetryPolicy = RetryPolicy()
    rules: Mapping[str, UnwrapRule] = field(default_factory=dict)

    @cached_property
    def rule(self) -> UnwrapRule:
        return per_endpoint_rule(self.rules)

    def load_full(
        self, environments: DataFrame, slicers: Mapping[str, Slicer] = FULL_ENDPOINTS
    ) -> Load:
        """Append a new snapshot of every full-load endpoint for every environment."""
        date_range = DateRange(self.run.today, self.run.today)
        plan = plan_requests(
            resolve_company_codes(None, environments), date_range, slicers
        )
        return self.load_requests(plan, slicers)

    def load_incremental(
        self,
        companies: DataFrame,
        *,
        today: date | None = None,
        days_back: int = DEFAULT_DAYS_BACK,
        start: date | str | None = None,
        end: date | str | None = None,
        slicers: Mapping[str, Slicer] = INCREMENTAL_ENDPOINTS,
    ) -> Load:
        """Load the open slices from ``start`` to ``end``, defaulting to the lookback window."""
        date_range = DateRange.resolve(today or self.run.today, days_back, start, end)
        return self.load_slices(plan_requests(companies, date_range, slicers), slicers)

    def load_requests(self, plan: DataFrame, endpoints: Collection[str]) -> Load:
        """Fetch every planned request and append its records, without using the ledger."""
        staged = StagedResponses.store(self.fetch(plan, endpoints), rule=self.rule)
        return Load(plan, staged, self._save(staged, staged))

    def load_slices(self, plan: DataFrame, endpoints: Collection[str]) -> Load:
        """Fetch the plan's open slices, append their records and then checkpoint them."""
        load = self.stage_slices(plan, endpoints)
        self.checkpoint(load)
        return load

    def stage_slices(self, plan: DataFrame, endpoints: Collection[str]) -> Load:
        """Run the recovery, fetch and append steps of :meth:`load_slices`, up to the checkpoint."""
        self.recover(endpoints)
        ledger_entries = filter_by_endpoints(self.lake.ledger().entries(), endpoints)
        outcomes = self.fetch(pending(plan, ledger_entries), endpoints)
        staged = complete = StagedResponses.store(outcomes, rule=self.rule)
        if "slice_key" in plan.columns:
            failed_slices = staged.outcomes.dropna(subset="error").select(
                _REQUEST_SLICE_COLUMNS
            )
            complete_outcomes = staged.outcomes.join(
                failed_slices, _REQUEST_SLICE_COLUMNS, "left_anti"
            )
            complete = replace(staged, outcomes=complete_outcomes)
        return Load(plan, staged, self._save(staged, complete))

    def checkpoint(self, load: Load) -> None:
        """Close every successfully fetched slice in the ledger, even if it returned no records."""
        if any(batch.answers for batch in load.landing.batches.values()):
            complete_slices = load.slices().filter(col("failed_requests") == 0)
            closed_at = greatest(lit(self.run.clock), "last_entry_at")
            self.lake.ledger().close(complete_slices, self.run, closed_at)

    def recover(self, endpoints: Collection[str]) -> int:
        """Checkpoint the slices written by an interrupted run so that they are not loaded twice.

        Rows come from an interrupted run if their slice is open and was not reopened after they
        were fetched. Every run starts with this step, so only partitions on or after the date of an
        endpoint's latest checkpoint need to be scanned.
        """
        loaded_endpoints = [
            name for name in endpoints if self.lake.table("bronze", name).exists()
        ]
        if not loaded_endpoints:
            return 0
        # A run may also have failed after committing its files but before registering partitions.
        tables = [self.lake.table("bronze", name) for name in loaded_endpoints]
        run_concurrently(
            self.lake.spark, [table.register_partitions for table in tables]
        )
        ledger = self.lake.ledger()
        ledger_entries = filter_by_endpoints(ledger.entries(), loaded_endpoints)
        checkpoints = ledger_entries.dropna(subset="last_value").groupBy("endpoint")
        watermarks = dict(checkpoints.agg(F.max(utc_date("last_success"))).collect())
        recent_rows = union_batches(
            read_bronze(self.lake, name)
            .filter(
                col(LOAD_DATE) >= min(watermarks.get(name, _EPOCH), self.run.started_on)
            )
            .select(*_row_slice_columns(), "_reopened_at", "_extracted_at")
            for name in loaded_endpoints
        )
        saved_slices = recent_rows.groupBy(*SLICE_KEY_COLUMNS, "_reopened_at").agg(
            F.max("_extracted_at").alias("saved_at")
        )
        slices_to_close = pending(saved_slices, ledger_entries).filter(
            col("_reopened_at").eqNullSafe(col("last_entry_at"))
        )
        if slices_to_close.isEmpty():
            return 0
        return ledger.close(
            slices_to_close, self.run, greatest("saved_at", "last_entry_at")
        )

    def fetch(
        self, requests: DataFrame, endpoints: Collection[str] | None = None
    ) -> DataFrame:
        """Return the outcome of each request after retries, without writing to any table."""
        requests = filter_by_endpoints(requests, endpoints)
        responses = filter_by_endpoints(
            self.api.call(requests, self.retry, self.run), endpoints
        )
        slice_columns = [
            name for name in ("slice_key", "last_entry_at") if name in requests.columns
        ]
        return resolve_requests(
            requests.select(*REQUEST_KEY_COLUMNS, *slice_columns),
            responses,
            self.retry,
            self.rule,
        )

    def try_requests(self, requests: DataFrame) -> DataFrame:
        """Fetch requests for any endpoint, record the failures and return every outcome."""
        outcomes = materialize(self.fetch(requests).drop("body", "fields"), "outcomes")
        self.list_failures(outcomes)
        return outcomes

    def list_failures(self, outcomes: DataFrame) -> int:
        """Append the failed requests and their last error to the dead-letter table."""
        failures = outcomes.dropna(subset="error").select(
            *REQUEST_KEY_COLUMNS,
            "attempts",
            "error",
            col("last_status").alias("http_status"),
            col("last_message").alias("message"),
            lit(self.run.clock).alias("failed_at"),
            lit(self.run.id).alias("run_id"),
        )
        return self.lake.table("forge", FAILURES_ENTITY).append(failures)

    def saved_rows(
        self, endpoint: str, expected_columns: Collection[str] = ()
    ) -> DataFrame:
        """Return the rows that this run has appended to an endpoint's table."""
        return read_bronze(self.lake, endpoint, expected_columns).filter(
            (col(LOAD_DATE) == self.run.load_date) & (col("_process_id") == self.run.id)
        )

    def report(self, load: Load) -> DataFrame:
        """Return each planned slice's ``outcome``, Bronze record count and checkpoint status."""
        planned_slices = load.plan.select(_plan_slice_columns(load.plan))
        if "slice_key" in load.plan.columns:
            planned_slices = planned_slices.distinct()
        saved_batches = [
            self.saved_rows(name).select(_row_slice_columns()) for name in load.rows
        ]
        row_counts = (
            union_batches([planned_slices.limit(0), *saved_batches])
            .groupBy(SLICE_KEY_COLUMNS)
            .count()
        )
        failure_count = col("failed_requests")
        outcome = (
            when(failure_count.isNull(), "skipped")
            .when(failure_count > 0, "failed")
            .otherwise("loaded")
        )
        return (
            with_progress(planned_slices, self.lake.ledger().entries())
            .join(load.slices(), SLICE_KEY_COLUMNS, "left")
            .join(row_counts, SLICE_KEY_COLUMNS, "left")
            .select(
                *SLICE_KEY_COLUMNS,
                outcome.alias("outcome"),
                "failed_requests",
                coalesce("count", lit(0)).alias("records"),
                col("is_closed").alias("checkpointed"),
            )
        )

    def _save(
        self, staged: StagedResponses, complete: StagedResponses
    ) -> dict[str, int]:
        def append_records(endpoint: str) -> int:
            return complete.append_to(
                self.lake.table("bronze", endpoint), endpoint, self.run
            )

        write_tasks = [
            partial(append_records, endpoint) for endpoint in staged.with_records
        ]
        if any(batch.failures for batch in staged.batches.values()):
            write_tasks.append(partial(self.list_failures, staged.outcomes))
        return dict(
            zip(staged.with_records, run_concurrently(self.lake.spark, write_tasks))
        )


def _plan_slice_columns(plan: DataFrame) -> list[Column | str]:
    return [
        "environment",
        "endpoint",
        col(slice_key_column(plan)).alias("parameter_key"),
    ]


def _row_slice_columns() -> list[Column]:
    source_columns = ("_environment", "_endpoint", "_slice_key")
    return [
        col(source).alias(name)
        for source, name in zip(source_columns, SLICE_KEY_COLUMNS, strict=True)
    ]
