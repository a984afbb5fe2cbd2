"""API Bronze tables: convert stored responses to rows, and read those rows back."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, when

from tallylake.functions.names import quoted
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.envelopes import with_verdict
from tallylake.operators.json_scan import ScanConfig
from tallylake.operators.repeats import split_possible_repeats
from tallylake.operators.tabulate import (
    RECORDS_PER_TASK,
    BatchSummary,
    field_name,
    summarize_batches,
    build_text_table,
    add_missing_text_columns,
)
from tallylake.operators.unwrapping import STANDARD, UnwrapRule
from tallylake.run import Run
from tallylake.session import materialize
from tallylake.sources.api import REQUEST_KEY_COLUMNS, filter_by_endpoints
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.ledger import slice_key_column
from tallylake.storage.tables import Table, rebalance_for_write

LOAD_DATE = "load_date"

# Metadata columns added to every Bronze row alongside the record's own fields.
AUDIT_COLUMNS = {
    "_environment": "string",
    "_endpoint": "string",
    "_slice_key": "string",
    "_reopened_at": "timestamp",
    "_reply_id": "bigint",
    "_record_pos": "int",
    "_extracted_at": "timestamp",
    "_processed_at": "timestamp",
    "_process_id": "string",
    LOAD_DATE: "date",
}


@dataclass(frozen=True, eq=False)
class StagedResponses:
    """Responses and their validation results in shared storage, in one batch per table write."""

    outcomes: DataFrame
    group: str
    batches: dict[str, BatchSummary]
    too_wide: Sequence[str]
    rule: UnwrapRule
    scan: ScanConfig | None

    @classmethod
    def store(
        cls, responses: DataFrame, group: str = "endpoint", rule: UnwrapRule = STANDARD
    ) -> StagedResponses:
        """Stage responses that were validated with ``rule``, partitioned by ``group``.

        If a batch exceeds the table column limit, its valid responses get the error ``too_wide``.
        """
        observation, scan = Observation(), ScanConfig()
        observed_df = responses.observe(
            observation, count_if(scan.applies).alias("long")
        )
        staged_df = materialize(observed_df, "landing", [group])
        batches = summarize_batches(staged_df, group)
        too_wide = [name for name, summary in batches.items() if summary.is_too_wide]
        if too_wide:
            is_rejected = col(group).isin(too_wide) & col("error").isNull()
            overrides = {"error": "too_wide", "records": 0, "fields": None}
            staged_df = staged_df.withColumns(
                {
                    name: when(is_rejected, value).otherwise(col(name))
                    for name, value in overrides.items()
                }
            )
            batches = summarize_batches(staged_df, group)
        return cls(
            staged_df,
            group,
            batches,
            too_wide,
            rule,
            scan if observation.get["long"] else None,
        )

    def require_all(self) -> StagedResponses:
        """Raise if any batch was rejected. For jobs that have no failure list to record it in."""
        if self.too_wide:
            raise ValueError(
                f"Too many distinct record keys in {', '.join(self.too_wide)}"
            )
        return self

    @property
    def with_records(self) -> list[str]:
        """The names of the non-empty batches, in order."""
        return [name for name, summary in self.batches.items() if summary.records]

    def append_to(
        self,
        table: Table,
        batch: str,
        run: Run,
        stamps: Mapping[str, Column | str] | None = None,
    ) -> int:
        return table.append(self.bronze_rows(batch, run, stamps=stamps), [LOAD_DATE])

    def bronze_rows(
        self,
        batch: str,
        run: Run,
        extracted_at: Column | None = None,
        stamps: Mapping[str, Column | str] | None = None,
    ) -> DataFrame:
        """Return a batch's records as string columns with normalized names.

        The audit columns and any extra metadata columns in ``stamps`` are added to each row.
        """
        responses = self.outcomes.filter(
            (col(self.group) == batch) & (col("records") > 0)
        )
        run_timestamp = lit(run.clock)
        reopened_at = (
            col("last_entry_at") if "last_entry_at" in responses.columns else lit(None)
        )
        stamps = {
            **(stamps or {}),
            "_environment": col("environment"),
            "_endpoint": col("endpoint"),
            "_slice_key": col(slice_key_column(responses)),
            "_reopened_at": reopened_at.cast("timestamp"),
            "_reply_id": col("reply_id"),
            "_record_pos": col("record_pos"),
            "_extracted_at": run_timestamp if extracted_at is None else extracted_at,
            "_processed_at": run_timestamp,
            "_process_id": lit(run.id),
            LOAD_DATE: lit(run.load_date),
        }
        summary = self.batches[batch]
        repartition = summary.largest_reply > RECORDS_PER_TASK
        return build_text_table(
            responses,
            summary.fields,
            stamps,
            self.rule,
            spread=repartition,
            scan=self.scan,
        )


def read_bronze(
    lake: Lakehouse, endpoint: str, expected_columns: Iterable[str] = ()
) -> DataFrame:
    """Read an endpoint's table, adding any missing ``expected_columns``.

    The result is empty before the table's first load.
    """
    table = lake.table("bronze", endpoint)
    if table.exists():
        return add_missing_text_columns(table.read(), expected_columns)
    audit_columns = [
        lit(None).cast(dtype).alias(name) for name, dtype in AUDIT_COLUMNS.items()
    ]
    return add_missing_text_columns(
        lake.spark.range(1).select(audit_columns).limit(0), expected_columns
    )


def get_business_columns(bronze_df: DataFrame) -> list[str]:
    """Return the columns that came from the source records, excluding audit columns."""
    return [name for name in bronze_df.columns if name not in AUDIT_COLUMNS]


def append_in_batches(
    table: Table, staged: StagedResponses, run: Run
) -> dict[str, str]:
    """Append each batch separately, and return the batch in which each column first appeared."""
    first_seen = {}
    for batch in staged.require_all().with_records:
        batch_df = staged.bronze_rows(batch, run, col("fetched_at"))
        table.append(batch_df, [LOAD_DATE])
        first_seen = (
            dict.fromkeys(map(field_name, get_business_columns(batch_df)), batch)
            | first_seen
        )
    return first_seen


def get_valid_responses(
    responses: DataFrame, *endpoints: str, rule: UnwrapRule = STANDARD
) -> DataFrame:
    """Return the responses from ``endpoints`` that pass validation, ready for staging."""
    return with_verdict(filter_by_endpoints(responses, endpoints), rule).filter(
        col("error").isNull()
    )


def rebuild_from_archive(
    lake: Lakehouse,
    run: Run,
    responses: DataFrame,
    endpoint: str,
    rule: UnwrapRule = STANDARD,
) -> int:
    """Overwrite an endpoint's table with the records of each request's latest valid response.

    Does not call the API or read the ledger. If the job fails, the existing table is preserved.
    """
    latest_df = latest_per_key(
        get_valid_responses(responses, endpoint, rule=rule),
        REQUEST_KEY_COLUMNS,
        ["reply_id"],
    )
    staged = StagedResponses.store(latest_df, rule=rule)
    if staged.require_all().with_records:
        bronze_df = staged.bronze_rows(endpoint, run, col("fetched_at"))
    else:
        bronze_df = read_bronze(lake, endpoint).limit(0)
    return lake.table("bronze", endpoint).replace(bronze_df, [LOAD_DATE])


def compact(
    bronze_df: DataFrame, target: Table, partition_by: Sequence[str] = ()
) -> int:
    """Rewrite a table, in place or to another target, removing exact duplicate rows."""
    possible_duplicates, unique_df = split_possible_repeats(
        bronze_df, list(map(quoted, bronze_df.columns))
    )
    deduped_df = unique_df.union(possible_duplicates.distinct())
    return target.replace(
        rebalance_for_write(deduped_df, partition_by) if partition_by else deduped_df,
        partition_by,
    )
