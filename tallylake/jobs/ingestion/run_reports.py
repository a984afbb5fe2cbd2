"""Load reporting: run audits and dry-run previews."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
    when,
)

from tallylake.jobs.ingestion.api_load import ApiLoader, Load
from tallylake.operators.dedupe import first_per_key
from tallylake.operators.envelopes import texts_by_endpoint
from tallylake.plans.endpoints import DOCUMENT_FIELDS
from tallylake.run import Run
from tallylake.session import materialize
from tallylake.sources.api import filter_by_endpoints
from tallylake.storage.ledger import pending
from tallylake.storage.tables import Table

AUDIT_ENTITY = "auditoria"
PREVIEW_RECORDS = 3


def audit(
    load: Load, table: Table, run: Run, execution_type: str = "normal"
) -> DataFrame:
    """Append an audit row for each environment that loaded records, and return these rows."""
    loaded_endpoints = collect_set(when(col("records") > 0, col("endpoint")))
    summary_df = load.landing.outcomes.groupBy("environment").agg(
        size(loaded_endpoints).cast("bigint").alias("endpoints_processed"),
        array_join(sort_array(loaded_endpoints), ",").alias("endpoints_list"),
        count("error").alias("errors_count"),
        F.sum("records").alias("total_records"),
    )
    metadata_columns = {
        "execution_id": lit(run.id),
        "execution_date": lit(run.today),
        "execution_type": lit(execution_type),
        "timestamp": lit(run.clock),
    }
    table.append(
        summary_df.filter(col("total_records") > 0).withColumns(metadata_columns)
    )
    return table.read().filter(col("execution_id") == run.id)


def preview(
    loader: ApiLoader,
    plan: DataFrame,
    ledger_entries: DataFrame,
    endpoints: Collection[str],
    shown: int = PREVIEW_RECORDS,
) -> DataFrame:
    """Fetch the plan's pending slices and return each endpoint's first documents and record count.

    Does not modify Bronze or the ledger. Failed requests go to the dead-letter table.
    """
    pending_requests = pending(plan, filter_by_endpoints(ledger_entries, endpoints))
    responses = materialize(loader.fetch(pending_requests, endpoints), "preview")
    loader.list_failures(responses)

    group_keys = ["environment", "endpoint"]
    non_empty_df = responses.filter(col("records") > 0)
    totals = non_empty_df.groupBy(group_keys).agg(
        F.sum("records").alias("total_records")
    )
    # A group's first N records are within its first N non-empty responses, so parse only those.
    first_responses = first_per_key(
        non_empty_df, group_keys, ["parameter_key"], shown, "answer_rank"
    )
    records = texts_by_endpoint(
        first_responses, {"document": DOCUMENT_FIELDS}, loader.rule
    )
    ranked_df = first_per_key(
        records, group_keys, ["parameter_key", "record_pos"], shown, "preview_rank"
    )
    return ranked_df.join(totals, group_keys).select(
        *group_keys, "preview_rank", "parameter_key", "document", "total_records"
    )
