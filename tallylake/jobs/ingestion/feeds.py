"""Config-driven ingestion: append or merge each endpoint's records into its target table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tallylake.functions.names import quoted
from tallylake.jobs.ingestion.api_load import ApiLoader, Load
from tallylake.jobs.ingestion.bronze import StagedResponses, get_business_columns
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.tabulate import union_batches
from tallylake.session import materialize
from tallylake.storage.key_index import KEY, VERSION
from tallylake.storage.keyed import TARGET_TABLE_COLUMN, SEGMENT_COLUMN, KeyedTables
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.logs import logged

STRATEGIES = ("append", "merge")
MISSING_KEY_ENTITY = "registros_sem_chave"
DOCUMENT_KEY_COLUMN = "_document"

_CURRENT = "current"


@dataclass(frozen=True)
class Feed:
    """An endpoint's Bronze ``target`` table, and the record ``key`` that identifies a document.

    ``append`` keeps every record. ``merge`` upserts one row per environment and document, keeping
    the latest by run, then by response and record position.
    """

    endpoint: str
    target: str
    strategy: str = "append"
    key: str | None = None

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"Unknown strategy {self.strategy!r}; use {' or '.join(STRATEGIES)}"
            )
        if self.strategy == "merge" and not self.key:
            raise ValueError(f"Merging {self.endpoint} needs a key")

    def store(self, lake: Lakehouse) -> KeyedTables:
        return lake.keyed_tables(
            "bronze", {_CURRENT: self.target}, ["_environment", DOCUMENT_KEY_COLUMN]
        )


def ingest(
    loader: ApiLoader,
    plan: DataFrame,
    feeds: Sequence[Feed],
    only: Collection[str] | None = None,
) -> Load:
    """Fetch the plan's requests for all feeds, or ``only`` some endpoints, and store their records.

    Adds the ``_document``, ``_source_endpoint`` and ``_ingested_at`` columns. Failed requests and
    records with a null merge key are written to the forge layer. No ledger is used.
    """
    feeds_by_endpoint = {feed.endpoint: feed for feed in feeds}
    if len(feeds_by_endpoint) < len(feeds) or len(
        {feed.target for feed in feeds}
    ) < len(feeds):
        raise ValueError("Each feed needs an endpoint and a target of its own")
    if unknown := sorted(set(only or ()) - set(feeds_by_endpoint)):
        raise ValueError(f"No feed is configured for {', '.join(unknown)}")
    endpoints = list(feeds_by_endpoint if only is None else only)
    staged = StagedResponses.store(loader.fetch(plan, endpoints), rule=loader.rule)
    load = Load(plan, staged, {})
    if load.failures:
        loader.list_failures(staged.outcomes)
    for feed in map(feeds_by_endpoint.get, endpoints):
        with logged(loader.lake, loader.run, "ingest", "bronze", feed.target) as task:
            has_records = feed.endpoint in staged.with_records
            task.rows_written = _save(loader, staged, feed) if has_records else 0
        load.rows[feed.endpoint] = task.rows_written
    return load


def _save(loader: ApiLoader, staged: StagedResponses, feed: Feed) -> int:
    lake = loader.lake
    run = loader.run
    table = loader.lake.table("bronze", feed.target)
    metadata_columns = {
        DOCUMENT_KEY_COLUMN: feed.key or lit(None).cast("string"),
        "_source_endpoint": col("endpoint"),
        "_ingested_at": lit(run.clock),
    }
    if feed.strategy == "append":
        return staged.append_to(table, feed.endpoint, run, metadata_columns)

    # Pass the reserved merge columns as metadata so they override record fields of the same name.
    reserved = dict.fromkeys(
        (KEY, VERSION, TARGET_TABLE_COLUMN, SEGMENT_COLUMN), lit(0)
    )
    df = staged.bronze_rows(
        feed.endpoint, run, stamps=metadata_columns | reserved
    ).drop(*reserved)
    store = feed.store(lake)
    if table.exists() and not store.is_built():
        # The first merge overwrites the table, so include the previously appended rows.
        if DOCUMENT_KEY_COLUMN not in table.read().columns:
            raise ValueError(
                f"{table.name} was not written by a feed and cannot be merged into"
            )
        df = union_batches([df, table.read().drop(SEGMENT_COLUMN)])
    df = materialize(df, "records")
    record_json = to_json(
        struct(*map(quoted, get_business_columns(df.drop(*metadata_columns))))
    )
    lineage_columns = (
        "_process_id",
        "_environment",
        "_endpoint",
        "_reply_id",
        "_record_pos",
    )
    null_key_df = df.filter(col(DOCUMENT_KEY_COLUMN).isNull()).select(
        *lineage_columns, record_json.alias("record")
    )
    lake.table("forge", MISSING_KEY_ENTITY).write(null_key_df)

    version = struct("_ingested_at", "_process_id", "_reply_id", "_record_pos")
    keyed_df = df.dropna(subset=DOCUMENT_KEY_COLUMN).withColumns(
        {KEY: store.key, VERSION: version, TARGET_TABLE_COLUMN: lit(_CURRENT)}
    )
    columns = [quoted(name) for name in df.columns]
    return store.merge(
        latest_per_key(keyed_df, [KEY], [VERSION]), {_CURRENT: columns}
    ).total()
