"""Idempotent streaming sinks that tolerate micro-batch replays after a restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.mirror import MergeOnReadTable
from tallylake.storage.tables import Table


def append_to(lake: Lakehouse, table: Table, df: DataFrame) -> DataStreamWriter:
    """Append using Spark's file sink, whose commit log gives readers exactly-once semantics."""
    table.create(df.schema)
    return (
        _create_checkpointed_writer(lake, table, df)
        .format(table.format)
        .option("path", table.folder)
    )


def for_each_batch(
    lake: Lakehouse,
    table: Table,
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Pass each batch of new or updated rows to ``process_batch``, which must be idempotent."""
    writer = _create_checkpointed_writer(lake, table, df).outputMode("update")
    return writer.foreachBatch(lambda batch, _: process_batch(batch))


def upsert_into(
    lake: Lakehouse, target: MergeOnReadTable, aggregates: DataFrame
) -> DataStreamWriter:
    """Keep ``target`` in sync with a streaming aggregation by upserting the changed groups."""
    return for_each_batch(lake, target.table, aggregates, target.merge)


def _create_checkpointed_writer(
    lake: Lakehouse, table: Table, df: DataFrame
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", lake.files(f"progress/{table.name}")
    )
