"""Conform the API's master data into Silver dimensions with a common schema.

Every valid response from these endpoints, even an empty one, is a full snapshot of its environment.
Facts reference members by surrogate key, so members are never deleted and their keys never change.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from tallylake.functions.text import clean
from tallylake.jobs.ingestion.bronze import get_valid_responses
from tallylake.jobs.silver.entities import get_quarantine_entity
from tallylake.operators.envelopes import record_texts
from tallylake.operators.tabulate import union_batches
from tallylake.operators.unwrapping import STANDARD
from tallylake.run import Run
from tallylake.session import run_concurrently, materialize
from tallylake.sources.api import filter_by_endpoints
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.logs import logged

NATURAL_KEY = ["environment", "codigo"]

_SNAPSHOT_RULE = STANDARD.preferring("Data/Lista")
_MERGE_NUMBER_COLUMN = "merge_no"
_MERGES_PROPERTY = "tallylake.merges"


@dataclass(frozen=True)
class Dimension:
    """An endpoint's Silver table, its ``code`` field and its name fields in priority order."""

    endpoint: str
    target: str
    code: str = "Código"
    names: Sequence[str] = ("Razão Social", "Razao.Social", "Descrição", "Descricao")


STANDARD_DIMENSIONS = (
    Dimension("empresas", "dim_empresa"),
    Dimension("filiais", "dim_filial"),
    Dimension("fornecedores", "dim_fornecedor"),
    Dimension("centros_custo", "dim_centro_custo"),
    Dimension("produtos", "dim_produto"),
    Dimension("tipos_operacao", "dim_tipo_operacao"),
)


def conform_dimensions(
    lake: Lakehouse,
    run: Run,
    responses: DataFrame,
    dimensions: Sequence[Dimension] = STANDARD_DIMENSIONS,
) -> DataFrame:
    """Merge the unprocessed snapshots in ``responses`` and return all dimension members.

    A member is identified by its environment and cleaned code. Its latest record supplies ``nome``,
    ``reply_id`` and ``data_atualizacao``. ``snapshots`` counts the snapshots that contain it, and
    ``in_source`` indicates whether the latest one does. Records without a code are quarantined.
    Apart from ``member_key``, the result does not depend on how the responses were batched.
    """
    valid_responses = get_valid_responses(
        responses, *(dim.endpoint for dim in dimensions), rule=_SNAPSHOT_RULE
    )
    projected = valid_responses.select(
        "environment", "endpoint", "reply_id", "fetched_at", "http_status", "body"
    )
    snapshots = materialize(projected, "snapshots", ["endpoint"])

    def conform_dimension(dimension: Dimension) -> DataFrame:
        with logged(
            lake, run, "conform_dimensions", "silver", dimension.target
        ) as task:
            endpoint_snapshots = filter_by_endpoints(snapshots, [dimension.endpoint])
            task.rows_written = _merge(lake, dimension, endpoint_snapshots)
        members = lake.table("silver", dimension.target).read()
        return members.withColumn("dimension", lit(dimension.endpoint))

    return union_batches(
        run_concurrently(
            lake.spark, [partial(conform_dimension, dim) for dim in dimensions]
        )
    )


def _merge(lake: Lakehouse, dimension: Dimension, snapshots: DataFrame) -> int:
    """Write response ids and rejected records partitioned by merge number, then upsert the members.

    The merge number is committed to the dimension table together with its rows. Partial output from
    a failed merge is therefore overwritten by the next one, and no snapshot is counted twice.
    """
    dimension_table = lake.table("silver", dimension.target)
    merge_log = lake.table("silver", f"{dimension.target}_respostas")
    quarantine = lake.table("silver", get_quarantine_entity(dimension.target))
    last_merge_no = int(dimension_table.get_property(_MERGES_PROPERTY) or 0)
    if last_merge_no:
        processed = merge_log.read().filter(col(_MERGE_NUMBER_COLUMN) <= last_merge_no)
        snapshots = materialize(
            snapshots.join(processed, "reply_id", "left_anti"), "new-snapshots"
        )
        if snapshots.isEmpty():
            return 0

    name_fields = {f"nome_{n}": key for n, key in enumerate(dimension.names, 1)}
    raw_records = record_texts(
        snapshots, {"codigo": dimension.code, **name_fields}, _SNAPSHOT_RULE
    )
    records = materialize(raw_records.drop("endpoint", "http_status"), "records")
    rejected = records.filter(clean("codigo").isNull()).withColumn(
        "reason", lit("no code")
    )
    response_ids = snapshots.select("environment", "reply_id")
    for table, df in (merge_log, response_ids), (quarantine, rejected):
        if table.exists():
            table.drop_partition(_MERGE_NUMBER_COLUMN, last_merge_no + 1)
        table.replace_partitions(
            df.withColumn(_MERGE_NUMBER_COLUMN, lit(last_merge_no + 1)),
            [_MERGE_NUMBER_COLUMN],
        )

    updates = records.select(
        "environment",
        clean("codigo").alias("codigo"),
        "reply_id",
        "record_pos",
        coalesce(*map(clean, name_fields)).alias("nome"),
        col("fetched_at").alias("data_atualizacao"),
    ).dropna(subset="codigo")
    df = _merge_members(
        dimension_table.read() if last_merge_no else None, updates, merge_log.read()
    )
    return dimension_table.replace(
        df, properties={_MERGES_PROPERTY: str(last_merge_no + 1)}
    )


def _merge_members(
    existing: DataFrame | None, updates: DataFrame, merge_log: DataFrame
) -> DataFrame:
    attribute_cols = ("reply_id", "nome", "data_atualizacao")
    latest_record = max_by(
        struct(*attribute_cols), struct("reply_id", "record_pos")
    ).alias("newest")
    members = (
        updates.groupBy(NATURAL_KEY)
        .agg(latest_record, count_distinct("reply_id").alias("snapshots"))
        .withColumn("member_key", lit(None).cast("bigint"))
    )
    max_key = 0
    if existing is not None:
        max_key = existing.agg(F.max("member_key")).first()[0] or 0
        members = (
            members.unionByName(
                existing.withColumn("newest", struct(*attribute_cols)).select(
                    members.columns
                )
            )
            .groupBy(NATURAL_KEY)
            .agg(
                F.max("newest").alias("newest"),
                F.sum("snapshots").alias("snapshots"),
                F.max("member_key").alias("member_key"),
            )
        )
    latest_snapshots = merge_log.groupBy("environment").agg(
        F.max("reply_id").alias("last")
    )
    new_surrogate_key = monotonically_increasing_id() + (max_key + 1)
    return members.join(
        materialize(latest_snapshots, "last-snapshots"), "environment"
    ).select(
        *NATURAL_KEY,
        coalesce("member_key", new_surrogate_key).alias("member_key"),
        "newest.*",
        "snapshots",
        (col("newest.reply_id") == col("last")).alias("in_source"),
    )
