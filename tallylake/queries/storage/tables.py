"""Queries for table creation, schema evolution, partitioning and compaction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallylake.functions.dates import utc_month_key
from tallylake.functions.declared_types import cast_to_declared, parse_declared_types
from tallylake.functions.text import amount, total
from tallylake.jobs.ingestion.bronze import (
    StagedResponses,
    append_in_batches,
    compact,
    read_bronze,
    get_valid_responses,
)
from tallylake.jobs.monitoring.tables import (
    compute_column_completeness,
    build_compaction_report,
    compute_table_sizes,
)
from tallylake.operators.dedupe import current
from tallylake.plans.endpoints import PAYABLES, RECEIVABLES
from tallylake.queries.workspace import Workspace
from tallylake.session import run_concurrently
from tallylake.sources.folders import ParquetExport
from tallylake.storage.lakehouse import LEDGER_ENTITY
from tallylake.storage.logs import JOB_LOG_ENTITY
from tallylake.storage.tables import rebalance_for_write

BALANCE_DECLARATION = [
    {"name": "empresa", "datatype": " varchar(2) "},
    {"name": "anomes", "datatype": "integer"},
    {"name": "Conta", "datatype": "INT"},
    {"name": "saldo_anterior", "datatype": "DECIMAL(18,2)"},
    {"name": "debito", "datatype": "DECIMAL(10)"},
    {"name": "credito", "datatype": "decimal(12,1)"},
    {"name": "saldo_final", "datatype": "NUMERIC(12,2)"},
]


def layer_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the layers, load five tables, rerun the setup and report the table sizes."""
    workspace = Workspace.over(spark, data_dir)
    lake = workspace.lake
    titles = workspace["bronze_titles"]
    seed_data = {
        ("forge", JOB_LOG_ENTITY): workspace["job_log"],
        ("bronze", LEDGER_ENTITY): workspace["checkpoint_ledger"],
        ("bronze", "clientes"): workspace["bronze_customers"],
        ("bronze", RECEIVABLES): titles.filter(col("_endpoint") == RECEIVABLES),
        ("bronze", PAYABLES): titles.filter(col("_endpoint") == PAYABLES),
    }
    lake.setup()
    run_concurrently(
        spark, [partial(lake.table(*key).append, df) for key, df in seed_data.items()]
    )
    lake.setup()
    return compute_table_sizes(lake, seed_data)


def cast_to_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the balances to a schema declared with database type names."""
    balances = ParquetExport(spark, data_dir)["bronze_balances"]
    return cast_to_declared(balances, parse_declared_types(BALANCE_DECLARATION))


def evolving_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly invoice batches to one table and report column completeness per batch."""
    workspace = Workspace.over(spark, data_dir)
    month = utc_month_key("fetched_at")
    responses = get_valid_responses(workspace["api_replies"], "faturas").withColumn(
        "batch_month", month
    )
    first_batch_by_column = append_in_batches(
        workspace.lake.table("bronze", "faturas"),
        StagedResponses.store(responses, "batch_month"),
        workspace.run,
    )
    batch = utc_month_key("_extracted_at").alias("batch_month")
    return compute_column_completeness(
        read_bronze(workspace.lake, "faturas"), batch, first_batch_by_column
    )


def partitioned_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the balances partitioned by month and return totals per partition.

    The latest partition is overwritten with its current records before aggregating.
    """
    workspace = Workspace.over(spark, data_dir)
    balances = workspace["bronze_balances"].filter(col("anomes").rlike(r"\A[0-9]{6}\z"))
    table = workspace.lake.table("bronze", "saldos")
    partition_columns = ["anomes"]
    table.create(balances.schema, partition_columns)
    table.write(
        rebalance_for_write(balances, partition_columns), "append", partition_columns
    )

    is_latest_month = col("anomes") == table.read().agg(F.max("anomes")).first()[0]
    latest_balances = current(table.read().filter(is_latest_month), "empresa", "conta")
    table.write(latest_balances, "overwrite_partitions", partition_columns)
    return (
        table.read()
        .groupBy("anomes")
        .agg(
            count("*").alias("row_count"),
            count_distinct("empresa").alias("companies"),
            total(amount("debito")).alias("debit_total"),
        )
        .withColumn("replaced", is_latest_month)
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the titles without exact duplicates and report the rows removed per month."""
    workspace = Workspace.over(spark, data_dir)
    titles = workspace["bronze_titles"]
    compacted = workspace.lake.table("bronze", "titulos")
    compact(titles, compacted)
    report = build_compaction_report(titles, compacted.read(), "titulo")
    return report.withColumnRenamed("distinct_keys", "titles")
