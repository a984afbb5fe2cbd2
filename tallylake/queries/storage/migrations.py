"""Data and schema migration queries."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallylake.functions.text import TOTAL_TYPE, total
from tallylake.jobs.migrations.legacy_bronze import migrate_legacy_table
from tallylake.jobs.migrations.schema_updates import (
    SchemaUpdateResult,
    Update,
    apply_updates,
)
from tallylake.queries.workspace import Workspace
from tallylake.session import create_local_dataframe

STATEMENT_UPDATES = (
    Update(1, "add", "moeda", "string", value="BRL"),
    Update(2, "rename", "num_fatura", new_name="numero"),
    Update(3, "retype", "valor_fatura", "decimal(38,10)"),
    Update(4, "retype", "data_vencimento", "date"),
    Update(5, "retype", "valor_fatura", "decimal(5,2)"),
    Update(6, "drop", "observacao"),
)

_UPDATE_REPORT_SCHEMA = (
    "version int, status string, bad_values bigint, column_names string, row_count bigint, "
    f"filled_cells bigint, valor_total {TOTAL_TYPE}"
)


def legacy_bronze_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy invoices to SQL nulls and JSON line items, and return the new table."""
    workspace = Workspace.over(spark, data_dir)
    return migrate_legacy_table(
        workspace.lake,
        workspace.run,
        workspace["bronze_invoices"],
        "faturas",
        keys=["numero"],
        nested=["itens"],
    )


def apply_schema_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply six schema updates to the statements table and report its statistics after each."""
    workspace = Workspace.over(spark, data_dir)
    report = []
    table = workspace.lake.table("bronze", "extratos")
    table.replace(workspace["invoice_statements"])

    def record_table_stats(result: SchemaUpdateResult) -> None:
        df = table.read()
        stats = df.agg(count("*"), sum(map(count, df.columns)), total("valor_fatura"))
        report.append((*astuple(result), ",".join(sorted(df.columns)), *stats.first()))

    apply_updates(
        workspace.lake, workspace.run, table, STATEMENT_UPDATES, record_table_stats
    )
    return create_local_dataframe(spark, report, _UPDATE_REPORT_SCHEMA)
