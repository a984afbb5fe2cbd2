"""Snapshot loads of relational tables into Bronze."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallylake.jobs.ingestion.database_load import DatabaseLoader, SnapshotTableConfig
from tallylake.queries.workspace import REFERENCE_TIME, Workspace
from tallylake.run import Run
from tallylake.sources.database import ExportedDatabase


def _declare_columns(**types: str) -> list[dict[str, str]]:
    return [{"name": name, "datatype": datatype} for name, datatype in types.items()]


STATEMENTS_CONFIG = {
    "source_table": "invoice_statements",
    "target_table": "extratos",
    "enabled": 1,
    "columns": _declare_columns(
        id_fatura_bruta="BIGINT",
        id_fatura_download="BIGINT",
        situacao="VARCHAR(255)",
        num_fatura="VARCHAR(255)",
        valor_fatura="DECIMAL(38,10)",
        data_vencimento="TIMESTAMP",
        data_baixa="DATE",
    ),
}
PHASES_CONFIG = {
    "source_table": "opportunity_phases",
    "target_table": "fases_oportunidade",
    "enabled": 1,
    "columns": _declare_columns(
        id_fase_oportunidade="BIGINT",
        id_lead="BIGINT",
        situacao="VARCHAR(255)",
        data_inicio="TIMESTAMP",
        data_final="TIMESTAMP",
        situacao_original="VARCHAR(255)",
        tipo_produto="VARCHAR(255)",
        id_lead_fingerprint="BIGINT",
        id_usuario="BIGINT",
    ),
}
CHANGES_CONFIG = {
    "source_table": "statement_changes",
    "target_table": "alteracoes_extratos",
    "columns": _declare_columns(change_seq="BIGINT", id_fatura_download="BIGINT"),
    "partition_column": "id_fatura_download",
    "num_partitions": 8,
    "balanced": True,
}


def statement_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the statement and phase tables twice, and return the final statement snapshot."""
    loader = _make_loader(spark, data_dir)
    configs = [
        SnapshotTableConfig.from_config(entry)
        for entry in (STATEMENTS_CONFIG, PHASES_CONFIG)
    ]
    loader.load(configs, Run("run-1", REFERENCE_TIME - timedelta(days=1)))
    loader.load(configs, Run("run-2", REFERENCE_TIME))
    return spark.read.parquet(loader.folder(STATEMENTS_CONFIG["target_table"]))


def phase_parallel_load(
    spark: SparkSession,
    data_dir: str,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 4,
) -> DataFrame:
    """Snapshot the phases in parallel by lead ID range; ``bounds`` defaults to its min and max."""
    loader = _make_loader(spark, data_dir)
    source = loader.database.read(PHASES_CONFIG["source_table"])
    lower, upper = bounds or source.agg(F.min("id_lead"), F.max("id_lead")).first()
    partitioning = {
        "lower_bound": lower,
        "upper_bound": upper,
        "num_partitions": num_partitions,
    }
    config = SnapshotTableConfig.from_config(
        {**PHASES_CONFIG, "partition_column": "id_lead", **partitioning}
    )
    loader.load([config], Run("run-1", REFERENCE_TIME))
    return spark.read.parquet(loader.folder(config.target_table))


def balanced_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the change feed in balanced ranges, and return min, max and row count per range."""
    loader = _make_loader(spark, data_dir)
    (result,) = loader.load(
        [SnapshotTableConfig.from_config(CHANGES_CONFIG)], Run("run-1", REFERENCE_TIME)
    )
    snapshot = spark.read.parquet(loader.folder(result.table))
    partition_column = result.cuts.column
    return snapshot.groupBy(result.cuts.range_number().alias("range_no")).agg(
        F.min(partition_column).alias("min_value"),
        F.max(partition_column).alias("max_value"),
        count("*").alias("row_count"),
    )


def _make_loader(spark: SparkSession, data_dir: str) -> DatabaseLoader:
    workspace = Workspace.over(spark, data_dir)
    base_path = workspace.lake.location("bronze")
    return DatabaseLoader(
        ExportedDatabase(workspace.tables), base_path, "cobranca", "billing_db"
    )
