"""Expose ingested data under the logical table names used by downstream layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, map_entries

from tallylake.functions.dates import utc_date
from tallylake.functions.names import normal_name_of, quoted
from tallylake.jobs.ingestion.bronze import LOAD_DATE, get_business_columns, read_bronze
from tallylake.operators.dedupe import RECENCY_COLUMNS
from tallylake.operators.tabulate import union_batches
from tallylake.plans.endpoints import PAYABLES, RECEIVABLES
from tallylake.session import create_local_dataframe
from tallylake.sources.folders import read_folder
from tallylake.storage.lakehouse import Lakehouse

STREAMED_TITLES_ENTITY = "titulos_fluxo"


@dataclass(frozen=True)
class BronzeSource:
    """A logical table's source endpoints and stream, and the columns required downstream."""

    endpoints: tuple[str, ...]
    columns: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    streamed: str | None = None


BRONZE_SOURCES = {
    "bronze_titles": BronzeSource(
        (RECEIVABLES, PAYABLES),
        (
            *("titulo", "empresa", "pessoa", "fatura", "valor", "valor_pago"),
            *("data_emissao", "data_vencimento", "data_pagamento"),
        ),
        streamed=STREAMED_TITLES_ENTITY,
    ),
    "bronze_invoices": BronzeSource(
        ("faturas",),
        (
            "numero",
            "empresa",
            "cliente",
            "data_fatura",
            "situacao",
            "valor_total",
            "itens",
        ),
    ),
    "bronze_customers": BronzeSource(
        ("clientes",),
        ("id", "nome", "cpf_cnpj", "regiao", "situacao", "limite_credito"),
    ),
    "bronze_companies": BronzeSource(("empresas",), ("codigo", "razao_social")),
    "bronze_balances": BronzeSource(
        ("saldos",),
        (
            "empresa",
            "anomes",
            "conta",
            "saldo_anterior",
            "debito",
            "credito",
            "saldo_final",
        ),
    ),
    "bronze_accounts": BronzeSource(
        ("plano_contas",),
        ("codigo", "codigo_pai", "descricao"),
        {"codigo_pai": "conta_pai"},
    ),
}

# Database tables read by the standard jobs, with the columns those jobs require.
SNAPSHOT_SOURCES = {
    "invoice_statements": (
        "id_fatura_bruta bigint, id_fatura_download bigint, situacao string, num_fatura string, "
        "valor_fatura decimal(15,2), data_vencimento timestamp"
    ),
    "opportunity_phases": (
        "id_fase_oportunidade bigint, id_lead bigint, situacao string, data_inicio timestamp, "
        "data_final timestamp, situacao_original string, tipo_produto string, "
        "id_lead_fingerprint bigint, id_usuario bigint"
    ),
}


@dataclass(frozen=True)
class LakeTables:
    """Input tables for Silver, Gold and the checks, read from a lakehouse instead of an export.

    A table name is a key of ``BRONZE_SOURCES``, a database snapshot in ``folders``, or an
    endpoint. A table that has not been loaded yet is returned as an empty DataFrame.
    """

    lake: Lakehouse
    folders: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        return self.loaded_since(table, None)

    def loaded_since(self, table: str, start_date: date | None) -> DataFrame:
        """Return the rows written on or after ``start_date``, without scanning older files.

        Snapshots are always read in full.
        """
        spark = self.lake.spark
        if table in SNAPSHOT_SOURCES:
            snapshot = (
                read_folder(spark, self.folders[table])
                if table in self.folders
                else None
            )
            schema = f"{SNAPSHOT_SOURCES[table]}, _ingested_at timestamp"
            return (
                create_local_dataframe(spark, [], schema)
                if snapshot is None
                else snapshot
            )
        if table in self.folders:
            return spark.read.parquet(self.folders[table])
        source = BRONZE_SOURCES.get(table, BronzeSource((table,), ()))
        df = union_batches(
            read_bronze(self.lake, name, source.columns) for name in source.endpoints
        )
        if start_date:
            df = df.filter(col(LOAD_DATE) >= start_date)
        if (
            source.streamed
            and (stream := self.lake.table("bronze", source.streamed)).exists()
        ):
            modified_date = utc_date("_metadata.file_modification_time")
            streamed_df = (
                stream.read().filter(modified_date >= start_date)
                if start_date
                else stream.read()
            )
            df = union_batches([df, _to_bronze_schema(streamed_df, source.columns)])
        output_columns = [
            *map(quoted, get_business_columns(df)),
            "_environment",
            "_endpoint",
            *RECENCY_COLUMNS,
        ]
        rename_map = {**source.renamed, "_environment": "environment"}
        return df.select(output_columns).withColumnsRenamed(rename_map)


def _to_bronze_schema(streamed_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Align streamed rows with the batch schema, filling missing ``columns`` from the field map."""
    other_fields = map_entries("_other_fields")

    def extract_field(name: str) -> Column:
        matches = F.filter(
            other_fields,
            lambda entry: (normal_name_of(entry.key) == name) & entry.value.isNotNull(),
        )
        return array_min(matches)["value"]

    missing_columns = {
        name: extract_field(name) for name in columns if name not in streamed_df.columns
    }
    rename_map = {"reply_id": "_reply_id", "record_pos": "_record_pos"}
    return (
        streamed_df.withColumns(missing_columns)
        .withColumnsRenamed(rename_map)
        .drop("_other_fields")
    )
