"""Streaming jobs that incrementally update Bronze and Gold tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_filter
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.names import normalize_name
from tallylake.jobs.gold.sales_totals import SalesTotals
from tallylake.jobs.ingestion.mirrors import get_statement_mirror
from tallylake.jobs.ingestion.sources import STREAMED_TITLES_ENTITY
from tallylake.jobs.silver.entities import get_quarantine_entity
from tallylake.operators.envelopes import record_maps, with_verdict
from tallylake.plans.endpoints import PAYABLES, RECEIVABLES
from tallylake.sources.api import REPLY_SCHEMA, filter_by_endpoints
from tallylake.storage.lakehouse import Lakehouse
from tallylake.streaming.sinks import append_to, for_each_batch

TITLE_FIELDS = ("Título", "Empresa", "Pessoa", "Data Vencimento", "Valor", "Valor Pago")


@dataclass(frozen=True)
class TitleIngestion:
    """Appends records from receivable and payable API responses to Bronze, exactly once.

    A running stream cannot add columns, so keys not in ``TITLE_FIELDS`` go to ``_other_fields``.
    Failed or invalid responses are quarantined.
    """

    lake: Lakehouse
    schema = REPLY_SCHEMA

    def __call__(self, responses: DataFrame) -> list[DataStreamWriter]:
        title_responses = filter_by_endpoints(responses, [RECEIVABLES, PAYABLES])
        record = col("record")
        records = record_maps(title_responses).select(
            "reply_id",
            "record_pos",
            *[record[key].alias(normalize_name(key)) for key in TITLE_FIELDS],
            map_filter(record, lambda key, _: ~key.isin(*TITLE_FIELDS)).alias(
                "_other_fields"
            ),
            col("environment").alias("_environment"),
            col("endpoint").alias("_endpoint"),
            col("fetched_at").alias("_extracted_at"),
        )
        invalid_responses = (
            with_verdict(title_responses)
            .dropna(subset="error")
            .select(*responses.columns, "error")
        )
        outputs = {
            STREAMED_TITLES_ENTITY: records,
            get_quarantine_entity(STREAMED_TITLES_ENTITY): invalid_responses,
        }
        return [
            append_to(self.lake, self.lake.table("bronze", entity), df)
            for entity, df in outputs.items()
        ]

    def read(self) -> DataFrame:
        return self.lake.table("bronze", STREAMED_TITLES_ENTITY).read()


@dataclass(frozen=True)
class StatementUpsert:
    """Merges a CDC stream into the statement mirror, handling duplicate and out-of-order events."""

    lake: Lakehouse
    schema = (
        "change_seq bigint, op string, id_fatura_bruta bigint, id_fatura_download bigint, "
        "situacao string, num_fatura string, valor_fatura decimal(15,2), data_vencimento timestamp"
    )

    def __call__(self, changes: DataFrame) -> list[DataStreamWriter]:
        statements = get_statement_mirror(self.lake)
        return [
            for_each_batch(
                self.lake, statements.mirror.table, changes, statements.apply
            )
        ]

    def read(self) -> DataFrame:
        return get_statement_mirror(self.lake).read()


@dataclass(frozen=True)
class MonthlySales:
    """Maintains monthly sales totals per company as new invoice versions supersede old ones."""

    lake: Lakehouse
    schema = (
        "numero string, empresa string, data_fatura string, valor_total string, "
        "_extracted_at timestamp"
    )

    def __call__(self, invoices: DataFrame) -> list[DataStreamWriter]:
        sales = SalesTotals.in_lake(self.lake, monthly=True)
        return [for_each_batch(self.lake, sales.totals, invoices, sales.apply)]

    def read(self) -> DataFrame:
        return SalesTotals.in_lake(self.lake, monthly=True).read()
