"""Write a Parquet export from in-memory rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TYPES = {
    "": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "money": pa.decimal128(15, 2),
    "time": pa.timestamp("us", "UTC"),
}
_LOAD_METADATA_COLUMNS = "_extracted_at:time _endpoint"
_STATEMENT_COLUMNS = "id_fatura_download:long situacao num_fatura valor_fatura:money data_vencimento:time"

COLUMNS = {
    "api_replies": (
        "reply_id:long environment endpoint parameter_key fetched_at:time elapsed_ms:int "
        "http_status:int body"
    ),
    "checkpoint_ledger": (
        "environment endpoint parameter_key last_value last_success:time created_at:time"
    ),
    "job_log": (
        "log_id run_id job_name layer table_name status rows_processed:long started_at:time "
        "finished_at:time error_message"
    ),
    "bronze_titles": (
        "titulo empresa pessoa fatura data_emissao data_vencimento data_pagamento valor "
        f"valor_pago historico {_LOAD_METADATA_COLUMNS}"
    ),
    "bronze_invoices": f"numero empresa cliente data_fatura situacao valor_total itens {_LOAD_METADATA_COLUMNS}",
    "bronze_customers": f"id environment nome cpf_cnpj regiao situacao limite_credito {_LOAD_METADATA_COLUMNS}",
    "bronze_companies": f"codigo environment razao_social cnpj {_LOAD_METADATA_COLUMNS}",
    "bronze_balances": f"empresa anomes conta saldo_anterior debito credito saldo_final {_LOAD_METADATA_COLUMNS}",
    "bronze_accounts": f"codigo conta_pai descricao {_LOAD_METADATA_COLUMNS}",
    "invoice_statements": f"id_fatura_bruta:long {_STATEMENT_COLUMNS} observacao",
    "statement_changes": f"change_seq:long op changed_at:time id_fatura_bruta:long {_STATEMENT_COLUMNS}",
    "opportunity_phases": (
        "id_fase_oportunidade:long id_lead:long situacao data_inicio:time data_final:time "
        "situacao_original tipo_produto id_lead_fingerprint:long id_usuario:long"
    ),
}


def arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    column_specs = [column.partition(":") for column in COLUMNS[table_name].split()]
    schema = pa.schema(
        [(column, _TYPES[type_name]) for column, _, type_name in column_specs]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every export table to Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True)
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
