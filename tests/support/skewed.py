"""Generate a skewed export in which each hot key accounts for a third of its table's rows."""

from __future__ import annotations

from pathlib import Path

import duckdb

from tests.support.exports import COLUMNS

_COPIES = "FROM {table}, range(3) AS copies (copy)"

# Each statement preserves its table's invariants: unique IDs stay unique, and duplicates
# stay identical.
_STATEMENTS = {
    "statement_changes": f"""
        SELECT * EXCLUDE (copy) REPLACE (
            change_seq * 3 + copy AS change_seq, if(copy = 0, 7, id_fatura_bruta) AS id_fatura_bruta
        ) {_COPIES}""",
    "opportunity_phases": f"""
        SELECT * EXCLUDE (copy) REPLACE (
            id_fase_oportunidade * 3 + copy AS id_fase_oportunidade,
            CASE copy WHEN 0 THEN 7 WHEN 1 THEN id_lead ELSE -id_fase_oportunidade END AS id_lead,
            CASE copy WHEN 0 THEN NULL WHEN 1 THEN id_lead_fingerprint ELSE 0 END
                AS id_lead_fingerprint,
            if(copy = 2, TIMESTAMPTZ '2024-03-01 00:00:00+00', data_inicio) AS data_inicio,
            if(copy = 2, 'Básico', tipo_produto) AS tipo_produto
        ) {_COPIES}""",
    "bronze_customers": f"""
        SELECT * EXCLUDE (copy, n) REPLACE (
            CASE copy WHEN 0 THEN '0000001' WHEN 1 THEN id ELSE 'x' || n END AS id,
            if(copy = 0, TIMESTAMPTZ '2024-01-01 00:00:01+00' + to_hours(n), _extracted_at)
                AS _extracted_at,
            if(copy = 2, '123.456.789-01', cpf_cnpj) AS cpf_cnpj,
            if(copy = 2, 'busy', environment) AS environment
        )
        FROM (SELECT *, row_number() OVER () AS n FROM {{table}}), range(3) AS copies (copy)""",
    "bronze_invoices": f"""
        SELECT * EXCLUDE (copy) REPLACE (
            numero || '/' || copy AS numero, if(copy = 0, '0000001', cliente) AS cliente,
            if(copy = 0, '0011', empresa) AS empresa,
            if(copy = 0, '03/03/2025', data_fatura) AS data_fatura,
            replace(itens, '"P0', '"P' || copy || right(numero, 1)) AS itens
        ) {_COPIES}""",
    "bronze_accounts": """
        FROM {table}
        UNION ALL
        SELECT 'leaf' || n, (SELECT max(codigo) FROM {table}), '', now(), 'plano_contas'
        FROM range(1500) AS leaves (n)""",
    "bronze_balances": """
        FROM {table}
        UNION ALL
        SELECT 'firm' || n, '202501', 'leaf7', '0', '1', '0', '1', now(), 'saldos'
        FROM range(1500) AS firms (n)""",
}


def write(source_dir: Path, output_dir: Path) -> None:
    output_dir.mkdir(parents=True)
    with duckdb.connect() as connection:
        for table_name in COLUMNS:
            statement = _STATEMENTS.get(table_name, "FROM {table}")
            relation = connection.sql(
                statement.format(table=f"'{source_dir / table_name}.parquet'")
            )
            relation.write_parquet(str(output_dir / f"{table_name}.parquet"))
