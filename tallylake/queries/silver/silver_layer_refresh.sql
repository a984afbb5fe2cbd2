WITH
versions(source_table, key, _extracted_at, is_valid, value) AS (
    SELECT 'bronze_customers', [id], _extracted_at, true, amount(limite_credito)
    FROM bronze_customers
    UNION ALL
    SELECT 'bronze_invoices', [numero], _extracted_at,
           data_fatura IS NOT NULL AND valor_total IS NOT NULL, valor_total
    FROM invoice_versions
    UNION ALL
    SELECT 'bronze_titles', [titulo], _extracted_at,
           day_of(data_vencimento) IS NOT NULL AND amount(valor) IS NOT NULL, amount(valor)
    FROM bronze_titles
    UNION ALL
    SELECT 'bronze_balances', [empresa, anomes, conta], _extracted_at,
           amount(saldo_anterior) IS NOT NULL AND amount(debito) IS NOT NULL
               AND amount(credito) IS NOT NULL AND amount(saldo_final) IS NOT NULL,
           amount(saldo_final)
    FROM bronze_balances
    UNION ALL
    SELECT 'bronze_accounts', [codigo], _extracted_at, true, NULL
    FROM bronze_accounts
),
states AS (
    SELECT source_table,
           coalesce(arg_max(is_valid, _extracted_at) FILTER (NOT is_merged), false) AS was_in,
           arg_max(is_valid, _extracted_at) AS is_in,
           arg_max_null(value, _extracted_at) AS value,
           bool_or(is_merged) AS is_touched
    FROM (SELECT *, utc_date(_extracted_at) >= DATE '2025-06-01' AS is_merged FROM versions)
    GROUP BY source_table, key
)
SELECT source_table,
       count(*) FILTER (is_touched AND is_in AND NOT was_in) AS inserted,
       count(*) FILTER (is_touched AND is_in AND was_in) AS updated,
       count(*) FILTER (is_touched AND was_in AND NOT is_in) AS withdrawn,
       count(*) FILTER (is_in) AS silver_rows,
       count(*) FILTER (NOT is_in) AS quarantined_rows,
       coalesce(sum(value) FILTER (is_in), 0)::DECIMAL(28, 2) AS total
FROM (
    VALUES ('bronze_customers'), ('bronze_invoices'), ('bronze_titles'), ('bronze_balances'),
           ('bronze_accounts')
) AS sources(source_table)
LEFT JOIN states USING (source_table)
GROUP BY source_table
