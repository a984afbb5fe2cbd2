WITH cells AS (
    SELECT 'bronze_customers' AS table_name, unnest(['id', 'nome', 'cpf_cnpj']) AS column_name,
           unnest([id, nome, cpf_cnpj]) AS value
    FROM bronze_customers
    UNION ALL
    SELECT 'bronze_invoices', unnest(['numero', 'cliente', 'data_fatura', 'valor_total']),
           unnest([numero, cliente, data_fatura, valor_total])
    FROM bronze_invoices
    UNION ALL
    SELECT 'bronze_titles', unnest(['titulo', 'pessoa', 'data_vencimento', 'valor']),
           unnest([titulo, pessoa, data_vencimento, valor])
    FROM bronze_titles
),
required AS (
    SELECT 'bronze_customers' AS table_name, unnest(['id', 'nome', 'cpf_cnpj']) AS column_name
    UNION ALL SELECT 'bronze_invoices', unnest(['numero', 'cliente', 'data_fatura', 'valor_total'])
    UNION ALL SELECT 'bronze_titles', unnest(['titulo', 'pessoa', 'data_vencimento', 'valor'])
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       row_count - count(value) AS null_count, count(value) - count(clean(value)) AS marker_count,
       null_count + marker_count = 0 AS passed
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
