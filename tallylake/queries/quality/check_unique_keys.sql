SELECT table_name, key_value, loaded_at, count(*) AS row_count, count(DISTINCT content) AS variants
FROM (
    SELECT 'bronze_titles' AS table_name, titulo AS key_value, _extracted_at AS loaded_at,
           to_json(bronze_titles) AS content
    FROM bronze_titles
    UNION ALL
    SELECT 'bronze_companies', codigo, _extracted_at, to_json(bronze_companies)
    FROM bronze_companies
    UNION ALL
    SELECT 'invoice_statements', num_fatura, NULL,
           json_array(situacao, valor_fatura, data_vencimento, observacao)
    FROM invoice_statements
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
