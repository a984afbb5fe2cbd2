SELECT rule, missing_code, count(*) AS row_count, min(_extracted_at) AS first_seen
FROM (
    SELECT 'invoice_customer' AS rule, cliente AS missing_code, _extracted_at
    FROM invoices ANTI JOIN bronze_customers ON id = cliente
    UNION ALL
    SELECT 'invoice_company', empresa, _extracted_at
    FROM invoices ANTI JOIN bronze_companies ON codigo = empresa
    UNION ALL
    SELECT 'title_customer', pessoa, _extracted_at
    FROM titles ANTI JOIN bronze_customers ON id = pessoa WHERE is_receivable
    UNION ALL
    SELECT 'title_company', empresa, _extracted_at
    FROM titles ANTI JOIN bronze_companies ON codigo = empresa
    UNION ALL
    SELECT 'balance_account', clean(conta), _extracted_at
    FROM balances ANTI JOIN bronze_accounts ON codigo = clean(conta)
)
WHERE missing_code IS NOT NULL
GROUP BY ALL
