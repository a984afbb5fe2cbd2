SELECT grouping(_endpoint) = 1 AS is_total, coalesce(_endpoint, '') AS endpoint,
       count(*) AS row_count,
       count(DISTINCT _extracted_at) AS loads, max(_extracted_at) AS last_load
FROM (
    SELECT _endpoint, _extracted_at FROM bronze_titles
    UNION ALL SELECT _endpoint, _extracted_at FROM bronze_invoices
    UNION ALL SELECT _endpoint, _extracted_at FROM bronze_customers
    UNION ALL SELECT _endpoint, _extracted_at FROM bronze_companies
    UNION ALL SELECT _endpoint, _extracted_at FROM bronze_balances
    UNION ALL SELECT _endpoint, _extracted_at FROM bronze_accounts
)
GROUP BY ROLLUP (_endpoint)
