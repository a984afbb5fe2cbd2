SELECT rule, count(value) AS checked, count(*) FILTER (value < 0) AS violations,
       min(value) FILTER (value < 0)::DECIMAL(28, 2) AS worst, violations = 0 AS passed
FROM (
    SELECT unnest(['invoice', 'company_day', 'title', 'statement']) AS rule, NULL AS value
    UNION ALL SELECT 'invoice', valor_total FROM invoices
    UNION ALL SELECT 'company_day', sum(valor_total) FROM sales GROUP BY empresa, data_fatura
    UNION ALL SELECT 'title', valor FROM titles
    UNION ALL SELECT 'statement', valor_fatura FROM invoice_statements
)
GROUP BY rule
