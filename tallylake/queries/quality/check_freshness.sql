WITH newest AS (
    SELECT _endpoint, coalesce(clean(empresa), '') AS company, _extracted_at,
           epoch_us(TIMESTAMPTZ '2025-06-30 23:00:00+00') - epoch_us(_extracted_at) AS age
    FROM (
        SELECT _endpoint, empresa, _extracted_at FROM bronze_invoices
        UNION ALL SELECT _endpoint, empresa, _extracted_at FROM bronze_titles
        UNION ALL SELECT _endpoint, empresa, _extracted_at FROM bronze_balances
    )
    WHERE age >= 0
    QUALIFY age = min(age) OVER (PARTITION BY _endpoint, company)
)
SELECT _endpoint, company AS empresa, _extracted_at AS newest_at, age // 1000000 AS age_seconds,
       age <= 86400000000 AS fresh, count(*) AS newest_rows
FROM newest
GROUP BY ALL
