WITH earlier AS (
    FROM invoice_versions
    WHERE _extracted_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY numero ORDER BY _extracted_at DESC) = 1
),
old AS (
    SELECT coalesce(empresa, '') AS empresa, data_fatura, sum(valor_total) AS revenue,
           count(*) AS size
    FROM earlier WHERE data_fatura IS NOT NULL AND valor_total IS NOT NULL GROUP BY ALL
),
new AS (
    SELECT coalesce(empresa, '') AS empresa, data_fatura, sum(valor_total) AS revenue,
           count(*) AS size
    FROM sales GROUP BY ALL
)
SELECT empresa, data_fatura AS data_ref, coalesce(new.revenue, 0)::DECIMAL(28, 2) AS receita_total,
       coalesce(new.size, 0) AS quantidade_vendas,
       CASE WHEN old.size IS NULL THEN 'inserted'
            WHEN new.size IS NULL THEN 'deleted'
            WHEN old.size <> new.size OR old.revenue <> new.revenue THEN 'updated'
            ELSE 'unchanged' END AS change
FROM old FULL JOIN new USING (empresa, data_fatura)
