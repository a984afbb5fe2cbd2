SELECT empresa, data_ref, coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS actual
FROM (
    SELECT empresa,
           unnest(generate_series(DATE '2025-06-02', DATE '2025-06-29', INTERVAL 1 DAY))::DATE
               AS data_ref
    FROM (SELECT DISTINCT empresa FROM sales WHERE data_fatura < DATE '2025-06-02')
    WHERE empresa IS NOT NULL
)
LEFT JOIN (SELECT *, data_fatura AS data_ref FROM sales) USING (empresa, data_ref)
GROUP BY empresa, data_ref
