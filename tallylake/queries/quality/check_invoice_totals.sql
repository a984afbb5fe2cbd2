SELECT * FROM (
    SELECT
        numero,
        count(invoice_lines.numero)::INT AS lines,
        valor_total,
        CASE WHEN count(valor_linha) = lines THEN sum(valor_linha) END::DECIMAL(36, 4) AS lines_total,
        CASE
            WHEN valor_total IS NULL THEN 'unreadable_total'
            WHEN lines = 0 THEN 'no_lines'
            WHEN lines_total IS NULL THEN 'unreadable_line'
            WHEN lines_total <> valor_total THEN 'differs'
        END AS problem
    FROM invoices LEFT JOIN invoice_lines USING (numero)
    GROUP BY numero, valor_total
)
WHERE problem IS NOT NULL
