SELECT coalesce(invoices.numero, fatura) AS numero,
       CASE WHEN invoices.numero IS NULL THEN 'no_invoice'
            WHEN fatura IS NULL THEN 'no_titles'
            WHEN valor_total IS NULL OR has_unreadable THEN 'unreadable'
            WHEN valor_total <> title_amount THEN 'mismatch' END AS problem,
       valor_total AS invoice_amount, coalesce(size, 0) AS titles, title_amount
FROM invoices
FULL JOIN (
    SELECT fatura, count(*) AS size, bool_or(valor IS NULL) AS has_unreadable,
           sum(valor)::DECIMAL(28, 2) AS title_amount
    FROM titles WHERE is_receivable AND fatura IS NOT NULL GROUP BY fatura
) ON fatura = invoices.numero
WHERE problem IS NOT NULL
