SELECT coalesce(empresa, '') AS empresa,
       CASE WHEN overdue IS NULL THEN 'no_date' WHEN overdue > 90 THEN 'over_90'
            WHEN overdue > 60 THEN '61_90' WHEN overdue > 30 THEN '31_60'
            WHEN overdue > 0 THEN '1_30' ELSE 'not_due' END AS bucket,
       count(*) AS titles, count(DISTINCT pessoa) AS debtors,
       sum(valor - valor_pago)::DECIMAL(28, 2) AS open_amount
FROM (SELECT *, DATE '2025-06-30' - data_vencimento AS overdue FROM titles)
WHERE is_receivable AND valor > valor_pago
GROUP BY ALL
