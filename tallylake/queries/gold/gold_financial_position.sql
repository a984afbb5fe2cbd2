SELECT id, nome, count(titulo) AS titles, coalesce(sum(valor), 0)::DECIMAL(28, 2) AS billed,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS settled,
       (billed - settled)::DECIMAL(28, 2) AS open_amount,
       coalesce(sum(valor - valor_pago) FILTER (
           valor > valor_pago AND data_vencimento < DATE '2025-06-30'
       ), 0)::DECIMAL(28, 2) AS overdue_amount
FROM customers LEFT JOIN titles ON pessoa = id AND is_receivable AND valor IS NOT NULL
GROUP BY id, nome
