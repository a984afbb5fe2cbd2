SELECT coalesce(empresa, '') AS empresa, month_end, count(*) AS open_titles,
       sum(valor)::DECIMAL(28, 2) AS open_amount,
       sum(if(data_vencimento < month_end, valor, 0))::DECIMAL(28, 2) AS overdue_amount
FROM titles
JOIN (
    SELECT last_day(unnest(generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)))
               AS month_end
) ON data_emissao <= month_end AND coalesce(data_pagamento > month_end, true)
WHERE is_receivable AND valor IS NOT NULL
GROUP BY ALL
