SELECT *, sum(inflow - outflow) OVER (PARTITION BY empresa ORDER BY due_date) AS running_net
FROM (
    SELECT coalesce(empresa, '') AS empresa, data_vencimento AS due_date,
           sum(if(is_receivable, valor - valor_pago, 0))::DECIMAL(28, 2) AS inflow,
           sum(if(is_receivable, 0, valor - valor_pago))::DECIMAL(28, 2) AS outflow
    FROM titles
    WHERE valor > valor_pago AND data_vencimento IS NOT NULL
    GROUP BY ALL
)
