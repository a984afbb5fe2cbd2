SELECT coalesce(empresa, '') AS empresa, date_trunc('month', data_fatura)::DATE AS month_start,
       sum(valor_total)::DECIMAL(28, 2) AS receita_total, count(*) AS quantidade_vendas
FROM sales
GROUP BY ALL
