SELECT data_fatura AS data_ref, sum(valor_total)::DOUBLE AS receita_total,
       count(*) AS quantidade_vendas
FROM sales
GROUP BY data_fatura
