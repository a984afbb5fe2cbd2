SELECT coalesce(regiao, 'DESCONHECIDA') AS regiao,
       sum(valor_total)::DECIMAL(28, 2) AS receita_total,
       count(*) AS quantidade_vendas, count(DISTINCT cliente) AS clientes
FROM sales LEFT JOIN customers ON id = cliente
GROUP BY ALL
