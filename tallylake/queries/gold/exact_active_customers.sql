WITH purchases AS (
    SELECT data_fatura AS day, cliente, count(*) AS invoices
    FROM invoices WHERE data_fatura IS NOT NULL AND cliente IS NOT NULL GROUP BY ALL
)
SELECT data_ref, sum(invoices) FILTER (day = data_ref)::BIGINT AS invoices,
       count(DISTINCT cliente) FILTER (day = data_ref) AS customers_1d,
       count(DISTINCT cliente) FILTER (day > data_ref - 30) AS customers_30d,
       count(DISTINCT cliente) AS customers_90d
FROM (SELECT DISTINCT day AS data_ref FROM purchases)
JOIN purchases ON day BETWEEN data_ref - 89 AND data_ref
GROUP BY data_ref
