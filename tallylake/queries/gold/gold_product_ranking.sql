WITH products AS (
    SELECT produto, count(*) AS lines, sum(quantidade)::DECIMAL(28, 2) AS quantidade,
           sum(valor_linha)::DECIMAL(36, 4) AS receita, greatest(receita, 0) AS earned
    FROM invoice_lines
    WHERE produto IS NOT NULL AND valor_linha IS NOT NULL
    GROUP BY produto
),
ranked AS (
    SELECT *, row_number() OVER by_revenue AS rank, sum(earned) OVER by_revenue - earned AS ahead,
           sum(earned) OVER () AS overall
    FROM products
    WINDOW by_revenue AS (ORDER BY receita DESC, produto)
)
SELECT produto, rank, lines, quantidade, receita,
       CASE WHEN ahead * 100 < overall * 80 THEN 'A'
            WHEN ahead * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
