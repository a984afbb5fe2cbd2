WITH
charged AS (
    FROM titles
    WHERE is_receivable AND pessoa IS NOT NULL AND valor IS NOT NULL AND data_emissao IS NOT NULL
),
movements(pessoa, movement_date, titulo, kind, amount) AS (
    SELECT pessoa, data_emissao, titulo, 'charge', valor FROM charged
    UNION ALL
    SELECT pessoa, data_pagamento, titulo, 'payment', -valor_pago FROM charged
    WHERE data_pagamento IS NOT NULL AND valor_pago <> 0
)
SELECT pessoa, row_number() OVER so_far AS line_no, movement_date, titulo, kind, amount,
       (sum(amount) OVER so_far)::DECIMAL(28, 2) AS balance
FROM movements
WINDOW so_far AS (PARTITION BY pessoa ORDER BY movement_date, kind, titulo)
