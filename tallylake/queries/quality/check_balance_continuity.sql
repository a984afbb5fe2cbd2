WITH measured AS (
    SELECT empresa, conta, anomes, saldo_final - (saldo_anterior + debito - credito) AS excess,
           saldo_anterior - lag(saldo_final) OVER in_time AS jump,
           month - lag(month) OVER in_time AS step
    FROM (
        SELECT *, try_cast(anomes[1:4] AS INT) * 12 + try_cast(anomes[5:6] AS INT) AS month
        FROM balances
        WHERE regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])')
    )
    WINDOW in_time AS (PARTITION BY empresa, conta ORDER BY month)
)
SELECT empresa, conta, anomes, 'unreadable' AS problem, NULL::DECIMAL(18, 2) AS difference
FROM measured WHERE excess IS NULL
UNION ALL
SELECT empresa, conta, anomes, 'arithmetic', excess::DECIMAL(18, 2) FROM measured WHERE excess <> 0
UNION ALL
SELECT empresa, conta, anomes, 'gap', NULL FROM measured WHERE step > 1
UNION ALL
SELECT empresa, conta, anomes, 'carry', jump::DECIMAL(18, 2)
FROM measured WHERE step = 1 AND jump <> 0
