SELECT empresa,
       CASE WHEN regexp_full_match(anomes, '\s*[+-]?[0-9]+\s*')
           THEN try_cast(anomes AS INT) END AS anomes,
       conta,
       CASE WHEN regexp_full_match(saldo_anterior, number)
            THEN try_cast(saldo_anterior AS DECIMAL(18, 2)) END AS saldo_anterior,
       CASE WHEN regexp_full_match(debito, number)
           THEN try_cast(debito AS DECIMAL(38, 10)) END AS debito,
       CASE WHEN regexp_full_match(credito, number)
           THEN try_cast(credito AS DECIMAL(12, 1)) END AS credito,
       saldo_final, _extracted_at, _endpoint
FROM (
    SELECT *, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*' AS number
    FROM bronze_balances
)
