WITH bad AS (
    SELECT column_name, count(*) AS bad_values, min(clean(value)) AS example
    FROM (
        UNPIVOT bronze_titles ON data_emissao, data_vencimento, data_pagamento, valor, valor_pago
        INTO NAME column_name VALUE value
    )
    WHERE clean(value) IS NOT NULL
      AND if(column_name LIKE 'data%', day_of(value) IS NULL, amount(value) IS NULL)
    GROUP BY column_name
)
SELECT column_name, declared_type,
       CASE WHEN column_name = 'moeda' THEN 'missing' WHEN declared_type IS NULL THEN 'undeclared'
            WHEN bad_values > 0 THEN 'bad_values' ELSE 'ok' END AS status,
       coalesce(bad_values, 0) AS bad_values, example
FROM (
    VALUES ('titulo', 'string'), ('empresa', 'string'), ('pessoa', 'string'), ('moeda', 'string'),
           ('data_emissao', 'date'), ('data_vencimento', 'date'), ('data_pagamento', 'date'),
           ('valor', 'decimal'), ('valor_pago', 'decimal'), ('fatura', NULL), ('historico', NULL)
) AS declared (column_name, declared_type)
LEFT JOIN bad USING (column_name)
