WITH refetched AS (
    SELECT min(reply_id) AS first_id, max(reply_id) AS last_id
    FROM replies
    WHERE is_sound AND endpoint IN ('faturas', 'pedidos', 'titulos_receber', 'titulos_pagar')
    GROUP BY environment, endpoint, parameter_key
    HAVING count(*) > 1
),
documents AS (
    SELECT reply_id, environment, endpoint, parameter_key, clean(name) AS document,
           amount(text) AS value
    FROM (
        SELECT *, if(endpoint LIKE 'titulos%', text_at('Título'), text_at('Número')) AS name,
               if(endpoint LIKE 'titulos%', text_at('Valor'), text_at('Valor.Total')) AS text
        FROM records
    )
    WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reply_id, document ORDER BY record_pos DESC) = 1
)
SELECT environment, endpoint, parameter_key, document,
       CASE WHEN old.reply_id IS NULL THEN 'added' WHEN new.reply_id IS NULL THEN 'removed'
            WHEN old.value IS DISTINCT FROM new.value THEN 'changed' END AS change,
       old.value AS first_value, new.value AS latest_value
FROM (FROM documents WHERE reply_id IN (SELECT first_id FROM refetched)) AS old
FULL JOIN (FROM documents WHERE reply_id IN (SELECT last_id FROM refetched)) AS new
    USING (environment, endpoint, parameter_key, document)
WHERE change IS NOT NULL
