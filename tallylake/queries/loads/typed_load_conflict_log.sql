WITH
amounts AS (
    SELECT reply_id, count(*) AS row_count, sum(try_cast(value::VARCHAR AS DOUBLE)) AS value_total,
           bool_or(json_type(value) IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')) AS conflicts
    FROM (
        SELECT reply_id, json_extract(
            record, CASE WHEN endpoint LIKE 'titulos%' THEN '/Valor' ELSE '/Valor.Total' END
        ) AS value
        FROM records
    )
    GROUP BY reply_id
),
judged AS (
    SELECT *, CASE WHEN NOT is_sound THEN 'call' WHEN conflicts THEN 'type_conflict' END AS cause
    FROM replies LEFT JOIN amounts USING (reply_id)
    WHERE endpoint IN ('faturas', 'pedidos', 'titulos_receber', 'titulos_pagar')
)
SELECT reply_id, endpoint, if(cause IS NULL, 'SUCCESS', 'ERROR') AS status, cause,
       if(cause IS NULL, coalesce(row_count, 0), 0) AS row_count,
       if(cause IS NULL, coalesce(value_total, 0), 0) AS value_total
FROM judged
