WITH
listing AS (
    SELECT *, list_filter(json_extract(doc, [
        '$.Data.Lista', '$.Data.Registros', '$.Data', '$.Result.Items', '$.Result', '$.Items', '$'
    ]), lambda e: json_type(e) = 'ARRAY') AS lists
    FROM replies
    WHERE endpoint IN ('lancamentos', 'produtos', 'centros_custo')
),
judged AS (
    SELECT environment, endpoint, parameter_key, reply_id, attempt,
           CASE WHEN endpoint <> 'lancamentos' THEN is_sound
                ELSE http_status BETWEEN 200 AND 299 AND len(lists) > 0
                     AND (doc -> '$.Success')::VARCHAR IS DISTINCT FROM 'false' END AS is_accepted,
           CASE WHEN endpoint = 'lancamentos'
                THEN json_extract(list_filter(lists, lambda e: json_array_length(e) > 0)[1], '$[*]')
                WHEN endpoint = 'produtos' AND json_type(doc, '$.Data.Lista') = 'ARRAY'
                THEN json_extract(doc, '$.Data.Lista[*]')
                ELSE objects END AS elements
    FROM listing
),
requests AS (
    SELECT environment, endpoint, parameter_key,
           min(reply_id) FILTER (is_accepted AND attempt <= 3) AS reply_id
    FROM judged
    GROUP BY ALL
),
saved AS (
    SELECT reply_id, count(*) AS records, sum(amount(value)) AS valor_total
    FROM (
        SELECT reply_id, text_at('Valor.Total') AS value
        FROM (SELECT reply_id, unnest(elements) AS record FROM judged)
        WHERE json_type(record) = 'OBJECT'
    )
    GROUP BY reply_id
)
SELECT requests.*, coalesce(saved.records, 0) AS records,
       coalesce(valor_total, 0)::DECIMAL(28, 2) AS valor_total,
       (reply_id IS NOT NULL)::BIGINT AS ledger_rows
FROM requests LEFT JOIN saved USING (reply_id)
