SELECT reply_id, record_pos, text_at('Número') AS numero, text_at('Cliente') AS cliente,
       day_of(day) AS data_emissao, amount(value) AS valor_total,
       CASE WHEN json_type(record, '$.Aprovado') = 'BOOLEAN'
            THEN (record ->> '$.Aprovado') = 'true' END AS aprovado,
       coalesce(array_to_string(list_sort(list_filter(
           json_keys(record),
           lambda k: k NOT IN ('Número', 'Cliente', 'Data Emissão', 'Valor.Total', 'Aprovado')
       )), ','), '') AS extra_keys
FROM (SELECT *, text_at('Data Emissão') AS day, text_at('Valor.Total') AS value FROM records)
WHERE reply_id IN (
    SELECT reply_id FROM api_replies WHERE endpoint = 'pedidos' AND http_status = 200
)
