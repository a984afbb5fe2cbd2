SELECT reply_id, record_pos, source, wrapper, len(json_keys(record))::INT AS field_count,
       json_normalize(record)::VARCHAR AS record
FROM (
    SELECT *, unnest(objects) AS record, (generate_subscripts(objects, 1) - 1)::INT AS record_pos
    FROM unwrapped
    WHERE http_status < 400 AND body IS NOT NULL
)
