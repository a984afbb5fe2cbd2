SELECT environment, endpoint, reply_id, record_pos, column_name,
       arg_min(CASE
           WHEN kind = 'VARCHAR' THEN value ->> '$'
           WHEN kind = 'DOUBLE' THEN regexp_replace(value ->> '$', '\.0$', '')
           ELSE json_normalize(value)::VARCHAR
       END, field) AS cell
FROM members
SEMI JOIN answers USING (reply_id)
SEMI JOIN full_endpoints USING (endpoint)
WHERE kind <> 'NULL'
GROUP BY ALL
