SELECT reply_id,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN doc IS NULL THEN 'not_json'
            WHEN kind IS NULL THEN 'no_data'
            WHEN kind = 'ARRAY' THEN 'list'
            WHEN kind IN ('OBJECT', 'NULL') THEN lower(kind)
            ELSE 'scalar' END AS shape,
       CASE shape WHEN 'list' THEN json_array_length(doc, '$.Data')::INT
                  WHEN 'object' THEN 1 ELSE 0 END AS snapshot_values,
       if(shape = 'scalar', 1, snapshot_values) AS slice_values,
       CASE WHEN json_type(doc, '$.Success') = 'BOOLEAN'
           THEN (doc ->> '$.Success') = 'true' END AS success,
       CASE WHEN json_type(doc, '$.Messages[0]') = 'VARCHAR'
            THEN left(doc ->> '$.Messages[0]', 4000) END AS first_message
FROM (SELECT *, json_type(doc, '$.Data') AS kind FROM replies)
