WITH candidates AS (
    SELECT id, nome, situacao, _extracted_at AS _ingested_at, false AS is_incoming,
           0 AS reply_id, 0 AS record_pos
    FROM bronze_customers
    UNION ALL
    SELECT text_at('Id'), text_at('Nome'), text_at('Situação'), fetched_at, true, reply_id,
           record_pos
    FROM records
    WHERE endpoint = 'clientes' AND text_at('Id') IS NOT NULL
)
SELECT id, nome, situacao, _ingested_at,
       CASE WHEN NOT is_incoming THEN 'kept'
            WHEN bool_and(is_incoming) OVER (PARTITION BY id) THEN 'inserted'
            ELSE 'updated' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _ingested_at DESC, is_incoming DESC, reply_id DESC, record_pos DESC
) = 1
