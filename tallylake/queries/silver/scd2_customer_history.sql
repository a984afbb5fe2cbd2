WITH starts AS (
    FROM (
        SELECT DISTINCT *, [nome, regiao, situacao, limite_credito::VARCHAR] AS state
        FROM customer_versions
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY _extracted_at)
)
SELECT id, (row_number() OVER in_time)::INT AS version, nome, regiao, situacao, limite_credito,
       _extracted_at AS valid_from, lead(_extracted_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY id ORDER BY _extracted_at)
