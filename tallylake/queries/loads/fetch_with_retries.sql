WITH requests AS (
    SELECT environment, endpoint, parameter_key, coalesce(attempt, 3)::INT AS attempts, reply_id,
           coalesce(attempt - 1, 3) AS last_failed
    FROM (SELECT DISTINCT environment, endpoint, parameter_key FROM api_replies)
    LEFT JOIN answers USING (environment, endpoint, parameter_key)
)
SELECT environment, endpoint, parameter_key, attempts,
       if(requests.reply_id IS NULL, 'failed', 'ok') AS status, requests.reply_id,
       CASE WHEN last_failed = 0 THEN NULL
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http'
            WHEN doc IS NULL THEN 'not_json'
            ELSE 'rejected' END AS last_error,
       [0, 10, 30][attempts] AS backoff_seconds
FROM requests
LEFT JOIN (SELECT *, attempt AS last_failed FROM replies)
    USING (environment, endpoint, parameter_key, last_failed)
