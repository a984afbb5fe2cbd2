WITH timely AS (FROM replies WHERE attempt <= 3 AND coalesce(elapsed_ms, 0) <= 180000),
accepted AS (
    FROM timely
    WHERE is_sound
    QUALIFY attempt = min(attempt) OVER (PARTITION BY environment, endpoint, parameter_key)
),
requests AS (
    SELECT environment, endpoint, parameter_key, coalesce(attempt, 3)::INT AS attempts,
           if(attempt IS NULL, 'failed', 'ok') AS status,
           coalesce(len(objects), 0)::INT AS records, coalesce(attempt - 1, 3) AS last_failed
    FROM planned
    ANTI JOIN closed USING (environment, endpoint, parameter_key)
    LEFT JOIN accepted USING (environment, endpoint, parameter_key)
    WHERE coalesce(period_end >= DATE '2025-05-31', true)
)
SELECT environment, endpoint, parameter_key, attempts, status,
       CASE WHEN last_failed = 0 THEN NULL
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http'
            WHEN doc IS NULL THEN 'not_json'
            ELSE 'rejected' END AS last_error,
       records
FROM requests
LEFT JOIN (SELECT *, attempt AS last_failed FROM timely)
    USING (environment, endpoint, parameter_key, last_failed)
