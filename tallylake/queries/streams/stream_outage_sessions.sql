WITH failures AS (
    SELECT *, fetched_at - lag(fetched_at) OVER in_time > INTERVAL 10 MINUTE AS starts_burst
    FROM api_replies
    WHERE http_status IS NULL OR http_status >= 500
    WINDOW in_time AS (PARTITION BY environment ORDER BY fetched_at)
)
SELECT environment, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       count(*) AS failures, count(*) FILTER (http_status IS NULL) AS timeouts
FROM (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY environment ORDER BY fetched_at)
               AS burst
    FROM failures
)
GROUP BY environment, burst
HAVING count(*) >= 3
