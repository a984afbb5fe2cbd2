SELECT endpoint, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
           AS window_start,
       count(*) AS calls, count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status NOT BETWEEN 200 AND 299) AS http_errors,
       count(*) FILTER (http_status BETWEEN 200 AND 299 AND NOT is_sound) AS bad_bodies,
       max(elapsed_ms) AS max_elapsed_ms
FROM replies
GROUP BY ALL
