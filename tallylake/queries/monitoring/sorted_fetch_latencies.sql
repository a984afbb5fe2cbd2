SELECT endpoint, date_trunc('week', utc_date(fetched_at))::DATE AS week_start,
       list_sort(list(elapsed_ms)) AS latencies
FROM api_replies
WHERE http_status IS NOT NULL AND elapsed_ms IS NOT NULL
GROUP BY ALL
