SELECT endpoint, utc_date(fetched_at) AS ingest_date, count(*) AS payloads,
       sum(strlen(body))::BIGINT AS body_bytes,
       (ingest_date + INTERVAL 2 MONTH)::DATE AS expires_on,
       ingest_date < DATE '2025-04-30' AS expired
FROM api_replies
WHERE body IS NOT NULL
GROUP BY endpoint, ingest_date
