SELECT reply_id, endpoint AS _source_endpoint, utc_date(fetched_at) AS ingest_date,
       fetched_at AS _ingested_at, 'run-1' AS _process_id, strlen(body) AS body_bytes,
       sha256(body) AS body_sha256
FROM api_replies
WHERE body IS NOT NULL
