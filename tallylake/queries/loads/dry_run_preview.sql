SELECT environment, endpoint,
       row_number() OVER (feed ORDER BY parameter_key, record_pos)::INT AS preview_rank,
       parameter_key, text_at(document_field) AS document, count(*) OVER feed AS total_records
FROM answered_records
JOIN incremental_endpoints USING (endpoint)
JOIN periods USING (endpoint, parameter_key)
ANTI JOIN closed USING (environment, endpoint, parameter_key)
WHERE coalesce(period_start <= DATE '2025-06-30' AND period_end >= DATE '2025-06-27', true)
WINDOW feed AS (PARTITION BY environment, endpoint)
QUALIFY preview_rank <= 3
