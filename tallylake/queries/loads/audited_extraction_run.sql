SELECT environment, DATE '2025-06-30' AS execution_date, 'normal' AS execution_type,
       count(DISTINCT endpoint) FILTER (len(objects) > 0) AS endpoints_processed,
       string_agg(DISTINCT endpoint, ',' ORDER BY endpoint) FILTER (len(objects) > 0)
           AS endpoints_list,
       count(*) FILTER (reply_id IS NULL) AS errors_count,
       sum(len(objects))::BIGINT AS total_records
FROM (SELECT DISTINCT environment, endpoint, parameter_key FROM api_replies)
SEMI JOIN full_endpoints USING (endpoint)
LEFT JOIN answers USING (environment, endpoint, parameter_key)
GROUP BY environment
HAVING total_records > 0
