SELECT environment, endpoint,
       count(*) FILTER (last_success IS NOT NULL AND held IS NOT NULL) AS closed_backed,
       count(*) FILTER (last_success IS NOT NULL AND held IS NULL) AS closed_unbacked,
       count(*) FILTER (last_success IS NULL AND held IS NOT NULL) AS open_backed,
       count(*) FILTER (last_success IS NULL AND held IS NULL) AS open_unbacked,
       coalesce(sum(held) FILTER (last_success IS NULL), 0)::BIGINT AS records_waiting
FROM (
    SELECT environment, endpoint, parameter_key FROM checkpoint_ledger
    UNION
    SELECT environment, endpoint, parameter_key FROM api_replies
)
SEMI JOIN incremental_endpoints USING (endpoint)
LEFT JOIN closed USING (environment, endpoint, parameter_key)
LEFT JOIN (
    SELECT environment, endpoint, parameter_key, arg_max(len(objects), reply_id) AS held
    FROM replies WHERE is_sound GROUP BY ALL
) USING (environment, endpoint, parameter_key)
GROUP BY environment, endpoint
