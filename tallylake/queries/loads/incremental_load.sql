SELECT environment, endpoint, parameter_key,
       CASE WHEN last_success IS NOT NULL THEN 'skipped'
            WHEN reply_id IS NOT NULL THEN 'loaded'
            ELSE 'failed' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN len(objects) ELSE 0 END AS records,
       outcome <> 'failed' AS checkpointed
FROM planned
LEFT JOIN closed USING (environment, endpoint, parameter_key)
LEFT JOIN answers USING (environment, endpoint, parameter_key)
WHERE coalesce(period_end >= DATE '2025-05-31', true)
