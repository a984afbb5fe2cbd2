FROM checkpoint_ledger
UNION ALL
SELECT environment, endpoint, parameter_key, parameter_key,
       TIMESTAMPTZ '2025-06-30 23:00:00+00', TIMESTAMPTZ '2025-06-30 23:00:00+00'
FROM answers
SEMI JOIN incremental_endpoints USING (endpoint)
ANTI JOIN closed USING (environment, endpoint, parameter_key)
