SELECT planned.*, entries IS NOT NULL AS reopened
FROM planned
ANTI JOIN closed USING (environment, endpoint, parameter_key)
LEFT JOIN (
    SELECT environment, endpoint, parameter_key, count(*) AS entries FROM checkpoint_ledger
    GROUP BY ALL
) USING (environment, endpoint, parameter_key)
