SELECT environment, endpoint, parameter_key,
       max(last_value) FILTER (last_success = newest) AS last_value, newest AS last_success,
       min(created_at) AS first_created_at, count(*) AS entries
FROM (
    SELECT *, max(last_success) OVER (PARTITION BY environment, endpoint, parameter_key) AS newest
    FROM checkpoint_ledger
)
GROUP BY environment, endpoint, parameter_key, newest
