SELECT environment, endpoint, parameter_key, period_end, last_success
FROM closed JOIN periods USING (endpoint, parameter_key)
WHERE period_end IS NULL OR utc_date(last_success) <= period_end
