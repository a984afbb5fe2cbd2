SELECT environment, endpoint, parameter_key, 'brz_t_fin_' || endpoint AS table_name,
       if(http_status < 400, 'SUCCESS', 'ERROR') AS status,
       if(http_status < 400, len(objects), 0) AS row_count
FROM unwrapped
WHERE attempt = 1 AND parameter_key IN ('', 'todos')
QUALIFY count(*) FILTER (http_status IS NULL OR http_status >= 400) OVER (
    PARTITION BY environment ORDER BY endpoint, parameter_key
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) = 0
