WITH ends AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, table_name) AS size
    FROM (SELECT DISTINCT * FROM job_log)
    WHERE status IN ('SUCCESS', 'ERROR') AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, table_name ORDER BY finished_at DESC, log_id DESC
    ) = 1
)
SELECT run_id, table_name,
       coalesce(status, if(began < TIMESTAMPTZ '2025-06-29 23:00:00+00', 'STALLED', 'RUNNING'))
           AS status,
       began AS started_at, finished_at, rows_processed,
       coalesce(left(error_message, 4000), '') AS error_message, coalesce(size, 0) AS ends,
       start_logged
FROM (
    SELECT run_id, table_name, min(started_at) AS began, bool_or(status = 'STARTED') AS start_logged
    FROM job_log GROUP BY ALL
)
LEFT JOIN ends USING (run_id, table_name)
