WITH ends AS (
    FROM job_log
    WHERE status IN ('SUCCESS', 'ERROR') AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_name, layer, run_id, table_name ORDER BY finished_at DESC, log_id DESC
    ) = 1
),
runs AS (
    SELECT job_name, layer, run_id, min(began) AS began, max(finished_at) AS ended,
           count(*) FILTER (status = 'ERROR') > 0 AS failed, count(status) < count(*) AS has_open,
           coalesce(sum(rows_processed) FILTER (status = 'SUCCESS'), 0) AS done
    FROM (
        SELECT job_name, layer, run_id, table_name, min(started_at) AS began
        FROM job_log GROUP BY ALL
    )
    LEFT JOIN ends USING (job_name, layer, run_id, table_name)
    GROUP BY job_name, layer, run_id
)
SELECT job_name, layer, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
       count(*) FILTER (has_open AND NOT failed) AS unfinished_runs,
       sum(done)::BIGINT AS rows_processed,
       avg((epoch_us(ended) - epoch_us(began)) / 1e6) FILTER (NOT (failed OR has_open))
           AS mean_seconds,
       max(ended) FILTER (NOT (failed OR has_open)) AS last_success
FROM runs
GROUP BY job_name, layer
