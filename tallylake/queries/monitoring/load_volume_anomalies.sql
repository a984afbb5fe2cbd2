SELECT *,
       CASE WHEN count(*) OVER before = 7
           THEN quantile_disc(rows_loaded, 0.5) OVER before END AS baseline,
       CASE WHEN rows_loaded > 3 * baseline::HUGEINT THEN 'high'
            WHEN 3 * rows_loaded::HUGEINT < baseline THEN 'low'
            WHEN baseline IS NOT NULL THEN 'normal' END AS flag
FROM (
    SELECT table_name, utc_date(started_at) AS load_date, sum(rows_processed)::BIGINT AS rows_loaded
    FROM (SELECT DISTINCT * FROM job_log)
    WHERE status = 'SUCCESS' AND rows_processed IS NOT NULL
    GROUP BY ALL
)
WINDOW before AS (
    PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
