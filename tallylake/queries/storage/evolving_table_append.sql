WITH filled AS (
    SELECT strftime(utc_date(fetched_at), '%Y%m') AS batch_month, column_name,
           count(DISTINCT (reply_id, record_pos)) FILTER (kind <> 'NULL') AS filled_count
    FROM members
    WHERE endpoint = 'faturas'
    GROUP BY ALL
),
batches AS (
    SELECT strftime(utc_date(fetched_at), '%Y%m') AS batch_month, count(*) AS row_count,
           unnest((SELECT list(DISTINCT column_name) FROM filled)) AS column_name
    FROM records
    WHERE endpoint = 'faturas'
    GROUP BY batch_month
)
SELECT batch_month, column_name, row_count, coalesce(filled_count, 0) AS filled_count,
       min(filled.batch_month) OVER (PARTITION BY column_name) AS added_in
FROM batches LEFT JOIN filled USING (batch_month, column_name)
