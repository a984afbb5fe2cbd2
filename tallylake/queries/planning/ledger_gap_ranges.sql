WITH closed_days AS (
    SELECT environment, endpoint, codigo, period_start AS day
    FROM closed JOIN periods USING (endpoint, parameter_key)
    WHERE endpoint <> 'saldos' AND period_start <= DATE '2025-06-30'
),
open_days AS (
    SELECT environment, endpoint, codigo,
           unnest(generate_series(min(day), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM closed_days
    GROUP BY environment, endpoint, codigo
    EXCEPT
    FROM closed_days
),
stretches AS (
    SELECT *, day - (row_number() OVER in_time)::INT AS stretch
    FROM open_days
    WINDOW in_time AS (PARTITION BY environment, endpoint, codigo ORDER BY day)
)
SELECT environment, endpoint, codigo, min(day) AS gap_start, max(day) AS gap_end,
       count(*)::INT AS days, max(day) = DATE '2025-06-30' AS is_trailing
FROM stretches
GROUP BY environment, endpoint, codigo, stretch
