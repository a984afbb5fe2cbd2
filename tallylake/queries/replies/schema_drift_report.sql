WITH weeks AS (
    SELECT *, lag(week) OVER (PARTITION BY endpoint ORDER BY week) AS before
    FROM (
        SELECT DISTINCT endpoint, date_trunc('week', utc_date(fetched_at))::DATE AS week
        FROM records
    )
),
present AS (
    SELECT endpoint, date_trunc('week', utc_date(fetched_at))::DATE AS week, field,
           array_to_string(list_sort(list(DISTINCT CASE
               WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind)
               WHEN kind = 'VARCHAR' THEN 'string'
               ELSE 'number'
           END)), ',') AS types
    FROM members
    WHERE kind <> 'NULL'
    GROUP BY ALL
),
new AS (SELECT present.* FROM present JOIN weeks USING (endpoint, week) WHERE before IS NOT NULL),
old AS (
    SELECT present.* REPLACE (weeks.week AS week)
    FROM present JOIN weeks ON (present.endpoint, present.week) = (weeks.endpoint, weeks.before)
)
SELECT endpoint, week AS week_start, field,
       CASE WHEN old.types IS NULL THEN 'added' WHEN new.types IS NULL THEN 'removed'
            ELSE 'retyped' END AS change,
       old.types AS old_types, new.types AS new_types
FROM old FULL JOIN new USING (endpoint, week, field)
WHERE old.types IS DISTINCT FROM new.types
