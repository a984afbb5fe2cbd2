SELECT endpoint, field, column_name, count(*) AS record_count,
       count(*) OVER (PARTITION BY endpoint, column_name) > 1 AS collides
FROM members
GROUP BY endpoint, field, column_name
