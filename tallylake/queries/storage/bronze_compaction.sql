SELECT _endpoint, strftime(utc_date(_extracted_at), '%Y%m') AS load_month,
       sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       rows_before - rows_after AS rows_removed, count(DISTINCT titulo) AS titles
FROM (SELECT *, count(*) AS copies FROM bronze_titles GROUP BY ALL)
GROUP BY _endpoint, load_month
