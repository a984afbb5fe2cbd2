SELECT anomes, count(*) AS row_count, count(DISTINCT empresa) AS companies,
       coalesce(sum(amount(debito)), 0)::DECIMAL(28, 2) AS debit_total, replaced
FROM (
    SELECT *, anomes = max(anomes) OVER () AS replaced,
           row_number() OVER (PARTITION BY empresa, anomes, conta ORDER BY _extracted_at DESC)
               AS age
    FROM bronze_balances
    WHERE regexp_full_match(anomes, '[0-9]{6}')
)
WHERE age = 1 OR NOT replaced
GROUP BY anomes, replaced
