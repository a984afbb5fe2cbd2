SELECT DISTINCT environment, codigo, false AS is_fallback
FROM bronze_companies
WHERE codigo IS NOT NULL
UNION ALL
SELECT environment, unnest(['0001', '0002', '0003']), true
FROM (
    (SELECT environment FROM bronze_companies UNION SELECT environment FROM api_replies)
    EXCEPT
    SELECT environment FROM bronze_companies WHERE codigo IS NOT NULL
)
