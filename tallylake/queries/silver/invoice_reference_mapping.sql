SELECT numero, empresa, razao_social, codigo IS NOT NULL AS company_found, cliente, nome, regiao,
       id IS NOT NULL AS customer_found
FROM invoices
LEFT JOIN (
    SELECT codigo, max(clean(razao_social)) AS razao_social
    FROM (
        FROM bronze_companies QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY codigo)
    )
    GROUP BY codigo
) ON codigo = empresa
LEFT JOIN customers ON id = cliente
