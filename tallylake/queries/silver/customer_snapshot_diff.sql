WITH cleaned AS (
    SELECT DISTINCT environment, _extracted_at, id, clean(cpf_cnpj) AS cpf_cnpj,
           clean(limite_credito) AS limite_credito, clean(nome) AS nome, clean(regiao) AS regiao,
           clean(situacao) AS situacao
    FROM bronze_customers
),
pairs AS (
    SELECT environment AS source, _extracted_at AS snapshot_at,
           lag(_extracted_at) OVER (PARTITION BY environment ORDER BY _extracted_at) AS previous_at
    FROM (SELECT DISTINCT environment, _extracted_at FROM bronze_customers)
    QUALIFY previous_at IS NOT NULL
),
old AS (FROM cleaned JOIN pairs ON environment = source AND _extracted_at = previous_at),
new AS (FROM cleaned JOIN pairs ON environment = source AND _extracted_at = snapshot_at)
SELECT environment, snapshot_at, id, previous_at,
       CASE WHEN old.source IS NULL THEN 'I' WHEN new.source IS NULL THEN 'D' ELSE 'U' END AS op,
       CASE WHEN op = 'U' THEN concat_ws(',',
           if(old.cpf_cnpj IS DISTINCT FROM new.cpf_cnpj, 'cpf_cnpj', NULL),
           if(old.limite_credito IS DISTINCT FROM new.limite_credito, 'limite_credito', NULL),
           if(old.nome IS DISTINCT FROM new.nome, 'nome', NULL),
           if(old.regiao IS DISTINCT FROM new.regiao, 'regiao', NULL),
           if(old.situacao IS DISTINCT FROM new.situacao, 'situacao', NULL)
       ) END AS changed_columns
FROM old FULL JOIN new USING (environment, snapshot_at, previous_at, id)
WHERE changed_columns IS DISTINCT FROM ''
