SELECT id, tax_id, min(id) OVER entity AS master_id,
       first(nome) OVER (entity ORDER BY nome IS NULL, _extracted_at DESC, id) AS master_nome,
       count(*) OVER entity AS members
FROM (
    SELECT *, CASE WHEN len(cpf_cnpj) IN (11, 14) AND replace(cpf_cnpj, cpf_cnpj[1], '') <> ''
                   THEN cpf_cnpj END AS tax_id
    FROM customers
)
WINDOW entity AS (PARTITION BY tax_id, if(tax_id IS NULL, id, NULL))
