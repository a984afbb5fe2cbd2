SELECT id_fase_oportunidade, id_lead, fase, tipo_produto, data_inicio,
       CASE WHEN data_final >= data_inicio THEN data_final END AS data_final,
       row_number() OVER (PARTITION BY id_lead ORDER BY data_inicio, id_fase_oportunidade)::INT
           AS phase_no,
       phase_no = count(*) OVER (PARTITION BY id_lead) AS is_latest
FROM phases
WHERE id_fase_oportunidade IN (
    SELECT max(id_fase_oportunidade) FROM phases GROUP BY id_lead, data_inicio, fase
)
