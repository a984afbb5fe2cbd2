WITH
runs(endpoint, table_name, _process_id) AS (
    VALUES ('clientes', 'brz_t_fin_clientes', 'run-1'),
           ('centros_custo', 'brz_t_fin_centro_custo', 'run-1'),
           ('faturas', 'brz_t_fin_vendas', 'run-1'),
           ('faturas', 'brz_t_fin_vendas', 'run-2'),
           ('centros_custo', 'brz_t_fin_centro_custo', 'run-3')
)
SELECT table_name, _process_id, reply_id, record_pos, environment, endpoint AS _source_endpoint,
       CASE endpoint WHEN 'clientes' THEN text_at('Id') WHEN 'faturas' THEN text_at('Número')
                     ELSE text_at('Código') END AS document
FROM answered_records JOIN runs USING (endpoint)
QUALIFY endpoint <> 'faturas' OR document IS NOT NULL AND row_number() OVER (
    PARTITION BY endpoint, environment, document
    ORDER BY _process_id DESC, reply_id DESC, record_pos DESC
) = 1
