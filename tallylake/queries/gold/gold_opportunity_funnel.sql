WITH firsts AS (
    SELECT id_lead, data_inicio AS began,
           date_trunc('month', utc_date(data_inicio))::DATE AS cohort,
           coalesce(tipo_produto, '') AS tipo_produto
    FROM phases
    QUALIFY row_number() OVER (PARTITION BY id_lead ORDER BY data_inicio, id_fase_oportunidade) = 1
)
SELECT cohort, tipo_produto, fase, count(*) AS leads, count(*) / any_value(all_leads) AS share,
       median((epoch_us(entered) - epoch_us(began))::DOUBLE) / 3600000000 AS median_hours
FROM (SELECT *, count(*) OVER (PARTITION BY cohort, tipo_produto) AS all_leads FROM firsts)
JOIN (SELECT id_lead, fase, min(data_inicio) AS entered FROM phases GROUP BY ALL) USING (id_lead)
GROUP BY cohort, tipo_produto, fase
