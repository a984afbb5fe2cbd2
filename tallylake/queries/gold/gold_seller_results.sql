SELECT id_usuario, count(*) AS leads, count(*) FILTER (is_won) AS won_leads,
       count(*) FILTER (is_lost AND NOT is_won) AS lost_leads,
       won_leads / nullif(won_leads + lost_leads, 0) AS win_rate
FROM (
    FROM phases
    WHERE id_usuario IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_lead ORDER BY data_inicio DESC, id_fase_oportunidade DESC
    ) = 1
)
JOIN (
    SELECT id_lead, bool_or(fase = 'GANHO') AS is_won, bool_or(fase = 'PERDIDO') AS is_lost
    FROM phases
    GROUP BY id_lead
) USING (id_lead)
GROUP BY id_usuario
