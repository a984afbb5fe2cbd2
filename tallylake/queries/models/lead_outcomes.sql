SELECT id_lead,
       CASE WHEN bool_or(upper(clean(situacao)) = 'GANHO') THEN true
            WHEN bool_or(upper(clean(situacao)) = 'PERDIDO') THEN false END AS won
FROM opportunity_phases
WHERE id_lead IS NOT NULL AND data_inicio IS NOT NULL
GROUP BY id_lead
HAVING min(data_inicio) >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
