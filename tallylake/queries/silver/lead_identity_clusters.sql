WITH RECURSIVE seen AS (
    SELECT DISTINCT id_lead, id_lead_fingerprint FROM opportunity_phases WHERE id_lead IS NOT NULL
),
links AS (
    SELECT id_lead AS one, min(id_lead) OVER (PARTITION BY id_lead_fingerprint) AS other
    FROM seen
    WHERE id_lead_fingerprint IS NOT NULL
),
neighbours AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
-- A cluster's smallest lead has no smaller neighbour, so walks need only start from such leads.
reached (start, id_lead) AS (
    SELECT id_lead, id_lead FROM seen
    WHERE id_lead NOT IN (SELECT one FROM neighbours WHERE other < one)
    UNION
    SELECT start, other FROM reached JOIN neighbours ON one = id_lead WHERE other > start
)
SELECT id_lead, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached
GROUP BY id_lead
