WITH RECURSIVE nodes (endpoint, path, parents, value) AS (
    SELECT endpoint, field, []::VARCHAR[], value FROM members
    UNION ALL
    SELECT endpoint, nodes.path || if(json_type(nodes.value) = 'ARRAY', '[]', '/' || child.key),
           list_append(parents, nodes.path), child.value
    FROM nodes, json_each(if(nodes.value = '[]', '[null]', nodes.value)) AS child
    WHERE json_type(nodes.value) IN ('ARRAY', 'OBJECT')
),
kinds AS (
    SELECT endpoint, path, parents, CASE
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT')
            AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL
            THEN 'long'
        WHEN json_type(value) IN ('UBIGINT', 'DOUBLE') THEN 'double'
        WHEN json_type(value) = 'OBJECT' THEN 'struct'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) <> 'NULL' THEN lower(json_type(value))
    END AS kind
    FROM nodes
),
typed AS (
    SELECT endpoint, path, parents,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
                ELSE 'string' END AS data_type
    FROM kinds
    GROUP BY endpoint, path, parents
)
SELECT endpoint, path, data_type
FROM typed
WHERE NOT EXISTS (
    FROM typed AS parent
    WHERE parent.endpoint = typed.endpoint AND parent.data_type = 'string'
      AND list_contains(typed.parents, parent.path)
)
