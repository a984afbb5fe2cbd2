WITH RECURSIVE descended (codigo, status, root, depth, path) AS (
    SELECT codigo, if(conta_pai IS NULL, 'ok', 'orphan'), codigo, 0, codigo
    FROM accounts
    WHERE conta_pai IS NULL OR conta_pai NOT IN (SELECT codigo FROM accounts)
    UNION ALL
    SELECT child.codigo, status, root, depth + 1, path || '/' || child.codigo
    FROM descended JOIN accounts AS child ON child.conta_pai = descended.codigo
)
SELECT codigo, coalesce(status, 'cycle') AS status, if(status = 'ok', root, NULL) AS root,
       if(status = 'ok', depth, NULL) AS depth, if(status = 'ok', path, NULL) AS path,
       NOT EXISTS (FROM accounts AS child WHERE child.conta_pai = accounts.codigo) AS is_leaf
FROM accounts LEFT JOIN descended USING (codigo)
