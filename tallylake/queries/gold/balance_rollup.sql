WITH RECURSIVE counts_for (conta, target) AS (
    SELECT DISTINCT conta, conta FROM balances
    UNION
    SELECT conta, parent.codigo
    FROM counts_for
    JOIN accounts AS child ON child.codigo = target
    JOIN accounts AS parent ON parent.codigo = child.conta_pai
)
SELECT empresa, anomes, target AS conta, count(*) AS source_rows,
       coalesce(sum(debito), 0)::DECIMAL(28, 2) AS debito,
       coalesce(sum(credito), 0)::DECIMAL(28, 2) AS credito,
       coalesce(sum(saldo_final), 0)::DECIMAL(28, 2) AS saldo_final
FROM balances JOIN counts_for USING (conta)
GROUP BY empresa, anomes, target
