WITH events AS (
    FROM (SELECT DISTINCT * FROM statement_changes)
    WINDOW in_order AS (PARTITION BY id_fatura_bruta ORDER BY change_seq)
    QUALIFY op = 'D' OR coalesce(lag(op) OVER in_order, 'D') = 'D'
         OR situacao IS DISTINCT FROM lag(situacao) OVER in_order
         OR valor_fatura IS DISTINCT FROM lag(valor_fatura) OVER in_order
         OR data_vencimento IS DISTINCT FROM lag(data_vencimento) OVER in_order
)
SELECT id_fatura_bruta, change_seq AS from_seq, lead(change_seq) OVER in_order AS to_seq,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, situacao, valor_fatura,
       data_vencimento, lead(if(op = 'D', 'delete', 'update')) OVER in_order AS ended_by
FROM events
WINDOW in_order AS (PARTITION BY id_fatura_bruta ORDER BY change_seq)
QUALIFY op <> 'D'
