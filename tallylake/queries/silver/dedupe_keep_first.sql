SELECT * EXCLUDE (observacao), count(*) OVER same AS copies
FROM invoice_statements
WINDOW same AS (PARTITION BY num_fatura, valor_fatura, data_vencimento)
QUALIFY id_fatura_bruta = min(id_fatura_bruta) OVER same
