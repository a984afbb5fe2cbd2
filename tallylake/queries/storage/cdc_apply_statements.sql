SELECT id_fatura_bruta, id_fatura_download, situacao, num_fatura, valor_fatura, data_vencimento,
       change_seq AS last_seq
FROM statement_changes
QUALIFY row_number() OVER (PARTITION BY id_fatura_bruta ORDER BY change_seq DESC) = 1 AND op <> 'D'
UNION ALL
SELECT * EXCLUDE (observacao), NULL
FROM invoice_statements ANTI JOIN statement_changes USING (id_fatura_bruta)
