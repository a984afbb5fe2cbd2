SELECT 'forge' AS layer, 'frg_fin_execucoes' AS table_name, count(*) AS row_count,
       10 AS column_count
FROM job_log
UNION ALL SELECT 'bronze', 'brz_t_fin_checkpoints', count(*), 6 FROM checkpoint_ledger
UNION ALL SELECT 'bronze', 'brz_t_fin_clientes', count(*), 9 FROM bronze_customers
UNION ALL SELECT 'bronze', 'brz_t_fin_titulos_receber', count(*), 12
FROM bronze_titles WHERE _endpoint = 'titulos_receber'
UNION ALL SELECT 'bronze', 'brz_t_fin_titulos_pagar', count(*), 12
FROM bronze_titles WHERE _endpoint = 'titulos_pagar'
