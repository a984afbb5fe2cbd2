SELECT * REPLACE (valor_fatura::DECIMAL(38, 10) AS valor_fatura),
       TIMESTAMPTZ '2025-06-30 23:00:00+00' AS _ingested_at, 'billing_db' AS _source_system,
       'run-2' AS _process_id
FROM invoice_statements
