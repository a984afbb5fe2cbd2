SELECT numero, cliente, data_fatura, known._extracted_at AS snapshot_at, known.situacao,
       limite_credito
FROM invoices
LEFT JOIN customer_versions AS known ON id = cliente
    AND utc_date(known._extracted_at) <= data_fatura
QUALIFY row_number() OVER (PARTITION BY numero ORDER BY known._extracted_at DESC) = 1
