SELECT * EXCLUDE (_extracted_at), _extracted_at AS data_atualizacao FROM customers
