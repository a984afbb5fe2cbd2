SELECT reply_id, record_pos, text_at('Título') AS titulo, text_at('Pessoa') AS pessoa,
       text_at('Data Vencimento') AS data_vencimento, text_at('Valor') AS valor,
       text_at('Valor Pago') AS valor_pago, endpoint AS _endpoint, fetched_at AS _extracted_at
FROM records
WHERE endpoint IN ('titulos_receber', 'titulos_pagar')
