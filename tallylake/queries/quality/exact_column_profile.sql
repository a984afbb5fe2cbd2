SELECT _endpoint, column_name, count(*) AS row_count,
       count(*) - count(clean(value)) AS missing_count,
       max(len(clean(value)))::INT AS max_length, count(DISTINCT clean(value)) AS distinct_values
FROM bronze_titles UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (titulo, empresa, pessoa, fatura, data_emissao, data_vencimento,
                              data_pagamento, valor, valor_pago, historico)
)
GROUP BY _endpoint, column_name
