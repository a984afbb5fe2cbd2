WITH
sizes AS (
    SELECT count(*) AS row_count, count(observacao) AS remarks,
           count(*) + count(id_fatura_bruta) + count(id_fatura_download) + count(situacao)
               + count(num_fatura) + count(valor_fatura) + count(data_vencimento) AS other_cells,
           coalesce(sum(valor_fatura), 0)::DECIMAL(28, 2) AS valor_total,
           count(*) FILTER (epoch_us(data_vencimento) % 86400000000 <> 0) AS with_time,
           count(*) FILTER (abs(valor_fatura) >= 1000) AS too_large
    FROM invoice_statements
),
turns AS (
    SELECT *, unnest(range(1, 7))::INT AS version,
           CASE WHEN with_time > 0 THEN 4 WHEN too_large > 0 THEN 5 ELSE 7 END AS refused
    FROM sizes
),
states AS (SELECT *, version < 6 OR refused < 7 AS has_remarks FROM turns)
SELECT version,
       CASE WHEN version < refused THEN 'applied' WHEN version = refused THEN 'refused'
            ELSE 'pending' END AS status,
       if(version = refused, if(version = 4, with_time, too_large), 0) AS bad_values,
       concat_ws(',', 'data_vencimento,id_fatura_bruta,id_fatura_download,moeda',
                 if(version = 1, 'num_fatura', 'numero'), if(has_remarks, 'observacao', NULL),
                 'situacao,valor_fatura') AS column_names,
       row_count, other_cells + if(has_remarks, remarks, 0) AS filled_cells, valor_total
FROM states
