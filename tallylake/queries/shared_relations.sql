-- Relations that several statements use. DuckDB computes only those that a statement names.
WITH
titles AS (
    SELECT titulo, _endpoint = 'titulos_receber' AS is_receivable, clean(empresa) AS empresa,
           clean(pessoa) AS pessoa, clean(fatura) AS fatura, day_of(data_emissao) AS data_emissao,
           day_of(data_vencimento) AS data_vencimento, day_of(data_pagamento) AS data_pagamento,
           amount(valor) AS valor, coalesce(amount(valor_pago), 0)::DECIMAL(18, 2) AS valor_pago,
           _extracted_at
    FROM bronze_titles
    QUALIFY row_number() OVER (PARTITION BY titulo ORDER BY _extracted_at DESC) = 1
),
invoice_versions AS (
    SELECT numero, clean(empresa) AS empresa, clean(cliente) AS cliente,
           day_of(data_fatura) AS data_fatura, upper(clean(situacao)) AS situacao,
           amount(valor_total) AS valor_total, itens, _extracted_at
    FROM bronze_invoices
),
invoices AS (
    FROM invoice_versions
    QUALIFY row_number() OVER (PARTITION BY numero ORDER BY _extracted_at DESC) = 1
),
invoice_lines AS (
    WITH lists AS (
        SELECT *, list_filter(
            json_extract(strict_json(itens), '$[*]'), lambda e: json_type(e) = 'OBJECT'
        ) AS lines
        FROM invoices
    ),
    texts AS (
        SELECT *, text_at('Produto') AS product, text_at('Quantidade') AS quantity,
               text_at('Valor') AS price
        FROM (
            SELECT *, unnest(lines) AS record, generate_subscripts(lines, 1)::INT AS line_no
            FROM lists
        )
    )
    SELECT numero, line_no, cliente, data_fatura, clean(product) AS produto,
           amount(quantity) AS quantidade, amount(price) AS valor_unitario,
           (quantidade::DECIMAL(19, 2) * valor_unitario)::DECIMAL(37, 4) AS valor_linha
    FROM texts
),
sales AS (FROM invoices WHERE data_fatura IS NOT NULL AND valor_total IS NOT NULL),
customer_versions AS (
    SELECT id, clean(nome) AS nome,
           nullif(regexp_replace(cpf_cnpj, '[^0-9]', '', 'g'), '') AS cpf_cnpj,
           upper(clean(regiao)) AS regiao, upper(clean(situacao)) AS situacao,
           amount(limite_credito) AS limite_credito, _extracted_at
    FROM bronze_customers
),
customers AS (
    FROM customer_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC) = 1
),
balances AS (
    SELECT empresa, anomes, conta, amount(saldo_anterior) AS saldo_anterior,
           amount(debito) AS debito, amount(credito) AS credito,
           amount(saldo_final) AS saldo_final, _extracted_at
    FROM bronze_balances
    QUALIFY row_number() OVER (PARTITION BY empresa, anomes, conta ORDER BY _extracted_at DESC) = 1
),
accounts AS (
    SELECT codigo, clean(conta_pai) AS conta_pai
    FROM bronze_accounts
    QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY _extracted_at DESC) = 1
),
phases AS (
    SELECT * REPLACE (upper(clean(tipo_produto)) AS tipo_produto), upper(clean(situacao)) AS fase
    FROM opportunity_phases
    WHERE id_lead IS NOT NULL AND data_inicio IS NOT NULL AND clean(situacao) IS NOT NULL
),
replies AS (
    SELECT *,
           coalesce(http_status BETWEEN 200 AND 299 AND json_type(doc, '$.Data') IS NOT NULL
                    AND (doc -> '$.Success')::VARCHAR IS DISTINCT FROM 'false', false) AS is_sound,
           row_number() OVER (
               PARTITION BY environment, endpoint, parameter_key ORDER BY reply_id
           ) AS attempt,
           CASE json_type(doc, '$.Data')
               WHEN 'ARRAY' THEN list_filter(
                   json_extract(doc, '$.Data[*]'), lambda e: json_type(e) = 'OBJECT'
               )
               WHEN 'OBJECT' THEN [doc -> '$.Data']
               ELSE []
           END AS objects
    FROM (SELECT *, strict_json(body) AS doc FROM api_replies)
),
answers AS (
    FROM replies
    WHERE is_sound AND attempt <= 3
    QUALIFY attempt = min(attempt) OVER (PARTITION BY environment, endpoint, parameter_key)
),
records AS (
    SELECT reply_id, environment, endpoint, parameter_key, fetched_at, unnest(objects) AS record,
           (generate_subscripts(objects, 1) - 1)::INT AS record_pos
    FROM replies
    WHERE is_sound
),
answered_records AS (FROM records SEMI JOIN answers USING (reply_id)),
members AS (
    SELECT records.* EXCLUDE (record), member.key AS field, member.value, member.type AS kind,
           normal_name(member.key) AS column_name
    FROM records, json_each(record) AS member
),
-- What each reply yields when records are looked for under any wrapper.
unwrapped AS (
    WITH payloads AS (
        SELECT *, CASE source WHEN 'raw' THEN json_object('raw', body) WHEN 'body' THEN doc
                              ELSE json_extract(doc, '$.' || source) END AS payload
        FROM (
            SELECT * EXCLUDE (objects), CASE
                WHEN doc IS NULL THEN 'raw'
                WHEN NOT regexp_full_match(doc -> '$.Data', 'null|false|-?0(\.0)?|""|\[\]|\{\}')
                    THEN 'Data'
                WHEN NOT regexp_full_match(doc -> '$.Result', 'null|false|-?0(\.0)?|""|\[\]|\{\}')
                    THEN 'Result'
                WHEN (doc -> '$')::VARCHAR <> '{}' THEN 'body'
            END AS source
            FROM replies
        )
    )
    SELECT *, list_filter(CASE
        WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]')
        WHEN wrapper IS NOT NULL THEN json_extract(json_extract(payload, '$.' || wrapper), '$[*]')
        WHEN NOT list_has_any(json_keys(payload), ['Data', 'Result', 'Lista', 'Items', 'Registros'])
            THEN [payload]
        ELSE []
    END, lambda e: json_type(e) = 'OBJECT') AS objects
    FROM (
        SELECT *, CASE WHEN json_array_length(payload, '$.Lista') > 0 THEN 'Lista'
                       WHEN json_array_length(payload, '$.Items') > 0 THEN 'Items'
                       WHEN json_array_length(payload, '$.Registros') > 0
                           THEN 'Registros' END AS wrapper
        FROM payloads
    )
),
full_endpoints AS (
    SELECT unnest(['clientes', 'filiais', 'empresas', 'centros_custo', 'plano_contas', 'produtos',
                   'tipos_operacao', 'ordens_faturamento']) AS endpoint
),
incremental_endpoints (endpoint, document_field) AS (
    VALUES ('faturas', 'Número'), ('pedidos', 'Número'), ('saldos', 'Conta'),
           ('titulos_receber', 'Título'), ('titulos_pagar', 'Título'), ('fornecedores', 'Código')
),
closed AS (
    SELECT DISTINCT environment, endpoint, parameter_key, last_success
    FROM (
        FROM checkpoint_ledger
        QUALIFY last_success = max(last_success)
            OVER (PARTITION BY environment, endpoint, parameter_key)
    )
    WHERE last_value IS NOT NULL
),
-- The well-formed keys of the ledger and of the replies, with the periods that they name.
periods AS (
    SELECT endpoint, parameter_key, codigo, period_start,
           CASE WHEN endpoint = 'saldos' THEN last_day(period_start)
               ELSE period_start END AS period_end
    FROM (
        SELECT *,
               regexp_extract(parameter_key, '(?s)^(.*)_', 1) AS codigo,
               try_strptime(CASE
                   WHEN endpoint = 'saldos'
                       THEN regexp_extract(parameter_key, '_((19|20)[0-9]{4})$', 1) || '01'
                   WHEN endpoint = 'faturas'
                       THEN regexp_extract(parameter_key, '_((19|20)[0-9]{6})$', 1)
                   WHEN endpoint <> 'fornecedores'
                       THEN regexp_extract(parameter_key, '^(19|20)[0-9]{6}$')
               END, '%Y%m%d')::DATE AS period_start
        FROM (
            SELECT endpoint, parameter_key FROM checkpoint_ledger
            UNION
            SELECT endpoint, parameter_key FROM api_replies
        )
        SEMI JOIN incremental_endpoints USING (endpoint)
    )
    WHERE period_start IS NOT NULL OR (endpoint = 'fornecedores' AND parameter_key = 'todos')
),
companies AS (
    SELECT DISTINCT environment, codigo FROM bronze_companies WHERE codigo IS NOT NULL
    UNION ALL
    SELECT environment, unnest(['0001', '0002', '0003'])
    FROM bronze_companies GROUP BY environment HAVING count(codigo) = 0
),
-- Every incremental slice from 2024-12-31 to 2025-06-30.
planned AS (
    WITH company_days AS (
        SELECT *, unnest(
            generate_series(DATE '2024-12-31', DATE '2025-06-30', INTERVAL 1 DAY)
        )::DATE AS day
        FROM companies
    )
    SELECT environment, 'faturas' AS endpoint,
           codigo || '_' || strftime(day, '%Y%m%d') AS parameter_key,
           codigo, day AS period_start, day AS period_end
    FROM company_days
    UNION
    SELECT environment, 'saldos', codigo || '_' || strftime(day, '%Y%m'), codigo,
           date_trunc('month', day)::DATE, last_day(day)
    FROM company_days
    UNION
    SELECT environment, unnest(['pedidos', 'titulos_receber', 'titulos_pagar']),
           strftime(day, '%Y%m%d'), NULL, day, day
    FROM company_days
    UNION
    SELECT environment, 'fornecedores', 'todos', NULL, NULL, NULL FROM companies
)
