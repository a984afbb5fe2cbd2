WITH
snapshots AS (
    SELECT environment, endpoint AS dimension, reply_id, fetched_at,
           reply_id = max(reply_id) OVER (PARTITION BY environment, endpoint) AS is_last,
           CASE WHEN json_type(doc, '$.Data.Lista') = 'ARRAY' THEN list_filter(
               json_extract(doc, '$.Data.Lista[*]'), lambda e: json_type(e) = 'OBJECT'
           ) ELSE objects END AS listed
    FROM replies
    WHERE is_sound AND endpoint IN (
        'empresas', 'filiais', 'fornecedores', 'centros_custo', 'produtos', 'tipos_operacao'
    )
),
texts AS (
    SELECT *, text_at('Código') AS code, text_at('Razão Social') AS a, text_at('Razao.Social') AS b,
           text_at('Descrição') AS c, text_at('Descricao') AS d
    FROM (SELECT *, unnest(listed) AS record, generate_subscripts(listed, 1) AS pos FROM snapshots)
)
SELECT environment, dimension, clean(code) AS codigo,
       first(coalesce(clean(a), clean(b), clean(c), clean(d)) ORDER BY -reply_id, -pos) AS nome,
       arg_max(fetched_at, reply_id) AS data_atualizacao,
       count(DISTINCT reply_id) AS snapshots, bool_or(is_last) AS in_source
FROM texts
WHERE codigo IS NOT NULL
GROUP BY ALL
