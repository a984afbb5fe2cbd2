SELECT environment, endpoint, parameter_key, CASE endpoint
    WHEN 'fornecedores' THEN json_object()
    WHEN 'faturas' THEN json_object('CodigoEmpresa', codigo, 'DataFatura', day)
    WHEN 'pedidos' THEN json_object('DataEmissaoInicio', day, 'DataEmissaoFim', day)
    WHEN 'saldos'
        THEN json_object('CodigoEmpresa', codigo, 'AnoMes', month, 'CodigoContaContabil', '')
    ELSE json_object('DataVencimentoInicio', day, 'DataVencimentoFim', day)
END::VARCHAR AS payload
FROM (
    SELECT *, strftime(period_start, '%d/%m/%Y') AS day, strftime(period_start, '%Y%m') AS month
    FROM planned
    WHERE coalesce(period_end >= DATE '2025-05-31', true)
)
UNION ALL
SELECT environment, unnest((SELECT list(endpoint) FROM full_endpoints)), '', '{}'
FROM (SELECT DISTINCT environment FROM bronze_companies)
