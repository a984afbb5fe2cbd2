SELECT coalesce(empresa, '') AS empresa, date_trunc('month', data_pagamento)::DATE AS month_start,
       count(*) AS paid_titles,
       count(*) FILTER (data_pagamento <= data_vencimento) AS on_time_titles,
       sum(valor_pago)::DECIMAL(28, 2) AS collected,
       sum(valor_pago * (data_pagamento - data_emissao))::DOUBLE / collected::DOUBLE AS days_to_pay
FROM titles
WHERE is_receivable AND valor_pago > 0 AND data_pagamento >= data_emissao
GROUP BY 1, 2
