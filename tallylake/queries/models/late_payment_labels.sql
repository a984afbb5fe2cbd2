SELECT titulo, NOT coalesce(data_pagamento <= data_vencimento, false) AS is_late
FROM titles
WHERE is_receivable AND valor IS NOT NULL AND data_emissao IS NOT NULL
  AND data_vencimento BETWEEN DATE '2025-01-01' AND DATE '2025-05-31'
