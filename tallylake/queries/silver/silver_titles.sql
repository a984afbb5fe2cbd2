SELECT titulo, if(is_receivable, 'receber', 'pagar') AS tipo, empresa, pessoa, fatura, data_emissao,
       data_vencimento, data_pagamento, valor, valor_pago
FROM titles
WHERE valor IS NOT NULL AND data_vencimento IS NOT NULL
